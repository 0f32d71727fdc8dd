"""Key arithmetic on delivered rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_INT_MIN, _INT_MAX = -(1 << 31), (1 << 31) - 1


def offset_keys(df: DataFrame, key: str, offset: int) -> DataFrame:
    """Add ``offset`` to integer column ``key``; nulls stay null and leaving the int range is an error.

    The sum is taken in 64 bits and checked, so the result never wraps whatever the ANSI setting.
    """
    shifted = F.col(key).cast("long") + F.lit(int(offset))
    checked = (F.when(shifted.between(_INT_MIN, _INT_MAX) | shifted.isNull(), shifted)
               .otherwise(F.raise_error(F.concat(F.lit(f"{key} + {offset} leaves the int range: "),
                                                 F.col(key).cast("string"))))
               .cast("int"))
    return df.withColumn(key, checked)

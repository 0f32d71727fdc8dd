"""Matching stored spellings with their canonical values.

Two texts are spellings of one value when they agree once accents are composed, outer blanks removed and letters
lower-cased. Spark cannot compose accents, so that is done in Python, once for each distinct spelling.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def plain_spelling(text: str | None) -> str | None:
    """``text`` with composed accents, without outer blanks, in lower case."""
    return None if text is None else unicodedata.normalize("NFC", text).strip(" ").lower()


def plain_spelling_col(text: Column) -> Column:
    """The same rule for a column; meant for distinct values."""
    def plain(values: pd.Series) -> pd.Series:
        return values.map(plain_spelling)

    return F.pandas_udf(plain, T.StringType())(text)


def spelling_variants(rows: DataFrame, canonical: DataFrame, columns: list[str]) -> DataFrame:
    """``column_name, spelling, canonical_value, num_rows`` of every distinct non-null value in ``columns``.

    ``canonical`` lists ``column_name`` and ``canonical_value``; spellings of none of them have a null there.
    """
    # Grouped by all columns first, so that rows are combined before each becomes one per column.
    together = rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("rows"))
    spelled = (together.select("rows", F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("spelling"))
                                                          for c in columns])))
               .where(F.col("spelling").isNotNull())
               .groupBy("column_name", "spelling").agg(F.sum("rows").alias("num_rows")))
    known = canonical.select("column_name", "canonical_value", plain_spelling_col(F.col("canonical_value")).alias("plain"))
    return (spelled.withColumn("plain", plain_spelling_col(F.col("spelling"))).join(known, ["column_name", "plain"], "left")
            .select("column_name", "spelling", "canonical_value", "num_rows"))

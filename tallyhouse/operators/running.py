"""Running (prefix) aggregates that stay parallel when one key holds most of the rows.

A plain ``Window.partitionBy(key).orderBy(o)`` puts every row of a key into one task. Here the
ordered integer column is cut into fixed blocks: each ``(key, block)`` is a separate window
partition, and what earlier blocks contribute is carried in from a per-block aggregate, whose
window spans only one row per block. A key with a third of all rows is thus spread over
``rows / block`` tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 1 << 16


@dataclass(frozen=True)
class Running:
    """One running aggregate: ``how`` (sum, max or min) of ``value`` into column ``output``.

    ``inclusive`` frames end at the current row; exclusive frames end just before it.
    """

    value: str
    how: str
    output: str
    inclusive: bool = True


_AGG = {"sum": F.sum, "max": F.max, "min": F.min}


def _combine(how: str, inner: Column, carry: Column) -> Column:
    if how == "sum":
        return F.when(inner.isNull() & carry.isNull(), F.lit(None)).otherwise(
            F.coalesce(inner, F.lit(0)) + F.coalesce(carry, F.lit(0)))
    if how == "max":
        return F.greatest(inner, carry)
    return F.least(inner, carry)


def running_aggregates(df: DataFrame, keys: list[str], order: str, specs: list[Running],
                       block: int | None = DEFAULT_BLOCK) -> DataFrame:
    """Add each running aggregate of ``specs`` over rows sharing ``keys``, ordered by ``order``.

    ``order`` must be an integer column, unique within a key. ``block=None`` uses plain windows
    over whole keys, for inputs already known to be small.
    """
    if block is None:
        frames = []
        for s in specs:
            end = Window.currentRow if s.inclusive else -1
            frame = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, end)
            frames.append(_AGG[s.how](s.value).over(frame).alias(s.output))
        return df.select("*", *frames)
    blk = "_running_block"
    d = df.withColumn(blk, F.floor(F.col(order) / F.lit(block)).cast("long"))

    per_block = d.groupBy(*keys, blk).agg(
        *[_AGG[s.how](s.value).alias(f"_running_b{i}") for i, s in enumerate(specs)])
    earlier_blocks = Window.partitionBy(*keys).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_block.select(
        *keys, blk,
        *[_AGG[s.how](f"_running_b{i}").over(earlier_blocks).alias(f"_running_c{i}")
          for i, s in enumerate(specs)])

    inner = []
    for i, s in enumerate(specs):
        end = Window.currentRow if s.inclusive else -1
        frame = Window.partitionBy(*keys, blk).orderBy(order).rowsBetween(Window.unboundedPreceding, end)
        inner.append(_AGG[s.how](s.value).over(frame).alias(f"_running_i{i}"))
    d = d.select("*", *inner).join(carry, [*keys, blk], "left")

    out = d.select(
        *df.columns,
        *[_combine(s.how, F.col(f"_running_i{i}"), F.col(f"_running_c{i}")).alias(s.output)
          for i, s in enumerate(specs)])
    return out

"""Seeded, partition-independent pseudo-random draws.

A draw is the first 8 hex digits of ``md5("<seed>:<tag>:<key>")`` read as an unsigned 32-bit
number. It depends only on the seed, a tag naming the column or purpose, and the row key, never on
partitioning or task order, so generated data is reproducible at any parallelism and the same value
can be computed by any SQL engine that has ``md5``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DRAW_RANGE = 1 << 32


def draw(seed: int, tag: str, key: Column) -> Column:
    """Unsigned 32-bit draw as a bigint in [0, 2^32)."""
    text = F.concat(F.lit(f"{int(seed)}:{tag}:"), key.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def pick(seed: int, tag: str, key: Column, values: list[str]) -> Column:
    """A uniform pick from a fixed list of values."""
    index = F.pmod(draw(seed, tag, key), F.lit(len(values))) + 1
    return F.element_at(F.array(*[F.lit(v) for v in values]), index.cast("int"))


def uniform_int(seed: int, tag: str, key: Column, low: int, high: int) -> Column:
    """A uniform integer in [low, high], both ends included."""
    return F.lit(low) + F.pmod(draw(seed, tag, key), F.lit(high - low + 1))

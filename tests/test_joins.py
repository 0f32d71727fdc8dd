"""The broadcast size proof: counts stop early, and remembered answers follow new input files."""

from __future__ import annotations

from tallyhouse.operators.joins import has_at_most


def test_bound_and_new_files(spark, scratch):
    spark.range(5).write.parquet(f"{scratch}/t/part1")
    first = spark.read.parquet(f"{scratch}/t/*")
    assert has_at_most(first, 5) and not has_at_most(first, 4)
    assert has_at_most(first, 5)
    spark.range(3).write.parquet(f"{scratch}/t/part2")
    grown = spark.read.parquet(f"{scratch}/t/*")
    assert not has_at_most(grown, 5) and has_at_most(grown, 8)
    assert has_at_most(spark.range(3), 3) and not has_at_most(spark.range(4), 3)

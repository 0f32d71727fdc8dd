"""Partitioning helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread_for_cpu(df: DataFrame) -> DataFrame:
    """Spread rows round-robin over the cluster's cores when the input has fewer splits than cores.

    For CPU-heavy per-row work (parsing, validation) on an input stored in few large row groups.
    An input read from many files already has enough splits and is returned unchanged, so large
    inputs never pay for the extra shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df

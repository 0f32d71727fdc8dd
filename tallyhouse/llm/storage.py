"""Cutting lineage between the steps of a job."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import shared_dir

# Deletes the shuffle files of a query when it ends, not when the driver's memory is next cleared.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def step_folder(spark: SparkSession) -> str:
    """A new path under the shared folder."""
    return f"{shared_dir(spark)}/tallyhouse/steps/{uuid.uuid4().hex}"


def delete_at_exit(spark: SparkSession, folder: str) -> None:
    """Have the file system delete ``folder``, which this run has written, when the application ends."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(path)


def written(df: DataFrame) -> DataFrame:
    """``df``, computed once and written to the shared folder as Parquet, so that it survives lost executors.

    It is read back in as few partitions as its size needs. The files are deleted when the application ends, and
    what was shuffled to compute them as soon as they are written.
    """
    return _written_to(df, step_folder(df.sparkSession))


@contextmanager
def passing_steps(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """``written`` for steps that are needed inside the ``with`` block only: it deletes their files at its end."""
    folders = []

    def keep(df: DataFrame) -> DataFrame:
        folders.append(step_folder(spark))
        return _written_to(df, folders[-1])

    try:
        yield keep
    finally:
        for folder in folders:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def _written_to(df: DataFrame, folder: str) -> DataFrame:
    spark = df.sparkSession
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(folder)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    delete_at_exit(spark, folder)
    return spark.read.schema(df.schema).parquet(folder)


def saved(df: DataFrame) -> DataFrame:
    """``df``, computed once and written to the shared checkpoint folder, with its partitions as they are.

    A reliable checkpoint survives lost executors. It evaluates its input twice, so the rows are
    held on the executors' disks meanwhile; if those are lost, Spark computes them again.
    """
    shared_dir(df.sparkSession)
    held = df.persist(StorageLevel.DISK_ONLY)
    try:
        return held.checkpoint()
    finally:
        held.unpersist()

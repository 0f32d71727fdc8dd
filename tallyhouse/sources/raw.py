"""Readers for the raw input tables: one Parquet dataset per table inside a source folder."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tallyhouse.sources.schemas import SALES_COLUMNS


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``source_dir``."""
    return spark.read.parquet(table_path(source_dir, name))


def order_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered sales rows: ``batch_id`` plus the ten sales columns, values as delivered."""
    return read_table(spark, source_dir, "order_feed").select("batch_id", *SALES_COLUMNS)


def load_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """The delivery log as a load log: ``target_table, load_id, operation, committed_at``."""
    return (read_table(spark, source_dir, "load_batches")
            .selectExpr("target_table", "batch_id AS load_id", "operation", "committed_at"))


def column_specs(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "column_specs")


def read_parquet_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet folder with ``schema``; a folder not written yet reads as an empty table."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" not in str(error):
            raise
        return spark.createDataFrame([], schema)

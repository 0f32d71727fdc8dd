"""File stream sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.raw import table_path

# Files taken per micro-batch, so one batch never has to hold the whole backlog.
MAX_FILES_PER_TRIGGER = 1000


def table_stream(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Stream raw table ``name``, which is a folder of Parquet files or, for small tables, one file."""
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(source_dir, name))
    file_system = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if file_system.getFileStatus(path).isDirectory():
        return parquet_stream(spark, path.toString())
    return parquet_stream(spark, source_dir, path.getName())


def parquet_stream(spark: SparkSession, folder: str, file_glob: str | None = None) -> DataFrame:
    """Stream the Parquet files of ``folder`` (optionally only names matching ``file_glob``).

    The schema is taken from the files present now and then fixed, as a stream requires.
    """
    batch = spark.read.option("pathGlobFilter", file_glob) if file_glob else spark.read
    schema = batch.parquet(folder).schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", MAX_FILES_PER_TRIGGER)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(folder)


def last_finished(spark: SparkSession, checkpoint: str) -> int | None:
    """The number of the last micro-batch that a stream finished, by its ``checkpoint``; None if there is none."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{checkpoint}/commits")
    file_system = path.getFileSystem(spark._jsc.hadoopConfiguration())
    names = [status.getPath().getName() for status in file_system.listStatus(path)] if file_system.exists(path) else []
    return max((int(name) for name in names if name.isdigit()), default=None)

"""Keep every sales table up to date while deliveries and commit notices arrive.

The order feed and the delivery log are read as two streams, and neither waits for the other: rows whose batch has
no notice yet, and notices whose rows are still to come, are kept until they fit together, however late that is.
What a table holds is decided when it is read, from the notices received so far.

A round takes up the notices that have arrived, then the rows, and publishes both together at its end. A sender
delivers a batch before its notice, so all rows of a published replace are there: readers see the table before it
or after it. Each micro-batch writes a folder of its own, which a repeated one replaces, and readers use published
ones only, so a stop at any point loses and doubles nothing.

Run as an application, until it is stopped::

    python -m tallyhouse.streaming.sales_tables --source /data/inbound --tables /data/current --interval 60
"""

from __future__ import annotations

import argparse
import signal
import threading

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.operators.lineage import current_rows
from tallyhouse.session import build_session, state_dir, state_lock
from tallyhouse.sources.raw import read_parquet_or_empty
from tallyhouse.sources.schemas import SALES_SCHEMA
from tallyhouse.streaming.sources import last_finished, table_stream

_BATCH = T.StructField("batch_id", T.LongType())
_NUMBER = T.StructField("micro_batch", T.LongType())
SCHEMAS = {
    "notices": T.StructType([_BATCH, T.StructField("target_table", T.StringType()), T.StructField("operation", T.StringType()),
                             T.StructField("committed_at", T.TimestampType())]),
    "rows": T.StructType([_BATCH, *SALES_SCHEMA.fields]),
}
# The last micro-batch of each stream that readers may use.
PUBLISHED_SCHEMA = T.StructType([T.StructField(name, T.LongType()) for name in SCHEMAS])


def _take_up(stream: DataFrame, name: str, tables: str) -> int | None:
    """Keep what has arrived on ``stream``, one folder per micro-batch; returns the number of the last finished one."""
    def keep(batch: DataFrame, number: int) -> None:
        batch.select(*SCHEMAS[name].fieldNames()).write.mode("overwrite").parquet(f"{tables}/{name}/micro_batch={number}")

    checkpoint = f"{tables}/checkpoints/{name}"
    query = (stream.writeStream.option("checkpointLocation", checkpoint)
             .foreachBatch(keep).trigger(availableNow=True).start())
    query.awaitTermination()
    # The last one may be from a round that stopped before it published anything.
    return last_finished(stream.sparkSession, checkpoint)


def _published(spark: SparkSession, tables: str) -> Row:
    return read_parquet_or_empty(spark, f"{tables}/published", PUBLISHED_SCHEMA).agg(*[F.max(name).alias(name) for name in SCHEMAS]).first()


def take_up_deliveries(rows: DataFrame, notices: DataFrame, tables: str) -> None:
    """One round: take up what both streams have, the notices first, and publish it in the folder ``tables``."""
    spark = rows.sparkSession
    finished = (_take_up(notices, "notices", tables), _take_up(rows, "rows", tables))
    if finished != tuple(_published(spark, tables)):
        spark.createDataFrame([finished], PUBLISHED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tables}/published")


def read_current_sales(spark: SparkSession, tables: str) -> DataFrame:
    """The published rows of every sales table, with ``target_table``; repeats are kept."""
    last = _published(spark, tables)
    kept = {name: read_parquet_or_empty(spark, f"{tables}/{name}", T.StructType([*schema.fields, _NUMBER]))
            .where(F.col("micro_batch") <= F.lit(-1 if last[name] is None else last[name])) for name, schema in SCHEMAS.items()}
    # A batch that is announced before its load ends is announced again afterwards.
    loads = (kept["notices"].groupBy("target_table", F.col("batch_id").alias("load_id"), "operation")
             .agg(F.max("committed_at").alias("committed_at")))
    return current_rows(kept["rows"], loads)


def keep_current(spark: SparkSession, source_dir: str, tables: str, interval: float, stop: threading.Event) -> None:
    """Take up deliveries every ``interval`` seconds until ``stop`` is set; a round that has begun is finished."""
    with state_lock(tables):
        while not stop.is_set():
            take_up_deliveries(table_stream(spark, source_dir, "order_feed"), table_stream(spark, source_dir, "load_batches"), tables)
            stop.wait(interval)


def run_sales_stream_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Take up all deliveries that have arrived, and read the current tables."""
    tables = state_dir(spark, "sales-stream-load", source_dir)
    with state_lock(tables):
        take_up_deliveries(table_stream(spark, source_dir, "order_feed"), table_stream(spark, source_dir, "load_batches"), tables)
    return read_current_sales(spark, tables)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Keep the sales tables current while deliveries arrive, until stopped.")
    parser.add_argument("--source", required=True, help="folder in which order_feed and load_batches arrive")
    parser.add_argument("--tables", required=True, help="folder of the current tables, shared by the cluster")
    parser.add_argument("--interval", type=float, default=60, help="seconds between two rounds")
    args = parser.parse_args(argv)
    stop = threading.Event()
    for number in (signal.SIGINT, signal.SIGTERM):
        signal.signal(number, lambda *_: stop.set())
    keep_current(build_session("sales-stream-load"), args.source, args.tables, args.interval, stop)


if __name__ == "__main__":
    main()

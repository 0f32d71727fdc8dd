"""Land a delivered feed, as a stream, in an append-only table.

The file sink records every committed micro-batch in its own log next to the data, and readers of
the table go through that log, so a micro-batch replayed after a restart never shows twice.
Rows are landed exactly as delivered: no deduplication and no filtering.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import state_dir, state_lock
from tallyhouse.sources.raw import read_parquet_or_empty
from tallyhouse.streaming.sources import table_stream


def land_stream(stream: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Append everything ``stream`` has delivered to ``table``; returns the landed table."""
    query = (stream.writeStream.format("parquet")
             .option("path", table)
             .option("checkpointLocation", checkpoint)
             .option("compression", "zstd")
             .outputMode("append")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return read_parquet_or_empty(stream.sparkSession, table, stream.schema)


def run_order_feed_stream_landing(spark: SparkSession, source_dir: str) -> DataFrame:
    base = state_dir(spark, "order-feed-landing", source_dir)
    with state_lock(base):
        stream = table_stream(spark, source_dir, "order_feed")
        return land_stream(stream, f"{base}/table", f"{base}/checkpoint")


# The landing table holds exactly the delivered rows.
ORDER_FEED_STREAM_LANDING_SQL = "SELECT * FROM order_feed"

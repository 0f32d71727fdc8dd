"""Monthly sales totals kept up to date from the delivered feed read as a stream.

The stream keeps, per micro-batch, exact partial sums per delivery batch and UTC month (decimal,
so nothing is lost to rounding), written under the micro-batch's number so a micro-batch replayed
after a restart rewrites the same folder. There is no watermark: a row counts in its own month
however late it arrives. Which batches count is decided when the totals are read, by joining the
partial sums with the live batches of the delivery log: a batch whose commit is recorded after its
rows arrived still counts, and one that a later replace supersedes no longer does. The stream itself
never joins with the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.functions.money import cents_sum
from tallyhouse.functions.times import utc_month_start
from tallyhouse.operators.joins import maybe_broadcast
from tallyhouse.operators.lineage import live_loads, log_is_small
from tallyhouse.session import state_dir, state_lock
from tallyhouse.sources.raw import load_batches, read_parquet_or_empty
from tallyhouse.streaming.sources import table_stream

PARTIALS_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("month", T.TimestampType()),
    T.StructField("amount_sum", T.DecimalType(28, 2)),
    T.StructField("micro_batch", T.LongType()),
])


def keep_monthly_partials(feed: DataFrame, table: str, checkpoint: str) -> None:
    """Run the stream over what has arrived, adding its partial sums to ``table``."""

    def write_batch(rows: DataFrame, micro_batch: int) -> None:
        partials = (rows.groupBy("batch_id", utc_month_start(F.col("order_date")).alias("month"))
                        .agg(cents_sum(F.col("amount")).cast("decimal(28,2)").alias("amount_sum")))
        partials.write.mode("overwrite").parquet(f"{table}/micro_batch={micro_batch}")

    query = (feed.writeStream
             .option("checkpointLocation", checkpoint)
             .foreachBatch(write_batch)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def monthly_totals(spark: SparkSession, table: str, log: DataFrame) -> DataFrame:
    """Totals per UTC month over the partial sums of the batches that are live by the load log, oldest month first."""
    small = log_is_small(log)
    live = live_loads(log, small).select(F.col("load_id").alias("batch_id"))
    counted = read_parquet_or_empty(spark, table, PARTIALS_SCHEMA).join(maybe_broadcast(live, small), "batch_id")
    return (counted.groupBy("month").agg(F.sum("amount_sum").cast("double").alias("total_sales"))
                   .orderBy(F.col("month").asc_nulls_last()))


def run_monthly_sales_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    base = state_dir(spark, "monthly-sales-stream", source_dir)
    with state_lock(base):
        feed = table_stream(spark, source_dir, "order_feed")
        keep_monthly_partials(feed, f"{base}/partials", f"{base}/checkpoint")
    return monthly_totals(spark, f"{base}/partials", load_batches(spark, source_dir))

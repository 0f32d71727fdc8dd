"""Parse arriving JSON ride messages continuously into a flat table, quarantining invalid ones.

Validity is judged per message alone (``tallyhouse.sources.json_records``), so arrival order and
batching never change the result. Each micro-batch writes its valid rows and its quarantined
messages into folders named by its batch number, overwriting them, so a micro-batch replayed after
a restart replaces its own output instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tallyhouse.plans.trips import read_classified, trip_schema, write_classified
from tallyhouse.session import state_dir, state_lock
from tallyhouse.streaming.sources import table_stream


def flatten_payload_stream(payloads: DataFrame, schema: T.StructType, path: str, checkpoint: str) -> DataFrame:
    """Run the stream over what has arrived; returns the flat table.

    Each micro-batch stores its valid rows and its quarantine in one pass under ``batch=<id>``,
    partitioned by outcome; replaying a micro-batch overwrites exactly its own folder.
    """
    spark = payloads.sparkSession

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_classified(batch, schema, f"{path}/batch={batch_id}")

    query = (payloads.writeStream
             .option("checkpointLocation", checkpoint)
             .foreachBatch(write_batch)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return read_classified(spark, path, schema, "valid")


def run_trip_payload_stream_flatten(spark: SparkSession, source_dir: str) -> DataFrame:
    base = state_dir(spark, "trip-payload-stream", source_dir)
    schema = trip_schema(spark, source_dir)
    with state_lock(base):
        payloads = table_stream(spark, source_dir, "trip_payloads")
        return flatten_payload_stream(payloads, schema, f"{base}/messages", f"{base}/checkpoint")

"""Tables built from the ride records and the received ride messages.

Messages are parsed once and kept, valid and quarantined ones together, as a versioned table in a warehouse folder.
The tables made from them are versioned too: readers see the old contents until the new ones are complete, and
a rerun adds no row twice.

Run as an application::

    python -m tallyhouse.plans.trip_tables --source /data/inbound --warehouse /data/rides
"""

from __future__ import annotations

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.distances import path_km
from tallyhouse.operators.flatten import flatten_snake_case
from tallyhouse.plans.trips import classify_payloads, flat_columns, trip_payloads, trip_records, trip_schema
from tallyhouse.session import build_session, state_dir, state_lock
from tallyhouse.sources import versioned

MESSAGES = "rides.messages"
UNIFIED = "rides.unified"
METRICS = "rides.segment_metrics"
POINTS = "rides.path_points"

_SEGMENTS = "transaction_record_trip_info_pricing_route_data_segments"


def keep_messages(spark: SparkSession, source_dir: str, warehouse: str) -> DataFrame:
    """Parse all received messages and keep them; returns the valid ones, flattened, with their ``payload_id``.

    The others are in the same table, with their text and a ``reason``, where ``outcome`` is ``quarantine``.
    """
    schema = trip_schema(spark, source_dir)
    versioned.replace_table(classify_payloads(trip_payloads(spark, source_dir), schema), warehouse, MESSAGES)
    return versioned.read_table(spark, warehouse, MESSAGES).where("outcome = 'valid'").select(*flat_columns(schema))


def unify_trips(records: DataFrame, messages: DataFrame) -> DataFrame:
    """Each distinct flat ride once, with the number of ``records`` and of ``messages`` that hold it.

    Both have the same columns. Rides are the same when all columns are equal: nulls equal each other, and null
    and empty arrays differ.
    """
    rides = (records.select("*", F.lit(1).alias("record"), F.lit(0).alias("message"))
             .unionByName(messages.select("*", F.lit(0).alias("record"), F.lit(1).alias("message"))))
    return rides.groupBy(*records.columns).agg(F.sum("record").alias("num_records"), F.sum("message").alias("num_messages"))


def segment_metrics(messages: DataFrame) -> DataFrame:
    """One row per metric of each segment, both numbered from 1; a segment without metrics has one row."""
    segments = messages.select("payload_id", F.posexplode(_SEGMENTS).alias("segment", "of"))
    metrics = segments.select("*", F.posexplode_outer("of._Metrics").alias("metric", "found"))
    return metrics.select("payload_id", (F.col("segment") + 1).alias("segment_number"), F.col("of.SEGMENT_ID").alias("segment_id"),
                          (F.col("metric") + 1).alias("metric_number"), F.col("found.metricValue").alias("metric_value"))


def path_points(messages: DataFrame) -> DataFrame:
    """One row per point of each path, both numbered from 1."""
    paths = messages.select("payload_id", F.posexplode("coordinates").alias("path", "points"))
    points = paths.select("payload_id", "path", F.posexplode("points").alias("place", "point"))

    def number(index: int) -> Column:
        return F.get("point", F.lit(index))

    return points.select("payload_id", (F.col("path") + 1).alias("path_number"), (F.col("place") + 1).alias("point_number"),
                         number(0).alias("longitude"), number(1).alias("latitude"))


def driver_rides(records: DataFrame) -> DataFrame:
    """Rides, fares and kilometres per driver, as nested records have them; rows are never multiplied."""
    km = F.aggregate(F.transform("COORDINATES", path_km), F.lit(0.0), lambda total, path: total + path)
    fare = F.col("transactionRecord.trip_info.pricing.base_fare")
    return (records.groupBy(F.col("driver_ID").alias("driver_id"))
            .agg(F.count(F.lit(1)).alias("num_rides"), F.sum(fare).alias("total_fare"),
                 F.coalesce(F.sum(km), F.lit(0.0)).alias("total_km")))


def run_trip_unified_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the table that holds each ride once, from records and messages, and read it back."""
    warehouse = state_dir(spark, "unified-rides", source_dir)
    with state_lock(warehouse):
        messages = keep_messages(spark, source_dir, warehouse)
        records = flatten_snake_case(trip_records(spark, source_dir))
        versioned.replace_table(unify_trips(records, messages.drop("payload_id")), warehouse, UNIFIED)
    return versioned.read_table(spark, warehouse, UNIFIED)


def write_detail_tables(spark: SparkSession, source_dir: str, warehouse: str) -> None:
    """Open the arrays of all valid messages into the tables of segment metrics and of path points."""
    with state_lock(warehouse):
        messages = keep_messages(spark, source_dir, warehouse)
        versioned.replace_table(segment_metrics(messages), warehouse, METRICS)
        versioned.replace_table(path_points(messages), warehouse, POINTS)


def run_trip_detail_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write both detail tables and read the segment metrics back."""
    warehouse = state_dir(spark, "ride-details", source_dir)
    write_detail_tables(spark, source_dir, warehouse)
    return versioned.read_table(spark, warehouse, METRICS)


def run_driver_ride_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rides, fares and distance of every driver."""
    return driver_rides(trip_records(spark, source_dir))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Open the arrays of ride messages into tables for plain SQL.")
    parser.add_argument("--source", required=True, help="folder with trip_payloads and column_specs")
    parser.add_argument("--warehouse", required=True, help="warehouse folder of the tables")
    args = parser.parse_args(argv)
    spark = build_session("trip-detail-tables")
    write_detail_tables(spark, args.source, args.warehouse)
    for table in (METRICS, POINTS):
        print(f"{table}: {versioned.read_table(spark, args.warehouse, table).count()} rows")


if __name__ == "__main__":
    main()


# The length of each path is the sum over its neighbouring points; a missing number makes a leg null, which adds nothing.
DRIVER_RIDE_REPORT_SQL = """
WITH legs AS (
    SELECT driver_ID AS driver_id, transactionRecord.trip_info.pricing.base_fare AS fare,
           flatten(list_transform(coalesce(COORDINATES, []), lambda p: list_transform(range(1, coalesce(len(p), 0)), lambda i:
               struct_pack(x1 := radians(p[i][1]), y1 := radians(p[i][2]), x2 := radians(p[i + 1][1]), y2 := radians(p[i + 1][2]))))) AS legs
    FROM trip_records
)
SELECT driver_id, count(*) AS num_rides, sum(fare) AS total_fare,
       sum(coalesce(list_sum(list_transform(legs, lambda l: 2 * 6371 * asin(sqrt(least(1, sin((l.y2 - l.y1) / 2) ** 2
           + cos(l.y1) * cos(l.y2) * sin((l.x2 - l.x1) / 2) ** 2))))), 0)) AS total_km
FROM legs GROUP BY driver_id
"""

"""Ride-record jobs: flatten nested records, rename to snake_case, ingest received JSON messages.

The ride schema is declared in the column specs (table ``trips``) and is always used to read,
never inferred. Flattening lifts every struct level into ``parent_child`` columns breadth-first
and keeps arrays whole, so rows are never multiplied.

Run the flat-table job as an application::

    python -m tallyhouse.plans.trips --source /data/inbound --output /data/flat/trips
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.functions.naming import snake_case_col
from tallyhouse.operators.flatten import (flatten_snake_case, flatten_structs, flattened_column_list,
                                          flattened_columns, rename_snake_case)
from tallyhouse.operators.partitioning import spread_for_cpu
from tallyhouse.session import build_session, state_dir, state_lock
from tallyhouse.sources.generator import inject_nulls
from tallyhouse.sources.json_records import classify_records, ingest_records
from tallyhouse.sources.raw import column_specs, read_parquet_or_empty, read_table, table_path
from tallyhouse.sources.schemas import declared_schema


def trip_schema(spark: SparkSession, source_dir: str) -> T.StructType:
    return declared_schema(column_specs(spark, source_dir), "trips")


def trip_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """The nested ride records, read with the declared schema."""
    return spark.read.schema(trip_schema(spark, source_dir)).parquet(table_path(source_dir, "trip_records"))


def run_flatten_structs(spark: SparkSession, source_dir: str) -> DataFrame:
    return flatten_structs(trip_records(spark, source_dir))


def run_rename_snake_case(spark: SparkSession, source_dir: str) -> DataFrame:
    return rename_snake_case(trip_records(spark, source_dir))


def run_flatten_snake_case(spark: SparkSession, source_dir: str) -> DataFrame:
    return flatten_snake_case(trip_records(spark, source_dir))


def run_flattened_column_list(spark: SparkSession, source_dir: str) -> DataFrame:
    """Output columns of flattening and renaming for the ride-record schema; reads no rows."""
    return flattened_column_list(spark, read_table(spark, source_dir, "trip_records").schema)


def run_snake_case_column_specs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every declared column name with its snake_case form."""
    return column_specs(spark, source_dir).select(
        "column_ref", "column_name", snake_case_col(F.col("column_name")).alias("snake_name"))


def write_flat_table(flat: DataFrame, path: str) -> DataFrame:
    """Replace the flat table at ``path`` with ``flat`` and return it read back."""
    flat.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return flat.sparkSession.read.schema(flat.schema).parquet(path)


def flatten_trip_table(spark: SparkSession, records: DataFrame, output: str) -> DataFrame:
    """Flatten and snake_case the nested records, write the flat table and read it back."""
    return write_flat_table(flatten_snake_case(records), output)


def run_trip_flatten_job(spark: SparkSession, source_dir: str) -> DataFrame:
    output = state_dir(spark, "trip-flat", source_dir)
    with state_lock(output):
        return flatten_trip_table(spark, trip_records(spark, source_dir), output)


def trip_payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Received messages, spread over the cores when they arrive in few splits (parsing is CPU-bound)."""
    return spread_for_cpu(read_table(spark, source_dir, "trip_payloads"))


def parse_trip_payloads(payloads: DataFrame, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """(nested rows with ``payload_id`` of valid payloads, quarantine of invalid ones)."""
    return ingest_records(payloads, "payload", schema, ["payload_id"])


def run_ingest_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid received messages as nested rows of the declared schema, with their message id."""
    valid, _ = parse_trip_payloads(trip_payloads(spark, source_dir), trip_schema(spark, source_dir))
    return valid


def classify_payloads(payloads: DataFrame, schema: T.StructType) -> DataFrame:
    """Every payload once: ``outcome`` plus the flat columns (valid) or the text and reason (quarantine)."""
    return flatten_snake_case(classify_records(payloads, "payload", schema, ["payload_id"]))


def write_classified(payloads: DataFrame, schema: T.StructType, path: str) -> None:
    """Store valid rows and quarantined messages in one pass, partitioned by ``outcome``."""
    (classify_payloads(payloads, schema).write.mode("overwrite").option("compression", "zstd")
        .partitionBy("outcome").parquet(path))


def flat_columns(schema: T.StructType) -> list[str]:
    return ["payload_id"] + [name for _, name, _ in flattened_columns(schema)]


def read_classified(spark: SparkSession, path: str, schema: T.StructType, outcome: str) -> DataFrame:
    """Read one outcome back: the flat table (``valid``) or the quarantine (``quarantine``)."""
    empty = spark.createDataFrame([], "payload_id bigint, payload string")
    stored = classify_payloads(empty, schema).schema
    rows = read_parquet_or_empty(spark, path, stored).where(F.col("outcome") == outcome)
    if outcome == "valid":
        return rows.select(*flat_columns(schema))
    return rows.select("payload_id", "payload", "reason")


def run_trip_json_ingest_flatten(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse, quarantine, flatten and write in one pass; returns the flat table as written."""
    path = state_dir(spark, "trip-json-flat", source_dir)
    schema = trip_schema(spark, source_dir)
    with state_lock(path):
        write_classified(trip_payloads(spark, source_dir), schema, path)
    return read_classified(spark, path, schema, "valid")


def run_inject_nulls(spark: SparkSession, source_dir: str, probability: float = 0.1, seed: int = 42) -> DataFrame:
    """Stand-in payloads with missing values: each chosen value nulled with ``probability``."""
    return inject_nulls(read_table(spark, source_dir, "trip_payloads"), "payload_id",
                        ["source_file", "received_at", "payload"], probability, seed)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Flatten nested ride records into a snake_case flat table.")
    parser.add_argument("--source", required=True, help="folder with trip_records and column_specs")
    parser.add_argument("--output", required=True, help="folder of the flat table")
    args = parser.parse_args(argv)
    spark = build_session("trip-flatten")
    flat = flatten_trip_table(spark, trip_records(spark, args.source), args.output)
    print(f"wrote {flat.count()} rows to {args.output}")


if __name__ == "__main__":
    main()


# The nine flattened leaves, selected straight from the nested records.
_FLAT_LEAVES = """
    driver_ID AS {driver_id}, customer_id, COORDINATES AS {coordinates},
    transactionRecord.transaction_id AS {transaction_id},
    transactionRecord.createdAt AS {created_at},
    transactionRecord.trip_info.trip_id AS {trip_id},
    transactionRecord.trip_info.pricing.base_fare AS {base_fare},
    transactionRecord.trip_info.pricing.route_data.route_name AS {route_name},
    transactionRecord.trip_info.pricing.route_data.segments AS {segments}
"""

FLATTEN_STRUCTS_SQL = "SELECT " + _FLAT_LEAVES.format(
    driver_id="driver_ID", coordinates="COORDINATES",
    transaction_id="transactionRecord_transaction_id", created_at="transactionRecord_createdAt",
    trip_id="transactionRecord_trip_info_trip_id", base_fare="transactionRecord_trip_info_pricing_base_fare",
    route_name="transactionRecord_trip_info_pricing_route_data_route_name",
    segments="transactionRecord_trip_info_pricing_route_data_segments") + " FROM trip_records"

FLATTEN_SNAKE_CASE_SQL = "SELECT " + _FLAT_LEAVES.format(
    driver_id="driver_id", coordinates="coordinates",
    transaction_id="transaction_record_transaction_id", created_at="transaction_record_created_at",
    trip_id="transaction_record_trip_info_trip_id", base_fare="transaction_record_trip_info_pricing_base_fare",
    route_name="transaction_record_trip_info_pricing_route_data_route_name",
    segments="transaction_record_trip_info_pricing_route_data_segments") + " FROM trip_records"

RENAME_SNAKE_CASE_SQL = """
SELECT driver_ID AS driver_id, customer_id, transactionRecord AS transaction_record, COORDINATES AS coordinates
FROM trip_records
"""

# Null a value when the first 8 hex digits of md5('42:null:<column>:<payload_id>') fall below 0.1 * 2^32.
INJECT_NULLS_SQL = """
SELECT payload_id,
       CASE WHEN ('0x' || substr(md5('42:null:source_file:' || payload_id), 1, 8))::BIGINT >= 429496730
            THEN source_file END AS source_file,
       CASE WHEN ('0x' || substr(md5('42:null:received_at:' || payload_id), 1, 8))::BIGINT >= 429496730
            THEN received_at END AS received_at,
       CASE WHEN ('0x' || substr(md5('42:null:payload:' || payload_id), 1, 8))::BIGINT >= 429496730
            THEN payload END AS payload
FROM trip_payloads
"""

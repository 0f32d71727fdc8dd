"""The gate after each load: four quality checks on every version, and an exit status for the schedule.

Run as a scheduled application; it ends with status 1 when the newest version of some table fails a check::

    python -m tallyhouse.plans.delivery_gate --source /data/inbound --warehouse /data/quality
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.times import micros_between
from tallyhouse.operators.joins import maybe_broadcast
from tallyhouse.operators.lineage import log_is_small, versions
from tallyhouse.operators.quality import schema_results
from tallyhouse.operators.running import DEFAULT_BLOCK, Running, running_aggregates
from tallyhouse.plans.sales_quality import MAX_AGE, delivered_sales_schema
from tallyhouse.session import build_session, state_lock
from tallyhouse.sources import versioned
from tallyhouse.sources.raw import column_specs, load_batches, order_feed
from tallyhouse.sources.schemas import SALES_COLUMNS, declared_schema

REPORT_TABLE = "sales_db.delivery_quality"


def judge_versions(feed: DataFrame, loads: DataFrame, schema_passed: bool) -> DataFrame:
    """One row per committed load with the four checks of the version it made.

    Each load's figures are worked out once; a version's are their running sums and maxima since its replace, so
    the feed is read once for all versions, and later loads change no row.
    """
    small = log_is_small(loads)
    nulls = sum((F.col(column).isNull().cast("long") for column in SALES_COLUMNS), F.lit(0))
    per_load = (feed.groupBy(F.col("batch_id").alias("load_id"))
                .agg(F.count(F.lit(1)).alias("_rows"), F.sum(nulls).alias("_nulls"), F.max("order_date").alias("_newest")))
    made = (per_load.join(maybe_broadcast(versions(loads, small), small), "load_id", "right")
            .select("target_table", "load_id", "base_load_id", "committed_at", F.coalesce("_rows", F.lit(0)).alias("_rows"),
                    F.coalesce("_nulls", F.lit(0)).alias("_nulls"), "_newest"))
    held = running_aggregates(made, ["target_table", "base_load_id"], "load_id", [
        Running("_rows", "sum", "total_records"), Running("_nulls", "sum", "null_values"),
        Running("_newest", "max", "newest_order_date")], None if small else DEFAULT_BLOCK)
    age = micros_between(F.col("committed_at"), F.col("newest_order_date"))
    checks = {"row_count_passed": F.col("total_records") > 0, "schema_passed": F.lit(schema_passed), "not_null_passed": F.col("null_values") == 0,
              "freshness_passed": F.coalesce(age <= MAX_AGE.total_seconds() * 1_000_000, F.lit(False))}
    failed = sum(((~F.col(name)).cast("int") for name in checks), F.lit(0))
    return held.withColumns(checks).select(
        "target_table", "load_id", "total_records", "row_count_passed", "schema_passed", "null_values", "not_null_passed",
        "newest_order_date", "freshness_passed", failed.alias("checks_failed"))


def failing_tables(report: DataFrame) -> DataFrame:
    """``target_table, checks_failed`` of the tables whose newest version fails a check."""
    return (report.groupBy("target_table").agg(F.max_by("checks_failed", "load_id").alias("checks_failed"))
            .where("checks_failed > 0"))


def run_delivery_quality_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """The checks of every version ever made, from the feed and the delivery log."""
    results = schema_results(delivered_sales_schema(spark, source_dir), declared_schema(column_specs(spark, source_dir), "sales"))
    return judge_versions(order_feed(spark, source_dir), load_batches(spark, source_dir), all(passed for *_, passed in results))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Check the version that each load made; fail if a newest one is bad.")
    parser.add_argument("--source", required=True, help="folder with order_feed, load_batches and column_specs")
    parser.add_argument("--warehouse", required=True, help="warehouse folder that keeps the report")
    args = parser.parse_args(argv)
    spark = build_session("delivery-quality-gate")
    with state_lock(args.warehouse):
        versioned.replace_table(run_delivery_quality_gate(spark, args.source).withColumnRenamed("target_table", "sales_table")
                                .withColumnRenamed("load_id", "batch_id"), args.warehouse, REPORT_TABLE)
    report = versioned.read_table(spark, args.warehouse, REPORT_TABLE).withColumnsRenamed({"sales_table": "target_table", "batch_id": "load_id"})
    failing = failing_tables(report)
    if not failing.isEmpty():
        failing.show(truncate=False)
        sys.exit(1)


if __name__ == "__main__":
    main()


DELIVERY_QUALITY_GATE_SQL = f"""
WITH loads AS (
    SELECT target_table, batch_id AS load_id, committed_at,
           coalesce(max(CASE WHEN operation = 'replace' THEN batch_id END) OVER (PARTITION BY target_table ORDER BY batch_id), 0) AS base
    FROM load_batches WHERE committed_at IS NOT NULL
), held AS (
    SELECT l.target_table, l.load_id, any_value(l.committed_at) AS committed_at, count(f.batch_id) AS total_records,
           CAST(coalesce(sum({' + '.join(f'(f.{column} IS NULL)::INT' for column in SALES_COLUMNS)}) FILTER (f.batch_id IS NOT NULL), 0) AS BIGINT)
           AS null_values, max(f.order_date) AS newest_order_date
    FROM loads l JOIN loads part ON part.target_table = l.target_table AND part.load_id BETWEEN l.base AND l.load_id
    LEFT JOIN order_feed f ON f.batch_id = part.load_id GROUP BY ALL
), declared AS (
    SELECT count(*) = 10 AND bool_and(s.column_name IS NOT NULL AND d.column_name IS NOT NULL) AS fits
    FROM (SELECT column_name, data_type FROM column_specs WHERE table_name = 'sales') s
    FULL JOIN (SELECT column_name, CASE column_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double'
                      WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' ELSE lower(column_type) END AS data_type
               FROM (DESCRIBE order_feed) WHERE column_name <> 'batch_id') d USING (column_name, data_type)
), checked AS (
    SELECT *, total_records > 0 AS a, fits AS b, null_values = 0 AS c,
           coalesce(committed_at - newest_order_date <= INTERVAL 72 HOURS, false) AS d FROM held, declared
)
SELECT target_table, load_id, total_records, a, b, null_values, c, newest_order_date, d, (NOT a)::INT + (NOT b)::INT + (NOT c)::INT + (NOT d)::INT
FROM checked
"""

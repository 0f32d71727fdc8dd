"""The scheduled sales run and the interactive replace-then-append session.

Scheduled run: generate a batch of mock sales, replace the sales table with it as a new version,
count it back, list the versions, run the four quality checks and summarise. Run it hourly, one
run at a time::

    python -m tallyhouse.plans.sales_etl --warehouse /data/warehouse --specs /data/inbound/column_specs.parquet

A run that fails before its audit row is written leaves no version behind; the retry writes the
same load id again.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.operators import quality
from tallyhouse.operators.keys import offset_keys
from tallyhouse.session import build_session, job_lock
from tallyhouse.sources import versioned
from tallyhouse.sources.generator import generate_sales
from tallyhouse.sources.schemas import declared_schema

SALES_TABLE = "sales_db.sales"
COMMIT_MAX_AGE = dt.timedelta(hours=1)


def sales_etl(spark: SparkSession, warehouse: str, declared: T.StructType, n: int = 1000, seed: int = 42,
              as_of: dt.datetime | None = None, committed_at: dt.datetime | None = None,
              table: str = SALES_TABLE) -> DataFrame:
    """One scheduled run; returns ``(load_id, total_records, checks_run, checks_failed)``."""
    with job_lock():
        batch = generate_sales(spark, n, seed, 1, declared)
        load_id = versioned.replace_table(batch, warehouse, table, committed_at)
        current = versioned.read_version(spark, warehouse, table, load_id)
        total = current.count()
        log = versioned.snapshots(spark, warehouse).where(F.col("target_table") == table)
        when = as_of or dt.datetime.now(dt.timezone.utc)
        results = [
            quality.check_row_count(current, 1, n, subject=table),
            quality.check_schema(spark, current.schema, declared),
            quality.check_not_null(current, declared.fieldNames()),
            quality.check_freshness(log, "committed_at", when, COMMIT_MAX_AGE),
        ]
        report = results[0]
        for part in results[1:]:
            report = report.unionByName(part)
        per_check = report.groupBy("check_name").agg(F.bool_and("passed").alias("ok"))
        summary = per_check.agg(F.count(F.lit(1)).cast("int").alias("checks_run"),
                                F.count_if(~F.col("ok")).cast("int").alias("checks_failed"))
        return summary.select(F.lit(load_id).cast("long").alias("load_id"),
                              F.lit(total).cast("long").alias("total_records"), "checks_run", "checks_failed")


def sales_notebook_run(spark: SparkSession, warehouse: str, declared: T.StructType, seed: int = 42,
                       table: str = SALES_TABLE) -> DataFrame:
    """Replace with 1000 rows, append 500 rows with ids shifted by 1000, then read the first version back."""
    with job_lock():
        versioned.replace_table(generate_sales(spark, 1000, seed, 1, declared), warehouse, table)
        after_replace = versioned.read_version(spark, warehouse, table).count()
        more = offset_keys(generate_sales(spark, 500, seed, 1, declared), "order_id", 1000)
        versioned.append_table(more, warehouse, table)
        current = versioned.read_version(spark, warehouse, table)
        counts = current.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("order_id").alias("ids")).first()
        history = versioned.snapshots(spark, warehouse).where(F.col("target_table") == table)
        earliest = history.orderBy("committed_at", "load_id").select("load_id").first()["load_id"]
        at_first = versioned.read_version(spark, warehouse, table, earliest).count()
        return spark.createDataFrame(
            [(after_replace, counts["n"], counts["ids"], history.count(), at_first)],
            "records_after_replace bigint, records_after_append bigint, distinct_order_ids bigint, "
            "version_count bigint, records_at_first_snapshot bigint")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Scheduled sales run: generate, replace, check, summarise.")
    parser.add_argument("--warehouse", required=True, help="warehouse folder shared by the cluster")
    parser.add_argument("--specs", required=True, help="Parquet table of declared column specs")
    parser.add_argument("--n", type=int, default=1000)
    parser.add_argument("--seed", type=int, default=42)
    args = parser.parse_args(argv)
    spark = build_session("sales-etl")
    declared = declared_schema(spark.read.parquet(args.specs), "sales")
    summary = sales_etl(spark, args.warehouse, declared, args.n, args.seed)
    row = summary.first()
    print(row.asDict())
    if row["checks_failed"]:
        raise SystemExit(f"{row['checks_failed']} quality checks failed")


if __name__ == "__main__":
    main()

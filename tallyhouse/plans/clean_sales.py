"""Clean sales: accepted spellings, each order once in its latest state, and a quarantine for the rest.

The clean table and the quarantine are kept as versioned tables, so readers see the old contents until the new
ones are complete, and a rerun doubles nothing.

Run as an application::

    python -m tallyhouse.plans.clean_sales --source /data/inbound --warehouse /data/clean
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.joins import has_at_most, maybe_broadcast
from tallyhouse.operators.lineage import current_rows
from tallyhouse.operators.spellings import spelling_variants
from tallyhouse.plans.current_sales import CURRENT_SALES_SQL, current_sales
from tallyhouse.session import build_session, shared_dir, state_dir, state_lock
from tallyhouse.sources import versioned
from tallyhouse.sources.raw import column_specs, load_batches, order_feed, read_table
from tallyhouse.sources.schemas import SALES_COLUMNS, declared_schema

SPELLED_COLUMNS = ["product_category", "order_status", "customer_country"]
CLEAN_TABLE = "sales_db.clean_sales"
QUARANTINE_TABLE = "sales_db.unusable_sales"


def run_category_spelling_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every stored spelling of category, status and country among the current rows, with its canonical value."""
    return spelling_variants(current_sales(spark, source_dir), read_table(spark, source_dir, "canonical_values"), SPELLED_COLUMNS)


def judge_rows(rows: DataFrame, canonical: DataFrame, required: list[str]) -> DataFrame:
    """``rows`` with ``clean``, the sales row in accepted spellings, and ``reason``, why it is unfit (null: it is fit)."""
    shared_dir(rows.sparkSession)
    known = spelling_variants(rows, canonical, SPELLED_COLUMNS).where("canonical_value is not null").checkpoint()
    small = has_at_most(known)
    for column in SPELLED_COLUMNS:
        accepted = known.where(F.col("column_name") == column).select(F.col("spelling").alias(column), F.col("canonical_value").alias(f"_{column}"))
        rows = rows.join(maybe_broadcast(accepted, small), column, "left")
    reasons = [F.when(F.col("order_id").isNull(), "order_id is null")]
    reasons += [F.when(F.col(f"_{column}").isNull(), f"{column} has no accepted value") for column in SPELLED_COLUMNS]
    reasons += [F.when(F.col(column).isNull(), f"{column} is null") for column in required]
    clean = F.struct(*[F.col(f"_{c}" if c in SPELLED_COLUMNS else c).alias(c) for c in SALES_COLUMNS])
    return rows.select("target_table", "load_id", *SALES_COLUMNS, clean.alias("clean"), F.coalesce(*reasons).alias("reason"))


def latest_orders(judged: DataFrame) -> DataFrame:
    """One row per order: its latest delivery as ``load_id``, ``clean`` and ``problem``, which is null if the order is usable."""
    deliveries = (judged.where(F.col("order_id").isNotNull()).groupBy("target_table", "order_id", "load_id")
                  .agg(F.min("clean").alias("clean"), F.max("clean").alias("other"), F.max("reason").alias("reason")))
    problem = (F.when(F.col("reason").isNotNull(), "delivered together with an unfit row")
               .when(~F.col("clean").eqNullSafe(F.col("other")), "the rows of its latest delivery differ"))
    return (deliveries.withColumn("problem", problem).groupBy("target_table", "order_id")
            .agg(F.max_by(F.struct("load_id", "clean", "problem"), "load_id").alias("latest"))
            .select("target_table", "order_id", "latest.*"))


def clean_sales(rows: DataFrame, canonical: DataFrame, required: list[str], warehouse: str) -> None:
    """Replace the clean table and the quarantine in ``warehouse`` by those of ``rows``.

    ``rows`` has ``target_table``, ``load_id`` and the sales columns; columns in ``required`` may not be null. The
    quarantine holds, as delivered and with a ``reason``, all unfit rows and the latest deliveries of the orders
    that are left out because of a contradiction or of an unfit row.
    """
    judged = judge_rows(rows, canonical, required)
    orders = latest_orders(judged).checkpoint()
    versioned.replace_table(orders.where("problem is null").select("target_table", "clean.*").withColumnRenamed("target_table", "sales_table"),
                            warehouse, CLEAN_TABLE)
    problems = orders.where("problem is not null").select("target_table", "order_id", "load_id", "problem")
    unusable = (judged.join(problems, ["target_table", "order_id", "load_id"], "left")
                .withColumn("reason", F.coalesce("reason", "problem")).where("reason is not null"))
    versioned.replace_table(unusable.select(F.col("target_table").alias("sales_table"), F.col("load_id").alias("batch_id"), *SALES_COLUMNS, "reason"),
                            warehouse, QUARANTINE_TABLE)


def clean_source(spark: SparkSession, source_dir: str, warehouse: str) -> None:
    """Clean the current rows of every table in ``source_dir``."""
    rows = current_rows(order_feed(spark, source_dir), load_batches(spark, source_dir), with_load_id=True)
    required = [field.name for field in declared_schema(column_specs(spark, source_dir), "sales") if not field.nullable]
    with state_lock(warehouse):
        clean_sales(rows, read_table(spark, source_dir, "canonical_values"), required, warehouse)


def run_clean_sales_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the clean table and its quarantine, and read the clean table back."""
    warehouse = state_dir(spark, "clean-sales", source_dir)
    clean_source(spark, source_dir, warehouse)
    return versioned.read_table(spark, warehouse, CLEAN_TABLE).withColumnRenamed("sales_table", "target_table")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Build the clean sales table and the quarantine of unusable rows.")
    parser.add_argument("--source", required=True, help="folder with order_feed, load_batches, canonical_values and column_specs")
    parser.add_argument("--warehouse", required=True, help="warehouse folder for both tables")
    args = parser.parse_args(argv)
    spark = build_session("clean-sales")
    clean_source(spark, args.source, args.warehouse)
    for table in (CLEAN_TABLE, QUARANTINE_TABLE):
        print(f"{table}: {versioned.read_table(spark, args.warehouse, table).count()} rows")


if __name__ == "__main__":
    main()


# Spellings agree once accents are composed, outer blanks removed and letters lower-cased.
CATEGORY_SPELLING_VARIANTS_SQL = CURRENT_SALES_SQL + """
, spelled AS (
    SELECT 'product_category' AS column_name, product_category AS spelling FROM current_sales
    UNION ALL SELECT 'order_status', order_status FROM current_sales
    UNION ALL SELECT 'customer_country', customer_country FROM current_sales
)
SELECT s.column_name, s.spelling, c.canonical_value, s.num_rows
FROM (SELECT column_name, spelling, count(*) AS num_rows FROM spelled WHERE spelling IS NOT NULL GROUP BY ALL) s
LEFT JOIN canonical_values c ON c.column_name = s.column_name
    AND lower(trim(nfc_normalize(c.canonical_value), ' ')) = lower(trim(nfc_normalize(s.spelling), ' '))
"""

_ACCEPTED = """(SELECT canonical_value FROM canonical_values c WHERE c.column_name = '{0}'
    AND lower(trim(nfc_normalize(c.canonical_value), ' ')) = lower(trim(nfc_normalize({0}), ' ')))"""

# Orders whose latest delivery has only fit rows, all of them the same.
CLEAN_SALES_TABLE_SQL = CURRENT_SALES_SQL.replace("SELECT l.target_table, f.order_id,", "SELECT l.target_table, f.batch_id, f.order_id,") + f"""
, accepted AS (
    SELECT * REPLACE ({', '.join(_ACCEPTED.format(column) + ' AS ' + column for column in SPELLED_COLUMNS)})
    FROM current_sales WHERE order_id IS NOT NULL
), latest AS (
    SELECT * FROM accepted QUALIFY batch_id = max(batch_id) OVER (PARTITION BY target_table, order_id)
), fit AS (
    SELECT *, product_category IS NOT NULL AND order_status IS NOT NULL AND customer_country IS NOT NULL
        AND NOT EXISTS (
            SELECT 1 FROM column_specs s WHERE s.table_name = 'sales' AND NOT s.declared_nullable AND list_contains([
                CASE WHEN customer_name IS NULL THEN 'customer_name' END, CASE WHEN customer_email IS NULL THEN 'customer_email' END,
                CASE WHEN customer_city IS NULL THEN 'customer_city' END, CASE WHEN product_name IS NULL THEN 'product_name' END,
                CASE WHEN amount IS NULL THEN 'amount' END, CASE WHEN order_date IS NULL THEN 'order_date' END], s.column_name)) AS is_fit
    FROM latest
), grouped AS (
    SELECT target_table, {', '.join(SALES_COLUMNS)}, bool_and(is_fit) AS is_fit FROM fit GROUP BY ALL
)
SELECT * EXCLUDE (is_fit) FROM grouped
QUALIFY count(*) OVER (PARTITION BY target_table, order_id) = 1 AND is_fit
"""

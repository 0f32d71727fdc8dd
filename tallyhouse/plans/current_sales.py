"""Reports over the current sales rows of every target table.

Current rows: per target table, its committed batches in batch order; the last is the current
version, whose lineage runs from the latest replace at or before it. The rows are the delivered
rows of the lineage batches, repeats included, all targets together. They are derived lazily from
the delivery log and the feed (``tallyhouse.operators.lineage.current_rows``), so every report is
one Spark plan from the raw scan to the result.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import reports
from tallyhouse.operators.lineage import current_rows, rows_as_of
from tallyhouse.plans.printing import print_rows
from tallyhouse.session import build_session
from tallyhouse.sources.raw import load_batches, order_feed

AS_OF = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)


def current_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """``target_table`` plus the ten sales columns of every current row."""
    return current_rows(order_feed(spark, source_dir), load_batches(spark, source_dir))


def run_total_records(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.total_records(current_sales(spark, source_dir))


def run_sales_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.sales_by_category(current_sales(spark, source_dir))


def run_sales_by_status(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.sales_by_status(current_sales(spark, source_dir))


def run_monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.monthly_sales(current_sales(spark, source_dir))


def run_top_countries(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    return reports.top_countries(current_sales(spark, source_dir), k)


def run_sales_by_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.sales_by_customer(current_sales(spark, source_dir))


def run_preview_rows(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    return reports.preview_rows(current_sales(spark, source_dir), n, "order_id")


def run_filter_category(spark: SparkSession, source_dir: str, category: str = "Electronics") -> DataFrame:
    return reports.filter_category(current_sales(spark, source_dir), category)


def run_category_monthly_sales(spark: SparkSession, source_dir: str,
                               category: str = "Electronics") -> DataFrame:
    return reports.category_monthly_sales(current_sales(spark, source_dir), category)


def run_order_latest_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each current order once, with the status its latest delivery carries."""
    rows = current_rows(order_feed(spark, source_dir), load_batches(spark, source_dir), with_load_id=True)
    return reports.latest_order_status(rows)


def run_sales_report_as_of(spark: SparkSession, source_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Category report over the rows every target held at ``as_of``."""
    rows = rows_as_of(order_feed(spark, source_dir), load_batches(spark, source_dir), as_of)
    return reports.sales_by_category(rows)


REPORTS = {
    "total_records": run_total_records,
    "sales_by_category": run_sales_by_category,
    "sales_by_status": run_sales_by_status,
    "monthly_sales": run_monthly_sales,
    "top_countries": run_top_countries,
    "sales_by_customer": run_sales_by_customer,
    "preview_rows": run_preview_rows,
    "filter_category": run_filter_category,
    "category_monthly_sales": run_category_monthly_sales,
    "sales_report_as_of": run_sales_report_as_of,
    "order_latest_status": run_order_latest_status,
}


def main(argv: list[str] | None = None) -> None:
    """``python -m tallyhouse.plans.current_sales --source DIR --report sales_by_category``"""
    parser = argparse.ArgumentParser(description="Print or write a report over the current sales rows.")
    parser.add_argument("--source", required=True, help="folder with order_feed and load_batches")
    parser.add_argument("--report", required=True, choices=sorted(REPORTS))
    parser.add_argument("--output", help="new folder to write the report to as Parquet, instead of printing it")
    args = parser.parse_args(argv)
    spark = build_session(f"report-{args.report}")
    report = REPORTS[args.report](spark, args.source)
    if args.output:
        report.write.parquet(args.output)
    else:
        print_rows(report)


if __name__ == "__main__":
    main()


# Committed batches, their lineage base, the live batches of each target and the current rows.
CURRENT_SALES_SQL = """
WITH committed AS (
    SELECT target_table, batch_id AS load_id, operation, committed_at
    FROM load_batches WHERE committed_at IS NOT NULL
), versions AS (
    SELECT *, coalesce(max(CASE WHEN operation = 'replace' THEN load_id END) OVER w, min(load_id) OVER w)
              AS base_load_id
    FROM committed
    WINDOW w AS (PARTITION BY target_table ORDER BY load_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), heads AS (
    SELECT target_table, max(base_load_id) AS current_base FROM versions GROUP BY target_table
), live AS (
    SELECT v.target_table, v.load_id FROM versions v JOIN heads h USING (target_table)
    WHERE v.load_id >= h.current_base
), current_sales AS (
    SELECT l.target_table, f.order_id, f.customer_name, f.customer_email, f.customer_city,
           f.customer_country, f.product_name, f.product_category, f.amount, f.order_date, f.order_status
    FROM order_feed f JOIN live l ON f.batch_id = l.load_id
)
"""

# Sales as of 2025-07-01: the same lineage over the batches committed by then.
SALES_AS_OF_SQL = CURRENT_SALES_SQL.replace(
    "FROM load_batches WHERE committed_at IS NOT NULL",
    "FROM load_batches WHERE committed_at IS NOT NULL AND committed_at <= TIMESTAMPTZ '2025-07-01 00:00:00+00'",
)

TOTAL_RECORDS_SQL = CURRENT_SALES_SQL + "SELECT count(*) AS total_records FROM current_sales"

_CATEGORY_REPORT = """
SELECT product_category, num_orders, total_revenue,
       CASE WHEN n > 0 THEN sign(s) * ((2 * abs(s) + n) // (2 * n)) / 100.0 END AS avg_order_value
FROM (
    SELECT product_category, count(*) AS num_orders,
           sum(amount::DECIMAL(18,2))::DOUBLE AS total_revenue,
           CAST(sum(amount::DECIMAL(18,2)) * 100 AS HUGEINT) AS s,
           count(amount) AS n
    FROM current_sales GROUP BY product_category
)
ORDER BY total_revenue DESC NULLS LAST, product_category ASC NULLS LAST
"""

SALES_BY_CATEGORY_SQL = CURRENT_SALES_SQL + _CATEGORY_REPORT

SALES_REPORT_AS_OF_SQL = SALES_AS_OF_SQL + _CATEGORY_REPORT

SALES_BY_STATUS_SQL = CURRENT_SALES_SQL + """
SELECT order_status, count(*) AS num_orders, sum(amount::DECIMAL(18,2))::DOUBLE AS total_amount
FROM current_sales GROUP BY order_status
ORDER BY num_orders DESC, order_status ASC NULLS LAST
"""

MONTHLY_SALES_SQL = CURRENT_SALES_SQL + """
SELECT timezone('UTC', date_trunc('month', timezone('UTC', order_date))) AS month,
       sum(amount::DECIMAL(18,2))::DOUBLE AS total_sales
FROM current_sales GROUP BY 1 ORDER BY 1 ASC NULLS LAST
"""

TOP_COUNTRIES_SQL = CURRENT_SALES_SQL + """
SELECT customer_country, count(*) AS num_orders, sum(amount::DECIMAL(18,2))::DOUBLE AS total_revenue
FROM current_sales GROUP BY customer_country
ORDER BY total_revenue DESC NULLS LAST, customer_country ASC NULLS LAST
LIMIT 10
"""

SALES_BY_CUSTOMER_SQL = CURRENT_SALES_SQL + """
SELECT lower(trim(customer_email, ' ')) AS customer_email, count(*) AS num_orders,
       sum(amount::DECIMAL(18,2))::DOUBLE AS total_revenue,
       total_revenue / nullif((SELECT sum(amount::DECIMAL(18,2))::DOUBLE FROM current_sales), 0) AS revenue_share
FROM current_sales GROUP BY 1
ORDER BY total_revenue DESC NULLS LAST, customer_email ASC NULLS LAST
"""

FILTER_CATEGORY_SQL = CURRENT_SALES_SQL + """
SELECT * FROM current_sales WHERE product_category = 'Electronics'
"""

CATEGORY_MONTHLY_SALES_SQL = CURRENT_SALES_SQL + """
SELECT timezone('UTC', date_trunc('month', timezone('UTC', order_date))) AS month,
       sum(amount::DECIMAL(18,2))::DOUBLE AS total_sales
FROM current_sales WHERE product_category = 'Electronics'
GROUP BY 1 ORDER BY 1 ASC NULLS LAST
"""

SCAN_CURRENT_SQL = CURRENT_SALES_SQL + "SELECT * FROM current_sales"

# Per current order: the greatest status among the rows of its latest batch, and its row count.
ORDER_LATEST_STATUS_SQL = CURRENT_SALES_SQL.replace(
    "SELECT l.target_table, f.order_id,", "SELECT l.target_table, f.batch_id, f.order_id,") + """
, latest AS (
    SELECT target_table, order_id, max(batch_id) AS load_id, count(*) AS deliveries
    FROM current_sales WHERE order_id IS NOT NULL GROUP BY target_table, order_id
)
SELECT c.target_table, c.order_id, max(c.order_status) AS order_status, l.load_id, l.deliveries
FROM current_sales c JOIN latest l
  ON c.target_table = l.target_table AND c.order_id = l.order_id AND c.batch_id = l.load_id
GROUP BY c.target_table, c.order_id, l.load_id, l.deliveries
"""

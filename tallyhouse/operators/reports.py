"""Sales reports over any DataFrame of sales rows.

Group keys are compared as stored (case, blanks and Unicode form all distinguish groups; null is
its own group). Money is exact: sums and means come from ``tallyhouse.functions.money``. Every
aggregate is a plain ``groupBy`` so Spark combines partial sums before the shuffle, which also
absorbs skewed keys. No report filters on status: cancelled and refunded orders count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import money_mean, money_total
from tallyhouse.functions.times import utc_month_start


def total_records(sales: DataFrame) -> DataFrame:
    """One row, ``total_records``: every row counts, 0 for an empty input."""
    return sales.agg(F.count(F.lit(1)).alias("total_records"))


def sales_by_category(sales: DataFrame) -> DataFrame:
    """Orders, revenue and mean order value per category, highest revenue first."""
    return (sales.groupBy("product_category")
            .agg(F.count(F.lit(1)).alias("num_orders"),
                 money_total(F.col("amount")).alias("total_revenue"),
                 money_mean(F.col("amount")).alias("avg_order_value"))
            .orderBy(F.col("total_revenue").desc_nulls_last(), F.col("product_category").asc_nulls_last()))


def sales_by_status(sales: DataFrame) -> DataFrame:
    """Order count and revenue per status, most orders first."""
    return (sales.groupBy("order_status")
            .agg(F.count(F.lit(1)).alias("num_orders"), money_total(F.col("amount")).alias("total_amount"))
            .orderBy(F.col("num_orders").desc(), F.col("order_status").asc_nulls_last()))


def monthly_sales(sales: DataFrame) -> DataFrame:
    """Unrounded total per UTC calendar month, oldest first; months without rows are absent."""
    return (sales.groupBy(utc_month_start(F.col("order_date")).alias("month"))
            .agg(money_total(F.col("amount")).alias("total_sales"))
            .orderBy(F.col("month").asc_nulls_last()))


def top_countries(sales: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` countries with the highest revenue, with order counts; null revenue ranks last."""
    return (sales.groupBy("customer_country")
            .agg(F.count(F.lit(1)).alias("num_orders"), money_total(F.col("amount")).alias("total_revenue"))
            .orderBy(F.col("total_revenue").desc_nulls_last(), F.col("customer_country").asc_nulls_last())
            .limit(k))


def sales_by_customer(sales: DataFrame) -> DataFrame:
    """Orders, revenue and share of all revenue per buyer, highest revenue first.

    A buyer is an e-mail without outer blanks, in lower case; null is a buyer of its own.
    """
    everything = sales.agg(money_total(F.col("amount"))).first()[0]
    buyers = (sales.groupBy(F.lower(F.btrim("customer_email", F.lit(" "))).alias("customer_email"))
              .agg(F.count(F.lit(1)).alias("num_orders"), money_total(F.col("amount")).alias("total_revenue")))
    return (buyers.withColumn("revenue_share", F.try_divide("total_revenue", F.lit(everything).cast("double")))
            .orderBy(F.col("total_revenue").desc_nulls_last(), F.col("customer_email").asc_nulls_last()))


def preview_rows(sales: DataFrame, n: int = 10, order_by: str | None = "order_id") -> DataFrame:
    """``n`` rows with all columns; with ``order_by`` the rows with the smallest values, nulls last."""
    if order_by is None:
        return sales.limit(n)
    return sales.orderBy(F.col(order_by).asc_nulls_last()).limit(n)


def filter_category(sales: DataFrame, category: str) -> DataFrame:
    """Whole rows whose category equals ``category`` exactly; null never matches."""
    return sales.where(F.col("product_category") == F.lit(category))


def category_monthly_sales(sales: DataFrame, category: str) -> DataFrame:
    """Monthly sales of one category, oldest month first."""
    return monthly_sales(filter_category(sales, category))


def latest_order_status(sales: DataFrame) -> DataFrame:
    """One row per ``(target_table, order_id)``: the status delivered by the latest load.

    ``sales`` carries ``load_id``. Within the latest load the greatest non-null status wins, so the
    answer never depends on row order; ``deliveries`` counts the order's rows. Rows without an
    order id are left out. The pick is one ``max`` over ``(load_id, status)``, so it aggregates
    partially before the shuffle.
    """
    latest = F.max(F.struct(F.col("load_id"), F.col("order_status")))
    return (sales.where(F.col("order_id").isNotNull())
            .groupBy("target_table", "order_id")
            .agg(latest.alias("_latest"), F.count(F.lit(1)).alias("deliveries"))
            .select("target_table", "order_id", F.col("_latest.order_status").alias("order_status"),
                    F.col("_latest.load_id").alias("load_id"), "deliveries"))

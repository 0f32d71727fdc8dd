"""Key shifts on the delivered feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.keys import offset_keys
from tallyhouse.sources.raw import order_feed

ID_OFFSET = 1000


def run_offset_keys(spark: SparkSession, source_dir: str, offset: int = ID_OFFSET) -> DataFrame:
    """Every delivered row with ``order_id`` shifted by ``offset``, ready to append without id clashes."""
    return offset_keys(order_feed(spark, source_dir), "order_id", offset)


# Every delivered row with order_id + 1000; an int overflow raises in DuckDB as it does here.
OFFSET_KEYS_SQL = """
SELECT batch_id, CAST(order_id + 1000 AS INTEGER) AS order_id, customer_name, customer_email, customer_city,
       customer_country, product_name, product_category, amount, order_date, order_status
FROM order_feed
"""

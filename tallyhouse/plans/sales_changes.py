"""What changed in the sales tables since a past time, as rows to remove from and to add to a copy."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.lineage import live_loads, loads_until, log_is_small, rows_of_loads
from tallyhouse.sources.raw import load_batches, order_feed
from tallyhouse.sources.schemas import SALES_COLUMNS

SINCE = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)


def changelog(feed: DataFrame, loads: DataFrame, since: dt.datetime) -> DataFrame:
    """The difference between each table as it stood at ``since`` and as it is now.

    One row per distinct sales row whose number of copies differs: ``change_type`` is ``insert`` if there are more
    now, else ``delete``, and ``row_count`` is the difference. Every old copy counts -1 and every new one +1, so
    the loads that both versions share cancel out, and their rows are not read.
    """
    small = log_is_small(loads)
    old, new = live_loads(loads_until(loads, since), small), live_loads(loads, small)
    changed = (old.withColumn("copies", F.lit(-1)).union(new.withColumn("copies", F.lit(1)))
               .groupBy("target_table", "load_id").agg(F.sum("copies").alias("copies")).where("copies <> 0"))
    difference = (rows_of_loads(feed, changed, small, ["copies"]).groupBy("target_table", *SALES_COLUMNS)
                  .agg(F.sum("copies").alias("difference")).where("difference <> 0"))
    return difference.select("target_table", *SALES_COLUMNS,
                             F.when(F.col("difference") > 0, "insert").otherwise("delete").alias("change_type"),
                             F.abs("difference").alias("row_count"))


def run_sales_changelog(spark: SparkSession, source_dir: str, since: dt.datetime = SINCE) -> DataFrame:
    """The sales rows removed and added since ``since``."""
    return changelog(order_feed(spark, source_dir), load_batches(spark, source_dir), since)


_ROWS = ", ".join(f"f.{column}" for column in SALES_COLUMNS)

# Copies of each row in the version of 2025-07-01 count down, those in the current version count up.
SALES_CHANGELOG_SQL = f"""
WITH versions AS (
    SELECT is_old, target_table, batch_id,
           coalesce(max(CASE WHEN operation = 'replace' THEN batch_id END) OVER (PARTITION BY is_old, target_table), 0) AS base
    FROM load_batches, (VALUES (true), (false)) AS v(is_old)
    WHERE committed_at IS NOT NULL AND (NOT is_old OR committed_at <= TIMESTAMPTZ '2025-07-01 00:00:00+00')
), counted AS (
    SELECT v.target_table, {_ROWS}, CAST(sum(CASE WHEN is_old THEN -1 ELSE 1 END) AS BIGINT) AS difference
    FROM order_feed f JOIN versions v ON f.batch_id = v.batch_id AND v.batch_id >= v.base GROUP BY ALL
)
SELECT * EXCLUDE (difference), CASE WHEN difference > 0 THEN 'insert' ELSE 'delete' END AS change_type, abs(difference) AS row_count
FROM counted WHERE difference <> 0
"""

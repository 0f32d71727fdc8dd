"""Tables stored as folders of files, targets whose current version is empty, and edges of time and text."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from tallyhouse.plans import sales_quality
from tallyhouse.sources.json_records import parse_records
from tallyhouse.sources.schemas import SALES_COLUMNS
from tallyhouse.streaming import landing, monthly, trip_payloads

from .conftest import scale
from .helpers import assert_same_rows


@pytest.fixture
def folders(spark, scratch):
    """The small tables again, each as a folder of three files."""
    for name in ("order_feed", "load_batches", "trip_payloads", "column_specs"):
        spark.read.parquet(f"{scale('sf0.001')}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


@pytest.mark.parametrize("run", [landing.run_order_feed_stream_landing, monthly.run_monthly_sales_stream,
                                 trip_payloads.run_trip_payload_stream_flatten])
def test_streams_read_folders_and_single_files_alike(spark, folders, run):
    assert_same_rows(run(spark, folders).collect(), run(spark, scale("sf0.001")).collect())


def test_an_empty_current_version_fails_the_checks(spark, folders):
    batches = spark.read.parquet(f"{folders}/load_batches.parquet")
    empty = batches.where("committed_at is not null").limit(1).withColumns({
        "batch_id": F.lit(10**9).cast("long"), "target_table": F.lit("empty_store"), "operation": F.lit("replace")})
    empty.write.mode("append").parquet(f"{folders}/load_batches.parquet")

    def results(run):
        return [(row.check_name, row.passed) for row in run(spark, folders).where("target_table = 'empty_store'").collect()]

    assert results(sales_quality.run_check_row_count) == [("row_count", False)]
    assert results(sales_quality.run_check_freshness) == [("freshness", False)]
    assert results(sales_quality.run_check_not_null) == [("not_null", True)] * len(SALES_COLUMNS)
    report = results(sales_quality.run_quality_report)
    assert ("row_count", False) in report and ("freshness", False) in report


def test_text_that_ends_like_an_end_mark_is_refused(spark):
    # Made-up messages: one object, and an object followed by what could close the array around it.
    rows = [('{"a": "x"}',), ('{"a": "x"},"\\u0001"] junk',), ('{"a": "x"} {}',)]
    parsed = parse_records(spark.createDataFrame(rows, "text string"), "text", spark.createDataFrame([], "a string").schema)
    assert [row.is_valid for row in parsed.collect()] == [True, False, False]

"""Quality checks pass and fail where they should."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.operators import quality
from tallyhouse.plans import sales_quality as sq
from tallyhouse.sources.generator import generate_sales, inject_nulls
from tallyhouse.sources.schemas import SALES_COLUMNS, SALES_SCHEMA

from .conftest import scale
from .helpers import assert_same_rows, duckdb_over


def passed(df):
    return [r["passed"] for r in df.collect()]


def test_row_count_bounds(spark):
    rows = generate_sales(spark, 10, 1)
    assert passed(quality.check_row_count(rows, 10, 10)) == [True]
    assert passed(quality.check_row_count(rows, 1, 9)) == [False]
    assert passed(quality.check_row_count(rows.limit(0), 1)) == [False]


def test_schema_check(spark):
    rows = generate_sales(spark, 3, 1)
    reordered = rows.select(*reversed(rows.columns))
    assert all(passed(quality.check_schema(spark, reordered.schema, SALES_SCHEMA)))
    nullable = T.StructType([T.StructField(f.name, f.dataType, False) for f in SALES_SCHEMA.fields])
    assert all(passed(quality.check_schema(spark, rows.schema, nullable)))
    wrong = rows.withColumn("amount", F.col("amount").cast("string")).drop("order_status").withColumn("x", F.lit(1))
    got = {r["subject"]: (r["observed"], r["expected"], r["passed"])
           for r in quality.check_schema(spark, wrong.schema, SALES_SCHEMA).collect()}
    assert got["amount"] == ("string", "double", False)
    assert got["order_status"] == ("missing", "string", False)
    assert got["x"] == ("int", "extra", False)


def test_not_null(spark):
    rows = generate_sales(spark, 200, 1)
    assert all(passed(quality.check_not_null(rows, SALES_COLUMNS)))
    nulled = inject_nulls(rows, "order_id", SALES_COLUMNS[1:], 0.1, 1)
    results = {r["subject"]: r["passed"] for r in quality.check_not_null(nulled, SALES_COLUMNS).collect()}
    assert results["order_id"] and not any(v for k, v in results.items() if k != "order_id")


def test_freshness(spark):
    newest = dt.datetime(2025, 6, 1, 12, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(newest,), (None,)], "ts timestamp")
    age = dt.timedelta(hours=72)
    assert passed(quality.check_freshness(df, "ts", newest + age, age)) == [True]
    assert passed(quality.check_freshness(df, "ts", newest + age + dt.timedelta(seconds=1), age)) == [False]
    assert passed(quality.check_freshness(df, "ts", newest - age, age)) == [True]
    assert passed(quality.check_freshness(df.where("ts IS NULL"), "ts", newest, age)) == [False]
    assert passed(quality.check_freshness(df.limit(0), "ts", newest, age)) == [False]


def test_checks_on_test_tables_equal_sql(spark):
    source = scale("sf0.01")
    duck = duckdb_over(source)
    assert_same_rows(sq.run_check_row_count(spark, source).collect(), duck.execute(sq.CHECK_ROW_COUNT_SQL).fetchall())
    assert_same_rows(sq.run_check_not_null(spark, source).collect(), duck.execute(sq.CHECK_NOT_NULL_SQL).fetchall())
    assert_same_rows(sq.run_check_schema(spark, source).collect(), duck.execute(sq.CHECK_SCHEMA_SQL).fetchall())


def test_quality_report_has_every_result(spark):
    report = sq.run_quality_report(spark, scale("odd")).collect()
    targets = {r["target_table"] for r in report}
    for target in targets:
        names = [r["check_name"] for r in report if r["target_table"] == target]
        assert names.count("row_count") == 1 and names.count("freshness") == 1
        assert names.count("not_null") == 10 and names.count("schema") == 10


def test_duplicates(spark):
    rows = generate_sales(spark, 20, 1)
    clean = quality.check_duplicates(rows, SALES_COLUMNS).collect()[0]
    assert clean["passed"] and clean["observed"] == "0"
    repeated = rows.unionByName(rows.limit(3)).unionByName(rows.limit(1))
    dirty = quality.check_duplicates(repeated, SALES_COLUMNS).collect()[0]
    assert not dirty["passed"] and dirty["observed"] == "4"


def freshness_by_target(duck):
    """Brute force: newest order date per target compared with 2026-01-02 minus 72 hours."""
    rows = duck.execute(sq.CURRENT_SALES_SQL + """
        SELECT target_table, max(order_date) IS NOT NULL
               AND max(order_date) >= TIMESTAMPTZ '2026-01-02 00:00:00+00' - INTERVAL 72 HOUR
        FROM current_sales GROUP BY target_table""").fetchall()
    return dict(rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_freshness_and_report_equal_brute_force(spark, folder):
    source = scale(folder)
    duck = duckdb_over(source)
    fresh = freshness_by_target(duck)
    got = {r["target_table"]: r["passed"] for r in sq.run_check_freshness(spark, source).collect()}
    assert got == fresh
    report = sq.run_quality_report(spark, source).collect()
    by_key = {(r["target_table"], r["check_name"], r["subject"]): r["passed"] for r in report}
    for target, passed in fresh.items():
        assert by_key[(target, "freshness", "order_date")] == passed
    for row in duck.execute(sq.CHECK_NOT_NULL_SQL).fetchall():
        assert by_key[(row[0], "not_null", row[2])] == row[5]
    for row in duck.execute(sq.CHECK_ROW_COUNT_SQL).fetchall():
        assert by_key[(row[0], "row_count", row[0])] == row[5]
    for row in duck.execute(sq.CHECK_SCHEMA_SQL).fetchall():
        for target in fresh:
            assert by_key[(target, "schema", row[2])] == row[5]


def test_duplicates_stay_exact_when_fingerprints_collide(spark):
    # Hashing skips nulls, so these two different rows share a fingerprint.
    df = spark.createDataFrame([(None, "a"), ("a", None), ("b", "b"), ("b", "b")], "x string, y string")
    row = quality.check_duplicates(df, ["x", "y"]).collect()[0]
    assert row["observed"] == "1"
    grouped = spark.createDataFrame([("t", 1), ("u", 2), ("u", 2)], "g string, v int")
    got = {r["subject"]: r["observed"] for r in quality.check_duplicates(grouped, ["v"], group="g").collect()}
    assert got == {"t": "0", "u": "1"}

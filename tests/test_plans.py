"""Plan shapes: pruned scans, pushed filters, no Python evaluation, no needless shuffles."""

from __future__ import annotations

from tallyhouse.plans import current_sales as cs
from tallyhouse.plans import feed_keys, trips

from .conftest import scale


def plan_of(df) -> str:
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", previous)


def test_reports_read_only_needed_columns(spark):
    plan = plan_of(cs.run_sales_by_status(spark, scale("sf0.01")))
    assert "ReadSchema: struct<batch_id:bigint,amount:double,order_status:string>" in plan
    assert "BroadcastHashJoin" in plan


def test_category_filter_reaches_the_scan(spark):
    plan = plan_of(cs.run_filter_category(spark, scale("sf0.01")))
    assert "EqualTo(product_category,Electronics)" in plan


def test_no_python_evaluation_anywhere(spark):
    source = scale("sf0.01")
    jobs = [cs.run_sales_by_category, cs.run_monthly_sales, cs.run_top_countries, feed_keys.run_offset_keys,
            trips.run_flatten_snake_case, trips.run_ingest_records, trips.run_inject_nulls]
    for job in jobs:
        plan = plan_of(job(spark, source))
        assert "EvalPython" not in plan and "PythonUDF" not in plan and "MapInPandas" not in plan, job.__name__


def test_projection_jobs_do_not_shuffle(spark):
    source = scale("sf0.01")
    for job in (feed_keys.run_offset_keys, trips.run_flatten_snake_case, trips.run_inject_nulls):
        assert "Exchange" not in plan_of(job(spark, source)), job.__name__


def test_offset_keeps_nulls_and_refuses_overflow(spark):
    import pytest
    from pyspark.errors import PySparkException

    from tallyhouse.operators.keys import offset_keys

    fits = spark.createDataFrame([(1,), (None,), (2**31 - 1001,)], "order_id int")
    assert sorted(r[0] or 0 for r in offset_keys(fits, "order_id", 1000).collect()) == [0, 1001, 2**31 - 1]
    overflow = spark.createDataFrame([(2**31 - 1000,)], "order_id int")
    with pytest.raises(PySparkException, match="int range"):
        offset_keys(overflow, "order_id", 1000).collect()


def test_generator_does_not_shuffle(spark):
    from tallyhouse.sources.generator import generate_null_sales

    assert "Exchange" not in plan_of(generate_null_sales(spark, 1000, 3))


def test_feed_scan_is_limited_to_live_batches(spark):
    plan = plan_of(cs.run_sales_by_category(spark, scale("sf0.01")))
    assert "GreaterThanOrEqual(batch_id," in plan and "LessThanOrEqual(batch_id," in plan

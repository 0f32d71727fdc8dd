"""Generated sales and injected nulls: reproducible at any partitioning and within their laws."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pytest
from pyspark.sql import functions as F

from tallyhouse.functions.draws import draw
from tallyhouse.sources.generator import CATEGORY_BANDS, STATUSES, generate_null_sales, generate_sales, inject_nulls
from tallyhouse.sources.schemas import SALES_SCHEMA

from .conftest import scale


def test_same_rows_at_any_partitioning(spark):
    a = generate_sales(spark, 2000, 7, partitions=1)
    b = generate_sales(spark, 2000, 7, partitions=13)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert generate_sales(spark, 2000, 8).exceptAll(a).count() > 1900


def test_values_follow_the_declared_laws(spark):
    rows = generate_sales(spark, 5000, 42, first_id=11).collect()
    assert [r["order_id"] for r in rows] == list(range(11, 5011))
    shape = [(f.name, f.dataType) for f in generate_sales(spark, 1, 1).schema.fields]
    assert shape == [(f.name, f.dataType) for f in SALES_SCHEMA.fields]
    for r in rows:
        low, high = CATEGORY_BANDS[r["product_category"]]
        assert low <= r["amount"] <= high and round(r["amount"], 2) == r["amount"]
        assert dt.datetime(2025, 1, 1) <= r["order_date"] <= dt.datetime(2026, 1, 1)
        assert r["order_date"].time() == dt.time(0) and r["order_status"] in STATUSES
        assert all(r[c] for c in ("customer_name", "customer_email", "customer_city", "customer_country",
                                  "product_name"))
    assert {r["product_category"] for r in rows} == set(CATEGORY_BANDS)
    assert len({r["order_date"] for r in rows}) == 366


def test_ids_beyond_int_are_refused(spark):
    with pytest.raises(ValueError, match="int"):
        generate_sales(spark, 10, 1, first_id=2**31 - 5)


def test_draws_agree_with_duckdb(spark):
    got = [r[0] for r in spark.range(1, 50).select(draw(42, "amount", F.col("id"))).collect()]
    want = [r[0] for r in duckdb.sql(
        "SELECT ('0x' || substr(md5('42:amount:' || i), 1, 8))::BIGINT FROM range(1, 50) t(i) ORDER BY i").fetchall()]
    assert got == want


def test_null_sales_laws(spark):
    n, p = 4000, 0.1
    rows = generate_null_sales(spark, n, 5, p)
    base = generate_sales(spark, n, 5)
    assert rows.where(F.col("order_id").isNull()).count() == 0
    joined = rows.alias("r").join(base.alias("b"), "order_id")
    bound = 4 * math.sqrt(p * (1 - p) / n)
    for column in SALES_SCHEMA.fieldNames()[1:]:
        share = rows.where(F.col(column).isNull()).count() / n
        assert abs(share - p) <= bound, column
        assert joined.where(F.col(f"r.{column}").isNotNull() & (F.col(f"r.{column}") != F.col(f"b.{column}"))).count() == 0
    both = rows.where(F.col("amount").isNull() & F.col("order_status").isNull()).count() / n
    assert abs(both - p * p) <= 4 * math.sqrt(p * p * (1 - p * p) / n)


def test_inject_nulls_on_payloads(spark):
    payloads = spark.read.parquet(f"{scale('sf0.01')}/trip_payloads.parquet")
    out = inject_nulls(payloads, "payload_id", ["source_file", "received_at", "payload"], 0.1, 42)
    again = inject_nulls(payloads.repartition(5), "payload_id", ["source_file", "received_at", "payload"], 0.1, 42)
    assert out.exceptAll(again).count() == 0
    assert out.count() == payloads.count() and out.where(F.col("payload_id").isNull()).count() == 0


def test_columns_follow_the_declared_schema(spark):
    from pyspark.sql import types as T

    reordered = T.StructType(list(reversed(SALES_SCHEMA.fields)))
    rows = generate_sales(spark, 5, 3, schema=reordered)
    assert rows.columns == [f.name for f in reordered.fields]
    same = generate_sales(spark, 5, 3).select(*rows.columns)
    assert rows.exceptAll(same).count() == 0
    with pytest.raises(ValueError, match="no values"):
        generate_sales(spark, 5, 3, schema=T.StructType([T.StructField("unknown", T.StringType())]))

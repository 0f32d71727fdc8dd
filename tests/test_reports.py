"""Sales reports: exact money, ordering, ties and empty input; and equality with SQL on the test tables."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tallyhouse.operators import reports
from tallyhouse.plans import current_sales as cs
from tallyhouse.sources.schemas import SALES_SCHEMA

from .conftest import scale
from .helpers import assert_same_rows, duckdb_over


def sale(order_id, category="Books", amount=10.0, country="Polska", status="completed",
         day=dt.datetime(2025, 3, 5)):
    return (order_id, "N", "e@example.com", "C", country, "P", category, amount, day, status)


@pytest.fixture
def sales(spark):
    return lambda rows: spark.createDataFrame(rows, SALES_SCHEMA)


def test_mean_rounds_half_cents_away_from_zero(sales):
    rows = [sale(1, "A", 0.01), sale(2, "A", 0.02), sale(3, "B", -0.01), sale(4, "B", -0.02),
            sale(5, "C", None), sale(6, "C", None), sale(7, "D", 0.1), sale(8, "D", 0.2)]
    got = {r["product_category"]: r for r in reports.sales_by_category(sales(rows)).collect()}
    assert got["A"]["avg_order_value"] == 0.02 and got["A"]["total_revenue"] == 0.03
    assert got["B"]["avg_order_value"] == -0.02 and got["B"]["total_revenue"] == -0.03
    assert got["C"]["avg_order_value"] is None and got["C"]["total_revenue"] is None
    assert got["C"]["num_orders"] == 2
    assert got["D"]["total_revenue"] == 0.3 and got["D"]["avg_order_value"] == 0.15


def test_mean_matches_decimal_brute_force(sales):
    import random

    rng = random.Random(3)
    amounts = [round(rng.uniform(-50, 2000), 2) for _ in range(400)]
    rows = [sale(i, f"g{i % 7}", a) for i, a in enumerate(amounts)]
    got = {r["product_category"]: r["avg_order_value"] for r in reports.sales_by_category(sales(rows)).collect()}
    for g in range(7):
        values = [Decimal(str(a)) for i, a in enumerate(amounts) if i % 7 == g]
        mean = sum(values) / len(values)
        magnitude = abs(mean).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert got[f"g{g}"] == float(magnitude if mean >= 0 else -magnitude)


def test_category_order_and_refunds_count(sales):
    rows = [sale(1, "X", 5.0, status="refunded"), sale(2, "Y", 7.0, status="cancelled"), sale(3, "Z", 7.0)]
    ordered = [r["product_category"] for r in reports.sales_by_category(sales(rows)).collect()]
    assert ordered == ["Y", "Z", "X"]


def test_top_countries_ties_and_null_revenue(sales):
    rows = [sale(i, country=f"C{i:02d}", amount=100.0 - i) for i in range(9)]
    rows += [sale(20, country="Tie-b", amount=50.0), sale(21, country="Tie-a", amount=50.0),
             sale(22, country=None, amount=None), sale(23, country="Low", amount=1.0)]
    got = [r["customer_country"] for r in reports.top_countries(sales(rows)).collect()]
    assert got == [f"C{i:02d}" for i in range(9)] + ["Tie-a"]
    everything = [r["customer_country"] for r in reports.top_countries(sales(rows), 20).collect()]
    assert everything[-1] is None


def test_months_without_orders_are_absent(sales):
    rows = [sale(1, day=dt.datetime(2025, 1, 31, 23, 59)), sale(2, day=dt.datetime(2025, 3, 1)),
            sale(3, day=None, amount=4.0), sale(4, day=dt.datetime(1970, 1, 1), amount=None)]
    got = [(r["month"], r["total_sales"]) for r in reports.monthly_sales(sales(rows)).collect()]
    assert got == [(dt.datetime(1970, 1, 1), None), (dt.datetime(2025, 1, 1), 10.0),
                   (dt.datetime(2025, 3, 1), 10.0), (None, 4.0)]


def test_empty_table(sales):
    empty = sales([])
    assert reports.total_records(empty).collect()[0]["total_records"] == 0
    assert reports.sales_by_status(empty).count() == 0


def test_filter_is_exact(sales):
    rows = [sale(1, "Electronics"), sale(2, "electronics"), sale(3, " Electronics"), sale(4, None)]
    assert [r["order_id"] for r in reports.filter_category(sales(rows), "Electronics").collect()] == [1]


def test_preview_takes_smallest_ids_nulls_last(sales):
    rows = [sale(None)] + [sale(i) for i in range(30, 0, -1)]
    got = [r["order_id"] for r in reports.preview_rows(sales(rows), 10).collect()]
    assert got == list(range(1, 11))


REPORTS = [
    ("total_records", cs.run_total_records, cs.TOTAL_RECORDS_SQL, False),
    ("sales_by_category", cs.run_sales_by_category, cs.SALES_BY_CATEGORY_SQL, True),
    ("sales_by_status", cs.run_sales_by_status, cs.SALES_BY_STATUS_SQL, True),
    ("monthly_sales", cs.run_monthly_sales, cs.MONTHLY_SALES_SQL, True),
    ("top_countries", cs.run_top_countries, cs.TOP_COUNTRIES_SQL, True),
    ("filter_category", cs.run_filter_category, cs.FILTER_CATEGORY_SQL, False),
    ("category_monthly_sales", cs.run_category_monthly_sales, cs.CATEGORY_MONTHLY_SALES_SQL, True),
    ("sales_report_as_of", cs.run_sales_report_as_of, cs.SALES_REPORT_AS_OF_SQL, True),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,ordered", REPORTS, ids=[r[0] for r in REPORTS])
def test_report_equals_sql(spark, folder, name, job, sql, ordered):
    source = scale(folder)
    assert_same_rows(job(spark, source).collect(), duckdb_over(source).execute(sql).fetchall(), ordered)


def test_preview_on_test_tables(spark):
    source = scale("sf0.01")
    ids = [r["order_id"] for r in cs.run_preview_rows(spark, source).collect()]
    smallest = [r[0] for r in duckdb_over(source).execute(
        cs.CURRENT_SALES_SQL + "SELECT order_id FROM current_sales ORDER BY order_id NULLS LAST LIMIT 10").fetchall()]
    assert ids == smallest


def test_latest_status_takes_the_latest_load(spark):
    from pyspark.sql import functions as F

    rows = [(1, sale(7, status="pending")), (3, sale(7, status="completed")), (3, sale(7, status="refunded")),
            (2, sale(8, status="pending")), (4, sale(None, status="cancelled")), (5, sale(9, status=None)),
            (5, sale(9, status=None))]
    df = spark.createDataFrame([(load, *r) for load, r in rows], "load_id long, " + ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in SALES_SCHEMA.fields)).withColumn("target_table", F.lit("t"))
    got = {r["order_id"]: (r["order_status"], r["load_id"], r["deliveries"])
           for r in reports.latest_order_status(df).collect()}
    assert got == {7: ("refunded", 3, 3), 8: ("pending", 2, 1), 9: (None, 5, 2)}

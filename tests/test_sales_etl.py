"""The scheduled run and the interactive replace-then-append session."""

from __future__ import annotations

import datetime as dt

from tallyhouse.plans.sales_etl import sales_notebook_run
from tallyhouse.sources.raw import column_specs
from tallyhouse.sources.schemas import declared_schema

from .conftest import scale


def declared(spark):
    return declared_schema(column_specs(spark, scale("sf0.001")), "sales")


def test_notebook_session(spark, scratch):
    row = sales_notebook_run(spark, scratch, declared(spark)).collect()[0]
    assert row.asDict() == {"records_after_replace": 1000, "records_after_append": 1500,
                            "distinct_order_ids": 1500, "version_count": 2, "records_at_first_snapshot": 1000}

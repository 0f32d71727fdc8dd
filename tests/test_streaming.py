"""Streams: every delivered row lands once across restarts, totals equal the batch answer."""

from __future__ import annotations

import threading
import time

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import joins
from tallyhouse.operators.lineage import current_rows
from tallyhouse.operators.reports import monthly_sales
from tallyhouse.plans import trips
from tallyhouse.plans.current_sales import MONTHLY_SALES_SQL
from tallyhouse.sources.raw import load_batches, order_feed
from tallyhouse.streaming import monthly, sales_tables
from tallyhouse.streaming.landing import land_stream
from tallyhouse.streaming.sources import parquet_stream
from tallyhouse.streaming.trip_payloads import flatten_payload_stream

from .conftest import scale
from .helpers import assert_same_rows, duckdb_over


def deliver(feed, folder, condition, name):
    feed.where(condition).coalesce(1).write.parquet(f"{folder}/{name}")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_landing_is_exactly_once_across_restarts(spark, scratch, folder):
    feed = order_feed(spark, scale(folder))
    inbound = f"{scratch}/inbound"
    deliver(feed, inbound, "batch_id <= 2", "first")
    table, checkpoint = f"{scratch}/landing", f"{scratch}/checkpoint"
    first = land_stream(parquet_stream(spark, f"{inbound}/*"), table, checkpoint)
    assert first.count() == feed.where("batch_id <= 2").count()
    # Restart with nothing new: nothing doubles.
    assert land_stream(parquet_stream(spark, f"{inbound}/*"), table, checkpoint).count() == first.count()
    deliver(feed, inbound, "batch_id > 2", "second")
    landed = land_stream(parquet_stream(spark, f"{inbound}/*"), table, checkpoint)
    assert landed.exceptAll(feed).count() == 0 and feed.exceptAll(landed).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_monthly_totals_count_late_rows_once(spark, scratch, folder, monkeypatch):
    source = scale(folder)
    feed, log = order_feed(spark, source), load_batches(spark, source)
    inbound = f"{scratch}/inbound"
    deliver(feed, inbound, "batch_id % 2 = 1", "odd")
    table, checkpoint = f"{scratch}/partials", f"{scratch}/checkpoint"
    monthly.keep_monthly_partials(parquet_stream(spark, f"{inbound}/*"), table, checkpoint)
    deliver(feed, inbound, "batch_id % 2 = 0", "even")
    # The second time nothing is new, and nothing is added.
    for _ in range(2):
        monthly.keep_monthly_partials(parquet_stream(spark, f"{inbound}/*"), table, checkpoint)
    expected = duckdb_over(source).execute(MONTHLY_SALES_SQL).fetchall()
    assert_same_rows(monthly.monthly_totals(spark, table, log).collect(), expected, ordered=True)
    monkeypatch.setattr(joins, "BROADCAST_MAX_ROWS", 0)
    assert_same_rows(monthly.monthly_totals(spark, table, log).collect(), expected, ordered=True)


def test_a_later_replace_takes_rows_out_of_the_monthly_totals(spark, scratch):
    source = scale("sf0.001")
    feed, log = order_feed(spark, source), load_batches(spark, source)
    inbound, table, checkpoint = f"{scratch}/inbound", f"{scratch}/partials", f"{scratch}/checkpoint"
    deliver(feed, inbound, "true", "all")
    monthly.keep_monthly_partials(parquet_stream(spark, f"{inbound}/*"), table, checkpoint)
    replaces = [row.load_id for row in log.where("operation = 'replace' and committed_at is not null").orderBy("load_id").collect()]
    assert len(replaces) > 1
    for until in (replaces[-1] - 1, replaces[-1]):
        known = log.where(F.col("load_id") <= until)
        expected = monthly_sales(current_rows(feed, known)).collect()
        assert monthly.monthly_totals(spark, table, known).collect() == expected


class Deliveries:
    """An inbound folder that the feed and the delivery log of ``source`` reach piece by piece."""

    def __init__(self, spark, source, folder):
        self.spark, self.folder, self.number = spark, folder, 0
        self.tables = {"rows": order_feed(spark, source), "notices": spark.read.parquet(f"{source}/load_batches.parquet")}

    def bring(self, name, condition):
        self.number += 1
        deliver(self.tables[name], f"{self.folder}/{name}", condition, f"part{self.number}")

    def take_up(self, tables):
        sales_tables.take_up_deliveries(parquet_stream(self.spark, f"{self.folder}/rows/*"), parquet_stream(self.spark, f"{self.folder}/notices/*"), tables)


def test_running_load_takes_up_what_arrives_and_stops(spark, scratch):
    source, inbound, tables, stop = scale("sf0.001"), f"{scratch}/in", f"{scratch}/out", threading.Event()
    spark.read.parquet(f"{source}/load_batches.parquet").write.parquet(f"{inbound}/load_batches.parquet")
    feed = order_feed(spark, source)
    feed.where("batch_id <= 2").write.parquet(f"{inbound}/order_feed.parquet")
    load = threading.Thread(target=sales_tables.keep_current, args=(spark, inbound, tables, 0.1, stop))
    load.start()
    feed.where("batch_id > 2").write.mode("append").parquet(f"{inbound}/order_feed.parquet")
    expected = current_rows(feed, load_batches(spark, source)).count()
    patience = time.monotonic() + 60
    while sales_tables.read_current_sales(spark, tables).count() != expected and time.monotonic() < patience:
        time.sleep(0.5)
    stop.set()
    load.join()
    assert sales_tables.read_current_sales(spark, tables).count() == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_payload_stream_equals_batch_ingest(spark, scratch, folder):
    source = scale(folder)
    payloads = trips.trip_payloads(spark, source)
    schema = trips.trip_schema(spark, source)
    inbound = f"{scratch}/inbound"
    deliver(payloads, inbound, "payload_id % 3 = 0", "a")
    path, checkpoint = f"{scratch}/messages", f"{scratch}/checkpoint"
    flatten_payload_stream(parquet_stream(spark, f"{inbound}/*"), schema, path, checkpoint)
    deliver(payloads, inbound, "payload_id % 3 <> 0", "b")
    streamed = flatten_payload_stream(parquet_stream(spark, f"{inbound}/*"), schema, path, checkpoint)
    batch_path = f"{scratch}/batch"
    trips.write_classified(payloads, schema, batch_path)
    batch = trips.read_classified(spark, batch_path, schema, "valid")
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0
    quarantined = trips.read_classified(spark, path, schema, "quarantine").count()
    assert quarantined + streamed.count() == payloads.count()

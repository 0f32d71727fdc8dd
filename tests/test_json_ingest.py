"""JSON ingest: which records are valid, what they parse to, and the quarantine."""

from __future__ import annotations

import datetime as dt
import json
import re

import pytest

from tallyhouse.plans import trips
from tallyhouse.sources.json_records import ingest_records, parse_records
from tallyhouse.sources.schemas import TRIP_SCHEMA

from .conftest import scale

GOOD = {"driver_ID": "D1", "customer_id": 5000000001,
        "transactionRecord": {"transaction_id": "T1", "trip_info": {"trip_id": "R1", "pricing": {
            "base_fare": 12, "route_data": {"route_name": "Łąka → Wieś", "segments": [
                {"SEGMENT_ID": "S1", "_Metrics": [{"metricValue": 1.5}, {"metricValue": None}]}]}}},
            "createdAt": "2025-01-01T10:00:00.5+02:00"},
        "COORDINATES": [[[1, 2.5], [3, 4]]]}


def variant(**changes):
    record = json.loads(json.dumps(GOOD))
    for path, value in changes.items():
        node = record
        keys = path.split("__")
        for key in keys[:-1]:
            node = node[key]
        if value is KeyError:
            del node[keys[-1]]
        else:
            node[keys[-1]] = value
    return json.dumps(record)


# Made-up messages for the test, one per rule: (text, valid?)
CASES = [
    (json.dumps(GOOD), True),
    ("  \n" + json.dumps(GOOD) + "\n ", True),
    (json.dumps(GOOD, ensure_ascii=True), True),
    (json.dumps(GOOD, indent=2), True),
    (variant(extra_field="ignored"), True),
    (variant(driver_ID=KeyError), True),
    (variant(transactionRecord__trip_info__pricing=None), True),
    (variant(COORDINATES=[]), True),
    (variant(transactionRecord__createdAt="2025-01-01T10:00:00Z"), True),
    (variant(transactionRecord__createdAt="2025-01-01T10:00:00+02"), True),
    (variant(customer_id=9223372036854775807), True),
    ("﻿" + json.dumps(GOOD), False),
    (json.dumps(GOOD)[:-5], False),
    ("", False),
    ("null", False),
    ("[]", False),
    ("not json", False),
    (json.dumps(GOOD) + " " + json.dumps(GOOD), False),
    (json.dumps(GOOD) + "]", False),
    (variant(customer_id="n/a"), False),
    (variant(customer_id=5.0), False),
    (variant(customer_id=9223372036854775808), False),
    (variant(driver_ID=12345), False),
    (variant(transactionRecord__trip_info__pricing__base_fare="12"), False),
    (variant(transactionRecord__createdAt="2025-01-01T10:00:00"), False),
    (variant(transactionRecord__createdAt="yesterday"), False),
    (variant(transactionRecord__trip_info="flat"), False),
    (variant(COORDINATES=[[[1, "x"]]]), False),
    (variant(COORDINATES={"a": 1}), False),
    (variant(transactionRecord__trip_info__pricing__route_data__segments=[{"SEGMENT_ID": 7}]), False),
    (variant(Driver_ID="D1", driver_ID=KeyError), True),
    (variant(transactionRecord__trip_info__pricing__route_data__segments=[
        {"SEGMENT_ID": "S", "_Metrics": [{"metricValue": "x"}]}]), False),
    (variant(transactionRecord__trip_info__pricing__route_data__segments=[{"SEGMENT_ID": "S", "_Metrics": [5]}]), False),
    (variant(transactionRecord__trip_info__pricing__route_data__segments=[
        {"SEGMENT_ID": "S", "_Metrics": [{"metricValue": 1}, {"metricValue": "1"}]}]), False),
    (variant(transactionRecord__trip_info__pricing__route_data__segments=[
        {"SEGMENT_ID": "S", "_Metrics": [None, {"metricValue": 1}, {"other": True}]}, {"_Metrics": []}]), True),
    (variant(transactionRecord__trip_info__pricing__route_data__segments=[
        {"SEGMENT_ID": "S", "_Metrics": {"metricValue": 1}}]), False),
]


def test_validity_rules(spark):
    df = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(CASES)], "payload_id long, payload string")
    got = {r["payload_id"]: r["is_valid"] for r in parse_records(df, "payload", TRIP_SCHEMA).collect()}
    assert got == {i: ok for i, (_, ok) in enumerate(CASES)}


def test_parsed_values(spark):
    df = spark.createDataFrame([(1, json.dumps(GOOD)), (2, "oops")], "payload_id long, payload string")
    valid, quarantine = ingest_records(df, "payload", TRIP_SCHEMA, ["payload_id"])
    row = valid.collect()[0]
    assert row["payload_id"] == 1 and row["customer_id"] == 5000000001
    assert row["transactionRecord"]["createdAt"] == dt.datetime(2025, 1, 1, 8, 0, 0, 500000)
    assert row["transactionRecord"]["trip_info"]["pricing"]["base_fare"] == 12.0
    assert row["COORDINATES"] == [[[1.0, 2.5], [3.0, 4.0]]]
    assert [(r["payload_id"], r["payload"]) for r in quarantine.collect()] == [(2, "oops")]


_ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:\d{2})?)$")


def test_offset_of_hours_only_is_converted(spark):
    message = variant(transactionRecord__createdAt="2025-01-01T10:00:00+02")
    rows = parse_records(spark.createDataFrame([(1, message)], "payload_id long, payload string"), "payload", TRIP_SCHEMA)
    assert "2025-01-01 08:00:00" in rows.selectExpr("to_json(struct(*), map('timestampFormat', 'yyyy-MM-dd HH:mm:ss')) j").first().j


def brute_force_valid(text: str) -> bool:
    """Validity of one message, checked with Python's json module."""
    def no_dupes(pairs):
        keys = [k for k, _ in pairs]
        if len(keys) != len(set(keys)):
            raise ValueError("duplicate key")
        return dict(pairs)

    try:
        value = json.loads(text, object_pairs_hook=no_dupes)
    except (ValueError, RecursionError):
        return False
    if text.startswith("﻿") or not isinstance(value, dict):
        return False

    def fits(v, kind):
        if v is None:
            return True
        if kind == "string":
            return isinstance(v, str)
        if kind == "long":
            return isinstance(v, int) and not isinstance(v, bool) and -2**63 <= v < 2**63
        if kind == "double":
            return isinstance(v, (int, float)) and not isinstance(v, bool)
        if kind == "ts":
            return isinstance(v, str) and bool(_ISO.match(v))
        if isinstance(kind, list):
            return isinstance(v, list) and all(fits(e, kind[0]) for e in v)
        return isinstance(v, dict) and all(fits(v.get(k), t) for k, t in kind.items())

    metric = {"metricValue": "double"}
    segment = {"SEGMENT_ID": "string", "_Metrics": [metric]}
    shape = {"driver_ID": "string", "customer_id": "long", "COORDINATES": [[["double"]]],
             "transactionRecord": {"transaction_id": "string", "createdAt": "ts", "trip_info": {
                 "trip_id": "string", "pricing": {"base_fare": "double", "route_data": {
                     "route_name": "string", "segments": [segment]}}}}}
    return fits(value, shape)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_validity_equals_brute_force_on_test_tables(spark, folder):
    payloads = trips.trip_payloads(spark, scale(folder))
    got = {r["payload_id"]: r["is_valid"] for r in parse_records(payloads, "payload", TRIP_SCHEMA)
           .select("payload_id", "is_valid").collect()}
    want = {r["payload_id"]: brute_force_valid(r["payload"]) for r in payloads.collect()}
    assert got == want


def test_flat_table_and_quarantine_split_every_message(spark, scratch):
    source = scale("sf0.01")
    schema = trips.trip_schema(spark, source)
    trips.write_classified(trips.trip_payloads(spark, source), schema, scratch)
    flat = trips.read_classified(spark, scratch, schema, "valid")
    quarantined = trips.read_classified(spark, scratch, schema, "quarantine")
    total = trips.trip_payloads(spark, source).count()
    assert flat.count() + quarantined.count() == total
    assert flat.columns == ["payload_id", "driver_id", "customer_id", "coordinates",
                            "transaction_record_transaction_id", "transaction_record_created_at",
                            "transaction_record_trip_info_trip_id", "transaction_record_trip_info_pricing_base_fare",
                            "transaction_record_trip_info_pricing_route_data_route_name",
                            "transaction_record_trip_info_pricing_route_data_segments"]
    assert quarantined.where("payload IS NULL OR reason IS NULL").count() == 0

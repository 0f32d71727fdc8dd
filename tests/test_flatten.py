"""Flattening structs breadth-first, renaming to snake_case, and their edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import types as T

from tallyhouse.operators.flatten import (flatten_snake_case, flatten_structs, flattened_columns,
                                          rename_snake_case)
from tallyhouse.sources.schemas import TRIP_SCHEMA

# A made-up ride: two segments with three and two metrics, and a 2x2x2 coordinate array.
SAMPLE = (
    "DRV-TEST-1", 5_000_000_001,
    {"transaction_id": "TXN-1",
     "trip_info": {"trip_id": "TRIP-1",
                   "pricing": {"base_fare": 12.5,
                               "route_data": {"route_name": "A → B",
                                              "segments": [
                                                  {"SEGMENT_ID": "S1", "_Metrics": [{"metricValue": 1.0},
                                                                                     {"metricValue": 2.0},
                                                                                     {"metricValue": 3.0}]},
                                                  {"SEGMENT_ID": "S2", "_Metrics": [{"metricValue": 4.0},
                                                                                     {"metricValue": 5.0}]}]}}},
     "createdAt": dt.datetime(2025, 1, 2, 3, 4, 5)},
    [[[1.0, 2.0], [3.0, 4.0]], [[5.0, 6.0], [7.0, 8.0]]],
)

SNAKE_COLUMNS = [
    "driver_id", "customer_id", "coordinates", "transaction_record_transaction_id",
    "transaction_record_created_at", "transaction_record_trip_info_trip_id",
    "transaction_record_trip_info_pricing_base_fare",
    "transaction_record_trip_info_pricing_route_data_route_name",
    "transaction_record_trip_info_pricing_route_data_segments",
]


@pytest.fixture
def trips(spark):
    # Second row: the pricing struct is null; third row: empty arrays.
    no_pricing = (SAMPLE[0], SAMPLE[1], {**SAMPLE[2], "trip_info": {"trip_id": "TRIP-2", "pricing": None}}, None)
    empty = (None, None, {**SAMPLE[2], "trip_info": {"trip_id": "TRIP-3", "pricing": {
        "base_fare": None, "route_data": {"route_name": None, "segments": []}}}}, [])
    return spark.createDataFrame([SAMPLE, no_pricing, empty], TRIP_SCHEMA)


def test_breadth_first_order_and_names(trips):
    flat = flatten_snake_case(trips)
    assert flat.columns == SNAKE_COLUMNS
    raw = flatten_structs(trips)
    assert raw.columns[:5] == ["driver_ID", "customer_id", "COORDINATES", "transactionRecord_transaction_id",
                               "transactionRecord_createdAt"]
    assert [f.dataType.simpleString() for f in flat.schema.fields][-1] == (
        "array<struct<SEGMENT_ID:string,_Metrics:array<struct<metricValue:double>>>>")


def test_values_nulls_and_arrays(trips):
    rows = flatten_snake_case(trips).collect()
    assert len(rows) == 3
    first, second, third = rows
    assert first["transaction_record_trip_info_pricing_base_fare"] == 12.5
    assert first["transaction_record_created_at"] == dt.datetime(2025, 1, 2, 3, 4, 5)
    assert [s["SEGMENT_ID"] for s in first["transaction_record_trip_info_pricing_route_data_segments"]] == ["S1", "S2"]
    assert first["coordinates"] == SAMPLE[3]
    assert second["transaction_record_trip_info_pricing_base_fare"] is None
    assert second["transaction_record_trip_info_pricing_route_data_segments"] is None
    assert second["coordinates"] is None
    assert third["transaction_record_trip_info_pricing_route_data_segments"] == []
    assert third["coordinates"] == []


def test_flatten_is_idempotent_and_keeps_rows(trips):
    once = flatten_structs(trips)
    twice = flatten_structs(once)
    assert twice.columns == once.columns
    assert sorted(map(repr, twice.collect())) == sorted(map(repr, once.collect()))


def test_no_struct_returns_input(spark):
    df = spark.createDataFrame([(1, "a")], "a int, b string")
    assert flatten_structs(df) is df


def test_zero_rows(spark):
    df = spark.createDataFrame([], TRIP_SCHEMA)
    assert flatten_snake_case(df).count() == 0
    assert flatten_snake_case(df).columns == SNAKE_COLUMNS


def test_empty_struct_disappears_and_maps_stay_opaque(spark):
    schema = T.StructType([
        T.StructField("id", T.IntegerType()),
        T.StructField("nothing", T.StructType([])),
        T.StructField("left", T.StructType([T.StructField("x", T.IntegerType())])),
        T.StructField("right", T.StructType([T.StructField("x", T.IntegerType())])),
        T.StructField("by_key", T.MapType(T.StringType(), T.StructType([T.StructField("v", T.IntegerType())]))),
    ])
    df = spark.createDataFrame([(1, {}, {"x": 2}, {"x": 3}, {"k": {"v": 4}})], schema)
    flat = flatten_structs(df)
    assert flat.columns == ["id", "by_key", "left_x", "right_x"]
    assert flat.first()["by_key"]["k"]["v"] == 4


def test_dot_inside_a_name_works(spark):
    schema = T.StructType([T.StructField("a.b", T.StructType([T.StructField("c", T.IntegerType())]))])
    flat = flatten_structs(spark.createDataFrame([({"c": 7},)], schema))
    assert flat.columns == ["a.b_c"]
    assert flat.first()[0] == 7


def test_clashes_are_errors(spark):
    clash = T.StructType([T.StructField("a_b", T.IntegerType()),
                          T.StructField("a", T.StructType([T.StructField("b", T.IntegerType())]))])
    with pytest.raises(ValueError, match="a_b"):
        flatten_structs(spark.createDataFrame([], clash))
    renamed = T.StructType([T.StructField("userId", T.IntegerType()), T.StructField("user_id", T.IntegerType())])
    with pytest.raises(ValueError, match="user_id"):
        rename_snake_case(spark.createDataFrame([], renamed))


def test_rename_keeps_nested_names(trips):
    renamed = rename_snake_case(trips)
    assert renamed.columns == ["driver_id", "customer_id", "transaction_record", "coordinates"]
    assert renamed.schema["transaction_record"].dataType.fieldNames() == ["transaction_id", "trip_info", "createdAt"]


def test_column_list_for_schema():
    listed = flattened_columns(TRIP_SCHEMA)
    assert [n for _, n, _ in listed] == SNAKE_COLUMNS
    assert listed[2] == (3, "coordinates", "array<array<array<double>>>")


def test_one_projection_and_pruned_scan(spark, scratch):
    path = f"{scratch}/trips"
    spark.createDataFrame([SAMPLE], TRIP_SCHEMA).write.parquet(path)
    flat = flatten_snake_case(spark.read.schema(TRIP_SCHEMA).parquet(path))
    plan = flat._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    one_leaf = flat.select("transaction_record_trip_info_pricing_base_fare")
    scan = one_leaf._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<transactionRecord:struct<trip_info:struct<pricing:struct<base_fare:double>>>>" in scan

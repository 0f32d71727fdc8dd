"""Declared schemas and type text.

Column specs are a small table of ``(table_name, column_name, ordinal, data_type,
declared_nullable)`` rows. A declared schema is built from them on the driver: it is metadata, a
handful of rows, and it is needed before any data is read so that nothing is ever inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The ten columns of a sales row, in declared order.
SALES_COLUMNS = [
    "order_id", "customer_name", "customer_email", "customer_city", "customer_country",
    "product_name", "product_category", "amount", "order_date", "order_status",
]

SALES_SCHEMA = T.StructType([
    T.StructField("order_id", T.IntegerType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("customer_email", T.StringType()),
    T.StructField("customer_city", T.StringType()),
    T.StructField("customer_country", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("product_category", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("order_date", T.TimestampType()),
    T.StructField("order_status", T.StringType()),
])

_METRIC = T.StructType([T.StructField("metricValue", T.DoubleType())])
_SEGMENT = T.StructType([T.StructField("SEGMENT_ID", T.StringType()),
                         T.StructField("_Metrics", T.ArrayType(_METRIC))])
_ROUTE = T.StructType([T.StructField("route_name", T.StringType()),
                       T.StructField("segments", T.ArrayType(_SEGMENT))])
_PRICING = T.StructType([T.StructField("base_fare", T.DoubleType()), T.StructField("route_data", _ROUTE)])
_TRIP_INFO = T.StructType([T.StructField("trip_id", T.StringType()), T.StructField("pricing", _PRICING)])

# The nested ride record: a payment record four structs deep and a three-level coordinate array.
TRIP_SCHEMA = T.StructType([
    T.StructField("driver_ID", T.StringType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("transactionRecord", T.StructType([
        T.StructField("transaction_id", T.StringType()),
        T.StructField("trip_info", _TRIP_INFO),
        T.StructField("createdAt", T.TimestampType()),
    ])),
    T.StructField("COORDINATES", T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType())))),
])


def type_text(data_type: T.DataType) -> str:
    """Lower-case SQL type text without blanks, e.g. ``array<struct<a:int>>``; nested names keep case."""
    if isinstance(data_type, T.StructType):
        inner = ",".join(f"{f.name}:{type_text(f.dataType)}" for f in data_type.fields)
        return f"struct<{inner}>"
    if isinstance(data_type, T.ArrayType):
        return f"array<{type_text(data_type.elementType)}>"
    if isinstance(data_type, T.MapType):
        return f"map<{type_text(data_type.keyType)},{type_text(data_type.valueType)}>"
    return data_type.simpleString()


def parse_type(text: str) -> T.DataType:
    """Parse SQL type text such as ``array<array<double>>``."""
    return T.DataType.fromDDL(text)


def declared_schema(specs: DataFrame, table_name: str) -> T.StructType:
    """The schema declared for ``table_name``: columns by ordinal, declared nullability kept."""
    rows = (specs.where(F.col("table_name") == table_name)
            .select("column_name", "ordinal", "data_type", "declared_nullable")
            .orderBy("ordinal")
            .collect())
    if not rows:
        raise ValueError(f"no columns are declared for table {table_name!r}")
    return T.StructType([
        T.StructField(r["column_name"], parse_type(r["data_type"]), bool(r["declared_nullable"]))
        for r in rows
    ])


def _shape(schema: T.StructType) -> dict[str, str]:
    return {f.name: type_text(f.dataType) for f in schema.fields}


def require_columns(actual: T.StructType, expected: T.StructType, what: str) -> None:
    """Raise ``ValueError`` naming the differences when two schemas differ in names or types."""
    have, want = _shape(actual), _shape(expected)
    if have == want:
        return
    missing = sorted(set(want) - set(have))
    extra = sorted(set(have) - set(want))
    wrong = sorted(n for n in set(have) & set(want) if have[n] != want[n])
    raise ValueError(f"{what}: missing {missing}, extra {extra}, wrong type {wrong}")

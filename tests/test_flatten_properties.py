"""Flattening random nested schemas agrees with a plain-Python model of the rule."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from tallyhouse.operators.flatten import flatten_structs

NAMES = st.sampled_from(["a", "b", "c", "dX", "e_f", "G"])


@st.composite
def struct_types(draw, depth=0):
    names = draw(st.lists(NAMES, min_size=1, max_size=3, unique=True))
    fields = []
    for name in names:
        kind = draw(st.sampled_from(["int", "str", "arr", "struct"] if depth < 2 else ["int", "str", "arr"]))
        if kind == "int":
            dtype = T.IntegerType()
        elif kind == "str":
            dtype = T.StringType()
        elif kind == "arr":
            dtype = T.ArrayType(T.IntegerType())
        else:
            dtype = draw(struct_types(depth + 1))
        fields.append(T.StructField(name, dtype))
    return T.StructType(fields)


def value_for(draw, dtype):
    if isinstance(dtype, T.StructType):
        if draw(st.booleans()) and draw(st.booleans()):
            return None
        return {f.name: value_for(draw, f.dataType) for f in dtype.fields}
    if isinstance(dtype, T.ArrayType):
        return draw(st.one_of(st.none(), st.lists(st.integers(-5, 5), max_size=3)))
    if isinstance(dtype, T.IntegerType):
        return draw(st.one_of(st.none(), st.integers(-100, 100)))
    return draw(st.one_of(st.none(), st.text(alphabet="xyz", max_size=3)))


def model_columns(schema):
    """Breadth-first: repeatedly replace the first struct column by its fields at the end."""
    columns = [(f.name, [f.name], f.dataType) for f in schema.fields]
    while any(isinstance(c[2], T.StructType) for c in columns):
        i = next(i for i, c in enumerate(columns) if isinstance(c[2], T.StructType))
        name, path, struct = columns.pop(i)
        columns += [(f"{name}_{f.name}", path + [f.name], f.dataType) for f in struct.fields]
    return columns


def lookup(row, path):
    value = row
    for key in path:
        if value is None:
            return None
        value = value[key]
    return value


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=st.data())
def test_flatten_matches_model(spark, data):
    schema = T.StructType([T.StructField("root_" + f.name, f.dataType) for f in data.draw(struct_types()).fields])
    columns = model_columns(schema)
    names = [c[0].lower() for c in columns]
    if len(set(names)) != len(names):
        return  # clashing names are an error, covered elsewhere
    rows = [{f.name: value_for(data.draw, f.dataType) for f in schema.fields} for _ in range(data.draw(st.integers(0, 4)))]
    df = spark.createDataFrame([tuple(r[f.name] for f in schema.fields) for r in rows], schema)
    flat = flatten_structs(df)
    assert flat.columns == [c[0] for c in columns]
    got = [tuple(r) for r in flat.collect()]
    want = [tuple(lookup(r, c[1]) for c in columns) for r in rows]
    assert got == want
    assert flatten_structs(flat).columns == flat.columns

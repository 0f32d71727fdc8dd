"""Flatten nested structs into columns and rename columns to snake_case.

Flattening repeatedly takes the first struct column, drops it and appends its fields, named
``parent_child`` with the original spelling, at the end of the column list. The result is
breadth-first: top-level leaves first, then depth one, and so on. Arrays and maps are opaque: they
are neither opened nor exploded, so the row count never changes and names inside them stay as
they are. The whole walk happens on the schema; the data sees one projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.functions.naming import snake_case
from tallyhouse.sources.schemas import type_text


def _plan(schema: T.StructType) -> list[tuple[str, list[str], T.DataType]]:
    """Output columns as (name, path from the root, type), in flattened order."""
    columns: list[tuple[str, list[str], T.DataType]] = [(f.name, [f.name], f.dataType) for f in schema.fields]
    while True:
        index = next((i for i, c in enumerate(columns) if isinstance(c[2], T.StructType)), None)
        if index is None:
            return columns
        name, path, struct = columns.pop(index)
        columns.extend((f"{name}_{f.name}", [*path, f.name], f.dataType) for f in struct.fields)


def _expression(path: list[str]) -> Column:
    expr = F.col(f"`{path[0].replace('`', '``')}`")
    for field in path[1:]:
        expr = expr.getField(field)
    return expr


def _case_sensitive(df: DataFrame) -> bool:
    spark: SparkSession = df.sparkSession
    return str(spark.conf.get("spark.sql.caseSensitive", "false")).lower() == "true"


def _check_unique(names: list[tuple[str, str]], case_sensitive: bool, what: str) -> None:
    seen: dict[str, str] = {}
    for name, origin in names:
        key = name if case_sensitive else name.lower()
        if key in seen:
            raise ValueError(f"{what}: {seen[key]!r} and {origin!r} both become column {name!r}")
        seen[key] = origin


def flatten_structs(df: DataFrame) -> DataFrame:
    """Lift the leaves of every struct, at any depth, into ``parent_child`` columns."""
    plan = _plan(df.schema)
    _check_unique([(n, ".".join(p)) for n, p, _ in plan], _case_sensitive(df), "flatten_structs")
    if all(len(p) == 1 for _, p, _ in plan) and len(plan) == len(df.columns):
        return df
    return df.select(*[_expression(p).alias(n) for n, p, _ in plan])


def rename_snake_case(df: DataFrame) -> DataFrame:
    """Rename every top-level column by the snake_case rule; nested names stay as they are."""
    pairs = [(snake_case(c), c) for c in df.columns]
    _check_unique(pairs, _case_sensitive(df), "rename_snake_case")
    return df.toDF(*[p[0] for p in pairs])


def flatten_snake_case(df: DataFrame) -> DataFrame:
    """Flatten every struct level breadth-first, then rename the columns to snake_case, in one projection."""
    plan = _plan(df.schema)
    case_sensitive = _case_sensitive(df)
    _check_unique([(n, ".".join(p)) for n, p, _ in plan], case_sensitive, "flatten_snake_case")
    renamed = [(snake_case(n), ".".join(p)) for n, p, _ in plan]
    _check_unique(renamed, case_sensitive, "flatten_snake_case")
    return df.select(*[_expression(p).alias(r[0]) for (_, p, _), r in zip(plan, renamed)])


def flattened_columns(schema: T.StructType, snake: bool = True) -> list[tuple[int, str, str]]:
    """``(ordinal, column_name, type text)`` of the columns flattening gives for ``schema``."""
    return [(i + 1, snake_case(n) if snake else n, type_text(t)) for i, (n, _, t) in enumerate(_plan(schema))]


def flattened_column_list(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """The flattened, snake_cased column list of ``schema`` as a table, in output order."""
    return spark.createDataFrame(flattened_columns(schema),
                                 "ordinal int, column_name string, data_type string")

"""Ingest JSON records under a declared schema, separating the ones that do not fit.

A record is valid when its text, apart from surrounding white space, is exactly one JSON object
and every declared field that is present is JSON null or of its declared kind: strings are JSON
strings, integers are JSON integers within range, floating columns take any JSON number,
timestamps are ISO-8601 texts with ``Z`` or an offset, structs are objects and arrays are arrays
whose elements fit. Names match exactly; unknown fields are ignored and missing ones are null.

Everything runs in the JVM on Spark's variant type: each text is parsed once, checked against the
schema by an expression built from it, and converted to the declared struct.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INTEGER_KINDS = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
_INT_RANGE = {T.ByteType: (-(1 << 7), (1 << 7) - 1), T.ShortType: (-(1 << 15), (1 << 15) - 1),
              T.IntegerType: (-(1 << 31), (1 << 31) - 1)}
# ISO-8601 date-time with a mandatory zone: Z, or an offset of hours or hours and minutes.
_ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:\d{2})?)$"


def _step(name: str) -> str:
    if "'" in name or "\\" in name:
        raise ValueError(f"field name {name!r} cannot be addressed in a JSON path")
    return f"['{name}']"


def fits(root: Column, data_type: T.DataType, path: str = "$") -> Column:
    """True when the value at ``path`` of variant ``root`` is absent, JSON null, or of the declared kind.

    Every node is reached by one path from ``root`` (an object body or an array element), so no
    value is re-derived through a chain of parents; containers are tested by a cast that stops at
    their first level, and only scalars have their kind read.
    """
    value = F.variant_get(root, path, "variant")
    absent = value.isNull() | F.is_variant_null(value)
    if isinstance(data_type, T.StructType):
        ok = F.try_variant_get(root, path, "struct<>").isNotNull()
        for field in data_type.fields:
            ok = ok & fits(root, field.dataType, path + _step(field.name))
    elif isinstance(data_type, T.ArrayType) and _kind_pattern(data_type) is not None:
        # Arrays of scalars (at any nesting) are checked in one go: the kind of a variant array
        # merges its elements' kinds, and differing kinds merge to VARIANT, which never matches.
        ok = F.schema_of_variant(value).rlike("^" + _kind_pattern(data_type) + "$")
    elif isinstance(data_type, T.ArrayType):
        elements = F.try_variant_get(root, path, "array<variant>")
        ok = elements.isNotNull() & F.forall(elements, lambda e: fits(e, data_type.elementType))
    elif isinstance(data_type, T.MapType):
        entries = F.try_variant_get(root, path, "map<string,variant>")
        ok = entries.isNotNull() & F.forall(F.map_values(entries), lambda e: fits(e, data_type.valueType))
    else:
        ok = _scalar_fits(value, data_type)
    return absent | F.coalesce(ok, F.lit(False))


_NUMBER_PATTERN = r"(TINYINT|SMALLINT|INT|BIGINT|DOUBLE|FLOAT|DECIMAL\(\d+,\d+\))"
_SCALAR_PATTERNS = {
    T.StringType: "STRING",
    T.LongType: "(TINYINT|SMALLINT|INT|BIGINT)",
    T.DoubleType: _NUMBER_PATTERN,
    T.FloatType: _NUMBER_PATTERN,
    T.BooleanType: "BOOLEAN",
}


def _kind_pattern(data_type: T.DataType) -> str | None:
    """Regex of the merged variant kinds an array of scalars may have; None for other types."""
    if isinstance(data_type, T.ArrayType):
        inner = _kind_pattern(data_type.elementType)
        return None if inner is None else f"ARRAY<({inner}|VOID)>"
    return _SCALAR_PATTERNS.get(type(data_type))


def _scalar_fits(value: Column, data_type: T.DataType) -> Column:
    kind = F.schema_of_variant(value)
    if isinstance(data_type, T.StringType):
        return kind == "STRING"
    if isinstance(data_type, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        ok = kind.isin(_INTEGER_KINDS)
        bounds = _INT_RANGE.get(type(data_type))
        return ok & F.try_variant_get(value, "$", "bigint").between(*bounds) if bounds else ok
    if isinstance(data_type, (T.DoubleType, T.FloatType, T.DecimalType)):
        return kind.isin(_INTEGER_KINDS + ["DOUBLE", "FLOAT"]) | kind.startswith("DECIMAL")
    if isinstance(data_type, T.BooleanType):
        return kind == "BOOLEAN"
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        text = F.try_variant_get(value, "$", "string")
        return (kind == "STRING") & text.rlike(_ISO_INSTANT) & F.try_to_timestamp(text).isNotNull()
    if isinstance(data_type, T.DateType):
        text = F.try_variant_get(value, "$", "string")
        return (kind == "STRING") & text.rlike(r"^\d{4}-\d{2}-\d{2}$")
    raise ValueError(f"no JSON kind is defined for {data_type.simpleString()}")


def parse_records(df: DataFrame, text: str, schema: T.StructType) -> DataFrame:
    """Add ``record`` (the parsed struct, null when invalid), ``is_valid`` and ``reason`` to ``df``.

    Each step is its own projection, so the parse and the validity test are each evaluated once.
    """
    # The text's own hash follows it inside a JSON array, so text left over after the object is detected:
    # the array only parses to [record, hash] when the record is one complete JSON value.
    end_mark = F.md5(F.col(text))
    wrapped = F.try_parse_json(F.concat(F.lit("["), F.col(text), F.lit(',"'), end_mark, F.lit('"]')))
    staged = (df.withColumn("_wrapped", wrapped)
                .withColumn("_single", F.coalesce(
                    F.col("_wrapped").isNotNull()
                    & (F.try_variant_get(F.col("_wrapped"), "$[1]", "string") == end_mark)
                    & F.try_variant_get(F.col("_wrapped"), "$[2]", "variant").isNull(), F.lit(False)))
                .withColumn("_body", F.when(F.col("_single"), F.variant_get(F.col("_wrapped"), "$[0]", "variant")))
                .withColumn("_object", F.coalesce(F.try_variant_get(F.col("_body"), "$", "struct<>").isNotNull(),
                                                  F.lit(False)))
                .withColumn("is_valid", F.col("_object") & fits(F.col("_body"), schema)))
    reason = (F.when(~F.col("_single"), F.lit("not exactly one JSON value"))
              .when(~F.col("_object"), F.lit("not a JSON object"))
              .when(~F.col("is_valid"), F.lit("a field is not of its declared kind")))
    return (staged.withColumn("reason", reason)
                  .withColumn("record", F.when(F.col("is_valid"),
                                               F.try_variant_get(F.col("_body"), "$", schema.simpleString())))
                  .drop("_wrapped", "_single", "_body", "_object"))


def ingest_records(df: DataFrame, text: str, schema: T.StructType, keep: list[str]) -> tuple[DataFrame, DataFrame]:
    """Split records into (valid rows: ``keep`` + the schema's columns, quarantine: ``keep`` + text + reason).

    Rows are selected by a generator (zero or one copy per record) rather than a filter: a filter
    would be pushed below the projection and copy the whole validity test into it.
    """
    parsed = parse_records(df, text, schema)
    copies = F.col("is_valid").cast("int")
    valid = parsed.select(*keep, F.inline(F.array_repeat(F.col("record"), copies)))
    rejected = F.struct(F.col(text).alias(text), F.col("reason").alias("reason"))
    quarantine = parsed.select(*keep, F.inline(F.array_repeat(rejected, 1 - copies)))
    return valid, quarantine


def classify_records(df: DataFrame, text: str, schema: T.StructType, keep: list[str]) -> DataFrame:
    """One row per record: ``keep``, ``outcome`` (valid or quarantine), the schema's columns (null
    when quarantined), and for quarantined records the text and the reason.

    Writing this once, partitioned by ``outcome``, stores both the valid rows and the quarantine
    in a single pass over the input.
    """
    parsed = parse_records(df, text, schema)
    return parsed.select(
        *keep,
        F.when(F.col("is_valid"), F.lit("valid")).otherwise(F.lit("quarantine")).alias("outcome"),
        *[F.col("record").getField(f.name).alias(f.name) for f in schema.fields],
        F.when(~F.col("is_valid"), F.col(text)).alias(text),
        "reason")

"""Data-quality checks.

Every check returns rows of ``(check_name, subject, observed, expected, passed)``, one per result,
so results of several checks stack with ``unionByName``. Checks over data take an optional group
column (``target_table``) and give one result per group; they aggregate with partial aggregation,
never collecting a group.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.functions.times import instant, micros_between
from tallyhouse.operators.joins import has_at_most, maybe_broadcast
from tallyhouse.sources.schemas import type_text

RESULT_COLUMNS = ["check_name", "subject", "observed", "expected", "passed"]


def summarise(df: DataFrame, group: str | None, groups: DataFrame | None, *figures: Column) -> DataFrame:
    """``figures`` per group; every group that ``groups`` lists has a row, with zero counts if it has no rows."""
    found = (df.groupBy(group) if group else df.groupBy()).agg(*figures)
    return found if groups is None else groups.select(group).distinct().join(found, group, "left").na.fill(0)


def check_row_count(df: DataFrame, min_rows: int = 1, max_rows: int | None = None,
                    group: str | None = None, subject: str | None = None, groups: DataFrame | None = None) -> DataFrame:
    """Row count within ``[min_rows, max_rows]`` (inclusive); one result per group, also those in ``groups``."""
    counted = summarise(df, group, groups, F.count(F.lit(1)).alias("_n"))
    passed = F.col("_n") >= F.lit(min_rows)
    expected = f">= {min_rows}"
    if max_rows is not None:
        passed = passed & (F.col("_n") <= F.lit(max_rows))
        expected = f"between {min_rows} and {max_rows}"
    subject_col = F.col(group) if group else F.lit(subject or "table")
    keys = [group] if group else []
    return counted.select(*keys, F.lit("row_count").alias("check_name"), subject_col.alias("subject"),
                          F.col("_n").cast("string").alias("observed"), F.lit(expected).alias("expected"),
                          passed.alias("passed"))


def schema_results(actual: T.StructType, expected: T.StructType) -> list[tuple[str, str, str, bool]]:
    """``(subject, observed, expected, passed)`` per column name in either schema.

    Names compare exactly; order and nullability are ignored; types compare as type text.
    """
    have = {f.name: type_text(f.dataType) for f in actual.fields}
    want = {f.name: type_text(f.dataType) for f in expected.fields}
    names = [f.name for f in expected.fields] + [n for n in have if n not in want]
    return [(n, have.get(n, "missing"), want.get(n, "extra"), n in have and n in want and have[n] == want[n])
            for n in names]


def check_schema(spark: SparkSession, actual: T.StructType, expected: T.StructType) -> DataFrame:
    """Compare two schemas by column name and type: matching, missing, extra or wrong type. Reads no data."""
    rows = [("schema", s, o, e, p) for s, o, e, p in schema_results(actual, expected)]
    return spark.createDataFrame(rows, "check_name string, subject string, observed string, "
                                       "expected string, passed boolean")


def check_not_null(df: DataFrame, columns: list[str], group: str | None = None,
                   groups: DataFrame | None = None) -> DataFrame:
    """Null count per column (one aggregate pass, then unpivoted); passes when the count is 0."""
    counts = summarise(
        df, group, groups, *[F.count_if(F.col(c).isNull()).alias(f"_nulls_{i}") for i, c in enumerate(columns)])
    pairs = F.array(*[F.struct(F.lit(c).alias("subject"), F.col(f"_nulls_{i}").alias("nulls"))
                      for i, c in enumerate(columns)])
    keys = [group] if group else []
    exploded = counts.select(*keys, F.inline(pairs))
    return exploded.select(*keys, F.lit("not_null").alias("check_name"), "subject",
                           F.col("nulls").cast("string").alias("observed"), F.lit("0").alias("expected"),
                           (F.col("nulls") == 0).alias("passed"))


def check_freshness(df: DataFrame, column: str, as_of: dt.datetime, max_age: dt.timedelta,
                    group: str | None = None, groups: DataFrame | None = None) -> DataFrame:
    """Newest non-null ``column`` is at most ``max_age`` before ``as_of``; later values pass; none fails."""
    newest = summarise(df, group, groups, F.max(column).alias("_newest"))
    age = micros_between(instant(as_of), F.col("_newest"))
    limit = max_age // dt.timedelta(microseconds=1)
    passed = F.coalesce(age <= F.lit(limit), F.lit(False))
    keys = [group] if group else []
    as_of_text = as_of.astimezone(dt.timezone.utc).isoformat() if as_of.tzinfo else as_of.isoformat() + "+00:00"
    return newest.select(
        *keys, F.lit("freshness").alias("check_name"), F.lit(column).alias("subject"),
        F.concat(F.lit("newest "), F.coalesce(F.date_format(F.col("_newest"), "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"),
                                               F.lit("none"))).alias("observed"),
        F.lit(f"at most {max_age} before {as_of_text}").alias("expected"),
        passed.alias("passed"))


def check_duplicates(df: DataFrame, columns: list[str], group: str | None = None) -> DataFrame:
    """Surplus exact copies of rows (rows minus distinct rows over ``columns``); passes at 0.

    Only a 128-bit fingerprint of each row (two independent 64-bit hashes) is shuffled. Equal rows
    have equal fingerprints, so a row with a fingerprint of its own has no copy; the few rows that
    share one are then grouped by their full values, which keeps the count exact even for hash
    collisions. Both aggregates combine map-side, so a row repeated very often collapses early.
    """
    keys = [group] if group else []
    values = [F.col(c) for c in columns]
    fingerprint = [F.xxhash64(*values).alias("_fp1"), F.xxhash64(F.lit("second"), *values).alias("_fp2")]
    prints = keys + ["_fp1", "_fp2"]
    per_print = df.select(*keys, *fingerprint).groupBy(*prints).agg(F.count(F.lit(1)).alias("_n"))
    shared = per_print.where(F.col("_n") > 1).select(*prints)
    candidates = df.select("*", *fingerprint).join(maybe_broadcast(shared, has_at_most(shared)), prints, "left_semi")
    copies = candidates.groupBy(*keys, *columns).agg(F.count(F.lit(1)).alias("_copies"))
    surplus = summarise(copies, group, None, F.sum(F.col("_copies") - 1).cast("long").alias("_surplus"))
    if group:
        everyone = per_print.select(group).distinct()
        surplus = everyone.join(surplus, group, "left")
    surplus = surplus.withColumn("_surplus", F.coalesce(F.col("_surplus"), F.lit(0)).cast("long"))
    subject = F.col(group) if group else F.lit("table")
    return surplus.select(*keys, F.lit("duplicates").alias("check_name"), subject.alias("subject"),
                          F.col("_surplus").cast("string").alias("observed"), F.lit("0").alias("expected"),
                          (F.col("_surplus") == 0).alias("passed"))

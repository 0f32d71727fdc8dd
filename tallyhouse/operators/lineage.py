"""Load lineage: which versions a load log describes and which loads are live.

A load log has one row per load: ``target_table, load_id, operation, committed_at``, optionally
``added_records``. Only committed loads (non-null ``committed_at``) count; within a target they are
ordered by ``load_id``, which is also commit order.

* ``base_load_id`` - the latest replace at or before the load. A load before any replace starts
  from the target's first committed load.
* ``parent_load_id`` - the previous committed load of the target; null for a replace.
* the current version is the target's last load, and the live loads run from its base to it.
* ``total_records`` - rows of the version: ``added_records`` summed from its base to it.

The same code serves the raw delivery log and the audit log of a versioned table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.times import instant
from tallyhouse.operators.joins import has_at_most, maybe_broadcast
from tallyhouse.operators.running import DEFAULT_BLOCK, Running, running_aggregates
from tallyhouse.session import shared_dir
from tallyhouse.sources.schemas import SALES_COLUMNS


def log_is_small(loads: DataFrame) -> bool:
    """Whether lookups derived from this log may be broadcast.

    Every derived lookup (heads, live loads) has at most one row per log row, so counting the raw
    log, a cheap scan, bounds them all without computing the lineage twice.
    """
    return has_at_most(loads)


def versions(loads: DataFrame, small: bool | None = None) -> DataFrame:
    """One row per committed load with ``base_load_id``, ``parent_load_id``, ``is_live`` and ``is_current``.

    Carries ``total_records`` too when the log has ``added_records``. ``small`` says whether the
    log is known to be small enough for whole-target windows and broadcast lookups; it is checked
    if not given. A large log uses block-wise running aggregates, so a target holding most of the
    loads is still spread over many tasks.
    """
    if small is None:
        small = log_is_small(loads)
    block = None if small else DEFAULT_BLOCK
    has_added = "added_records" in loads.columns
    committed = (loads.where(F.col("committed_at").isNotNull())
                 .withColumn("_replace_id", F.when(F.col("operation") == "replace", F.col("load_id"))))
    specs = [
        Running("_replace_id", "max", "_base"),
        Running("load_id", "max", "_previous", inclusive=False),
        Running("load_id", "min", "_first"),
    ]
    if has_added:
        specs.append(Running("added_records", "sum", "_cumulative"))
    v = running_aggregates(committed, ["target_table"], "load_id", specs, block)
    v = (v.withColumn("base_load_id", F.coalesce("_base", "_first"))
          .withColumn("parent_load_id",
                      F.when(F.col("operation") == "replace", F.lit(None).cast("long"))
                      .otherwise(F.col("_previous"))))
    if has_added:
        # Rows before a lineage starts: the cumulative count just before its replace. The count never
        # decreases, so the latest replace's value is a running max and stays in the same partitioning.
        v = v.withColumn("_start", F.when(F.col("operation") == "replace",
                                          F.col("_cumulative") - F.col("added_records")))
        v = running_aggregates(v, ["target_table"], "load_id", [Running("_start", "max", "_lineage_start")], block)
        v = v.withColumn("total_records",
                         (F.col("_cumulative") - F.coalesce(F.col("_lineage_start"), F.lit(0))).cast("long"))
    if small:
        whole = Window.partitionBy("target_table")
        v = (v.withColumn("_current", F.max("load_id").over(whole))
              .withColumn("_current_base", F.max("base_load_id").over(whole)))
    else:
        heads = v.groupBy("target_table").agg(F.max("load_id").alias("_current"),
                                              F.max("base_load_id").alias("_current_base"))
        v = v.join(heads, "target_table")
    v = (v.withColumn("is_live", F.col("load_id") >= F.col("_current_base"))
          .withColumn("is_current", F.col("load_id") == F.col("_current")))
    return v.drop("_base", "_previous", "_first", "_replace_id", "_cumulative", "_start", "_lineage_start",
                  "_current", "_current_base")


def history(loads: DataFrame) -> DataFrame:
    """When each version became current and whether the current rows descend from it."""
    return versions(loads).select("target_table", F.col("committed_at").alias("made_current_at"), "load_id",
                                  "parent_load_id", F.col("is_live").alias("is_current_ancestor"))


def loads_until(loads: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The committed loads at or before ``as_of``: the log as it stood then."""
    return loads.where(F.col("committed_at") <= instant(as_of))


def live_loads(loads: DataFrame, small: bool | None = None) -> DataFrame:
    """``(target_table, load_id)`` of the loads that make up each target's current version."""
    return versions(loads, small).where("is_live").select("target_table", "load_id")


def rows_of_loads(feed: DataFrame, chosen: DataFrame, small: bool, keep: list[str] | None = None) -> DataFrame:
    """Feed rows of the chosen loads, tagged with their target: ``target_table`` + the sales columns.

    ``feed`` carries ``batch_id``; ``chosen`` has ``target_table, load_id``. ``keep`` names columns of ``chosen`` that
    the rows get too. Each load id belongs to
    one target, so this is an equi-join on the batch id. The chosen side is broadcast when
    ``small`` (its bound was checked); otherwise both sides shuffle on the batch id and adaptive
    execution splits a batch that holds a large share of the rows.

    The feed scan is first limited to the range of chosen ids. That filter reaches Parquet, whose
    row-group statistics then skip superseded history when the feed is stored in delivery order;
    the join still picks exactly the chosen batches.
    """
    keep = keep or []
    keys = chosen.select(F.col("load_id").alias("batch_id"), "target_table", *keep)
    if not small:
        # A large log's lineage is computed once and kept in the shared folder, as both the id
        # range and the join read it.
        shared_dir(feed.sparkSession)
        keys = keys.checkpoint(eager=True)
    low, high = keys.agg(F.min("batch_id"), F.max("batch_id")).first()
    if low is None:
        scanned = feed.where(F.lit(False))
    else:
        scanned = feed.where(F.col("batch_id").between(low, high))
    return scanned.join(maybe_broadcast(keys, small), "batch_id").select("target_table", *keep, *SALES_COLUMNS)


def current_rows(feed: DataFrame, loads: DataFrame, with_load_id: bool = False) -> DataFrame:
    """Current sales rows of every target: rows of its live loads, repeats included."""
    small = log_is_small(loads)
    return rows_of_loads(feed, live_loads(loads, small), small, ["load_id"] if with_load_id else None)


def rows_as_of(feed: DataFrame, loads: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Sales rows of every target as it stood at ``as_of``; targets with no load by then are absent."""
    until = loads_until(loads, as_of)
    small = log_is_small(until)
    return rows_of_loads(feed, live_loads(until, small), small)

"""Linking similar entries that share a bucket, without pairing up everything inside a bucket.

A bucket may hold a large part of all entries, such as thousands of near copies of one text. So each
entry is first compared with one leader of its bucket: the entry that shares buckets with the most
others, which is the original where the others are edited copies of it. Entries that turn out similar
form components, and later comparisons are made only between different components. When the leaders bring nothing
new, the remaining pairs of entries from different components of a bucket are all compared, so the
components are those that comparing every pair would give.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.components import connected_components
from tallyhouse.llm.storage import saved

# Rounds of comparing with a leader before all remaining pairs are compared.
LEADER_ROUNDS = 2


def link_bucket_mates(crowded: DataFrame, alike: Callable[[Column, Column], Column],
                      verify: Callable[[DataFrame], DataFrame], contract: bool = False,
                      link_rest: Callable[[DataFrame], DataFrame] | None = None, links: DataFrame | None = None,
                      keep: Callable[[DataFrame], DataFrame] = saved) -> DataFrame:
    """``(node, component)`` of the entries linked to a smaller one, as ``connected_components`` gives it.

    ``crowded`` has the columns ``bucket``, ``node`` (an integer) and ``sketch`` (a struct), for the
    buckets with more than one node. ``alike`` is a cheap test of two sketches that no similar pair
    fails; ``verify`` takes distinct pairs ``(a, b)`` with a < b and returns the similar ones.
    ``link_rest`` may replace the comparison of all remaining pairs: it takes the entries of the buckets that
    hold several components, with their ``component`` and ``weight``, and returns the links between them.
    ``links`` are similar pairs ``(a, b)`` known before, such as those of small buckets that ``crowded`` leaves out.
    ``keep`` stores the steps in between.
    """
    sizes = crowded.groupBy("bucket").agg(F.count("*").alias("mates"))
    weights = crowded.join(sizes, "bucket").groupBy("node").agg(F.sum("mates").alias("weight"))
    crowded = keep(crowded.join(weights, "node"))
    components = None if links is None else connected_components(links, contract)
    for round_number in range(LEADER_ROUNDS + 1):
        entries = crowded.withColumn("component", F.col("node")) if components is None else keep(_open_buckets(crowded, components))
        if round_number < LEADER_ROUNDS:
            found = keep(verify(_with_leaders(entries, alike, round_number)))
        elif link_rest:
            found = keep(link_rest(entries))
        else:
            found = keep(verify(_between_components(entries, alike)))
        links = found if links is None else links.union(found)
        if components is None or not found.isEmpty():
            components = connected_components(links, contract)
    return components


def _open_buckets(crowded: DataFrame, components: DataFrame) -> DataFrame:
    """The entries, with their components, of the buckets that hold more than one component."""
    entries = (crowded.join(components, "node", "left")
               .withColumn("component", F.coalesce("component", "node")))
    mixed = (entries.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low <> high").select("bucket"))
    return entries.join(mixed, "bucket")


def _with_leaders(entries: DataFrame, alike: Callable[[Column, Column], Column], round_number: int) -> DataFrame:
    """Each node with the weightiest of the leaders that it resembles; later rounds draw other leaders."""
    order = F.col("weight") if round_number == 0 else F.xxhash64("node", F.lit(round_number))
    leaders = (entries.groupBy("bucket")
               .agg(F.max(F.struct(order.alias("order"), "node", "component", "sketch")).alias("leader")))
    return (entries.join(leaders, "bucket")
            .where((F.col("component") != F.col("leader.component")) & alike(F.col("sketch"), F.col("leader.sketch")))
            .groupBy("node").agg(F.max(F.struct("leader.order", "leader.node")).alias("best"))
            .select("node", F.col("best.node").alias("leader"))
            .select(F.least("node", "leader").alias("a"), F.greatest("node", "leader").alias("b")).distinct())


def _between_components(entries: DataFrame, alike: Callable[[Column, Column], Column]) -> DataFrame:
    left, right = entries.alias("l"), entries.alias("r")
    return (left.join(right, (F.col("l.bucket") == F.col("r.bucket"))
                      & (F.col("l.component") < F.col("r.component"))
                      & alike(F.col("l.sketch"), F.col("r.sketch")))
            .select(F.least("l.node", "r.node").alias("a"), F.greatest("l.node", "r.node").alias("b")).distinct())

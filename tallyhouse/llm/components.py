"""Connected components of a graph given as links, without ever gathering the graph in one place.

Each round points every node at the smallest node it knows: first the larger neighbours of a node,
then the node itself and its smaller neighbours. The links end up as stars around the smallest node
of each component, after a number of rounds that grows with the logarithm of the longest path. Nodes
with very many links are pre-aggregated before the shuffle, and their join is split by Spark.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.storage import saved


def connected_components(links: DataFrame, contract: bool = False) -> DataFrame:
    """``(node, component)`` for every node that is linked to a smaller one.

    ``links`` has two integer columns, ``a`` and ``b``, in any order and with any repeats; links of a
    node to itself and links with a null end join nothing. ``component`` is the smallest node that can
    be reached; nodes that are the smallest of their component are left out. ``contract`` first
    replaces the links of each partition by a spanning forest, found there by union-find.
    """
    ordered = (links.where("a <> b")
               .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("smaller")))
    if contract:
        ordered = ordered.mapInPandas(_forest, "node long, smaller long")
    stars = saved(ordered.distinct())
    before = None
    while (state := _fingerprint(stars)) != before:
        before = state
        if not state[0]:
            break
        stars = saved(_point_smaller(_point_larger(stars)))
    return stars.select("node", F.col("smaller").alias("component"))


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "smaller").cast("decimal(38,0)"))).first())


def _point_larger(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest neighbour of that node."""
    lowest = links.groupBy(F.col("node").alias("centre")).agg(F.min("smaller").alias("lowest"))
    return (links.withColumnRenamed("smaller", "centre").join(lowest, "centre", "left")
            .select("node", F.coalesce("lowest", "centre").alias("smaller")).distinct())


def _point_smaller(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    lowest = links.groupBy("node").agg(F.min("smaller").alias("lowest"))
    return (links.join(lowest, "node")
            .select(F.explode(F.array(F.struct("node", F.col("lowest").alias("smaller")),
                                      F.struct(F.col("smaller").alias("node"), F.col("lowest").alias("smaller"))))
                    .alias("link"))
            .select("link.*").where("node <> smaller").distinct())


def _forest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    parent: dict[int, int] = {}

    def root(node: int) -> int:
        while (up := parent.get(node, node)) != node:
            parent[node] = parent.get(up, up)
            node = up
        return node

    for batch in batches:
        for a, b in zip(batch["node"].tolist(), batch["smaller"].tolist()):
            a, b = root(a), root(b)
            if a != b:
                parent[max(a, b)] = min(a, b)
    nodes = list(parent)
    yield pd.DataFrame({"node": nodes, "smaller": [root(node) for node in nodes]}, dtype="int64")

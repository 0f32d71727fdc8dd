"""Finding linked documents among many edited copies of one text, without comparing all of them.

Every document x of a crowd is compared once with the crowd's original p. Let r be the shingles of p that x
lacks, and a those that only x has. Two documents x and y with s of these differences in common (shingles that
both lack, or both added) have ``|p| - r_x - r_y + s`` shingles in common. They are at least 75 percent similar
exactly when

    7 s >= 4 (r_x + r_y) + 3 (a_x + a_y) - |p|

Documents that are linked to p are in one
component already. Any other document x has ``4 r_x + 3 a_x > |p|``, so it must share more than
``(4 r_y + 3 a_y) / 7`` differences with y to be linked to it. It is therefore enough to join the first
differences of both, rarest first: if too few were left out to reach that number, one of the first ones is
shared. No linked pair is missed. Differences that nearly all documents have, because p itself was edited, come
last and are left out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.storage import saved
from tallyhouse.llm.words import WordHasher, shingles

SHINGLE_WORDS = 5
# Steps from a document over heavier documents to the original of its crowd.
JUMPS = 2

_FIELDS = ("node long, original long, size long, removed long, added long, far boolean, "
           "differences array<long>, n_any long, n_far long")


def _originals(entries: DataFrame, akin: Callable[[Column, Column], Column]) -> DataFrame:
    """``(node, original)``: the weightiest document that is akin to the node, over shared buckets."""
    leaders = entries.groupBy("bucket").agg(F.max(F.struct("weight", "node", "sketch")).alias("leader"))
    chosen = saved(entries.join(leaders, "bucket").where(akin(F.col("sketch"), F.col("leader.sketch")))
                   .groupBy("node").agg(F.max("leader").alias("original"), F.min("sketch").alias("sketch")))
    for _ in range(JUMPS):
        further = chosen.select(F.col("node").alias("via"), F.col("original").alias("next"))
        nearer = F.coalesce(akin(F.col("sketch"), F.col("next.sketch")), F.lit(False))
        chosen = saved(chosen.join(further, F.col("original.node") == F.col("via"), "left")
                       .select("node", "sketch", F.when(nearer, F.col("next")).otherwise(F.col("original")).alias("original")))
    return chosen.select("node", F.col("original.node").alias("original"))


def differences(text: np.ndarray, original: np.ndarray) -> tuple[int, int, bool, np.ndarray, int, int]:
    """``removed, added, far, differences, n_any, n_far`` of two sets of shingles (sorted numbers).

    In any order that all documents share, the first ``n_any`` differences are to be looked up for every
    document, and the first ``n_far`` for those that are not linked to the original.
    """
    added = np.setdiff1d(text, original, assume_unique=True)
    removed = np.setdiff1d(original, text, assume_unique=True)
    needed = 4 * len(removed) + 3 * len(added)
    total = len(added) + len(removed)
    far = needed > len(original)
    n_any = total - needed // 7
    n_far = total - -(-(needed - len(original)) // 7) + 1 if far else 0
    return len(removed), len(added), far, np.concatenate((added, removed)), n_any, n_far


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher()
    known, first = None, None
    for batch in batches:
        rows = []
        for node, original, text, original_text in zip(
                batch.column("node").to_pylist(), batch.column("original").to_pylist(),
                batch.column("text").cast(pa.binary()), batch.column("original_text").cast(pa.binary())):
            if original != known:
                known, first = original, shingles(hasher(original_text.as_py()), SHINGLE_WORDS)
            removed, added, far, found, n_any, n_far = differences(shingles(hasher(text.as_py()), SHINGLE_WORDS), first)
            # A document with less than a third of the original is no copy of it.
            if 3 * (len(first) - removed) >= len(first):
                rows.append((node, original, len(first), removed, added, far, found.view(np.int64), n_any, n_far))
        columns = list(zip(*rows)) or [[]] * 9
        types = [pa.int64()] * 5 + [pa.bool_(), pa.list_(pa.int64())] + [pa.int64()] * 2
        yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, types)],
                                         names=[field.split()[0] for field in _FIELDS.split(", ")])


def _sharing_differences(copies: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` of copies of one original that may be linked though one of them is far from it."""
    crowds = copies.where("far").select("original").distinct()
    each = saved(copies.join(crowds, "original")
                 .select("node", "original", "size", "removed", "added", "component", "n_any", "n_far",
                         F.explode("differences").alias("difference")))
    counts = each.groupBy("original", "difference").agg(F.count("*").alias("holders")).where("holders > 1")
    rarest_first = Window.partitionBy("node").orderBy(F.coalesce("holders", F.lit(1)), "difference")
    each = saved(each.join(counts, ["original", "difference"], "left").withColumn("place", F.row_number().over(rarest_first))
                 .where("holders > 1 and place <= greatest(n_any, n_far)"))
    # From the first difference that two documents share, only as many can follow as either has left.
    far, other = each.where("place <= n_far").alias("l"), each.where("place <= n_any").alias("r")
    return (far.join(other, F.expr("""
                l.original = r.original and l.difference = r.difference and l.component <> r.component
                and 7 * least(l.removed + l.added - l.place + 1, r.removed + r.added - r.place + 1,
                              least(l.removed, r.removed) + least(l.added, r.added))
                    >= 4 * (l.removed + r.removed) + 3 * (l.added + r.added) - l.size"""))
            .select(F.least("l.node", "r.node").alias("a"), F.greatest("l.node", "r.node").alias("b")).distinct())


def _of_other_crowds(entries: DataFrame, copies: DataFrame, alike: Callable[[Column, Column], Column]) -> DataFrame:
    """Pairs ``(a, b)`` that share a bucket but are not known as copies of the same original."""
    entries = saved(entries.join(copies.select("node", "original"), "node", "left"))
    usual = (entries.where("original is not null").groupBy("bucket")
             .agg(F.max(F.struct("weight", "original")).alias("heaviest"))
             .select("bucket", F.col("heaviest.original").alias("usual")))
    # Only these are paired with the whole bucket, so the copies that crowd it never meet each other.
    strangers = entries.join(usual, "bucket", "left").where("original is null or original <> usual")
    left, right = strangers.alias("l"), entries.alias("r")
    return (left.join(right, (F.col("l.bucket") == F.col("r.bucket")) & (F.col("l.component") != F.col("r.component"))
                      & ~F.coalesce(F.col("l.original") == F.col("r.original"), F.lit(False))
                      & alike(F.col("l.sketch"), F.col("r.sketch")))
            .select(F.least("l.node", "r.node").alias("a"), F.greatest("l.node", "r.node").alias("b")).distinct())


def link_edited_copies(entries: DataFrame, texts: DataFrame, akin: Callable[[Column, Column], Column],
                       alike: Callable[[Column, Column], Column], verify: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """All links ``(a, b)`` that are still missing between different components of a bucket.

    ``entries`` has ``bucket, node, sketch, weight, component``, and ``texts`` the ``doc_id`` and ``text`` of all
    nodes. ``akin`` tells by two sketches whether documents may have a third of their text in common.
    """
    of_text = texts.select(F.col("doc_id").alias("node"), "text")
    of_original = texts.select(F.col("doc_id").alias("original"), F.col("text").alias("original_text"))
    compared = saved(_originals(entries, akin).join(of_text, "node").join(of_original, "original")
                     .select("node", "original", "text", "original_text").mapInArrow(_compare, _FIELDS))
    components = entries.groupBy("node").agg(F.min("component").alias("component"))
    pairs = (_sharing_differences(compared.join(components, "node"))
             .union(_of_other_crowds(entries, compared, alike)).distinct())
    near = compared.where("not far and node <> original").select(F.least("node", "original").alias("a"),
                                                                 F.greatest("node", "original").alias("b"))
    return near.union(verify(pairs))

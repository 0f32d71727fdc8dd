"""Judging text quality by the perplexity of a Kneser-Ney model of trusted texts.

The model is an interpolated modified Kneser-Ney model over runs of four characters, taken as they are, in any
script. Its counts are Spark tables, which grow with the trusted texts. They give every run that occurs in the
documents its probability. The runs of each document are counted and joined in shards with these
probabilities, and the logarithms are added up per document. A document is kept if its perplexity is no higher
than that of nearly all trusted documents in its language.

A run is a long integer of four UTF-16 units, the last one in the lowest bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.storage import saved, written
from tallyhouse.operators.joins import BROADCAST_MAX_ROWS, maybe_broadcast
from tallyhouse.operators.partitioning import spread_for_cpu
from tallyhouse.sources.raw import read_table

ORDER = 4
# Trusted documents of a language with a higher perplexity than this share of them would be rejected.
TRUSTED_QUANTILE = 0.98
# The runs of all documents take several times the space of their texts, so they are shuffled in so many turns.
TURNS = 8
# Runs of the model in one shard. A text gives one partial sum per shard, so their number follows the model alone.
SHARD_RUNS = 1 << 20
# Characters of the texts that meet one shard at a time; the shard is copied for each such block of texts.
BLOCK_UNITS = 1 << 22

_UNIT_BITS = 16
_PIECE_UNITS = 1 << 20
# Spreads runs evenly over any number of shards, as it shares no factor with the size of a unit.
_SCATTER = 65521


def _grams(text: bytes | None) -> Iterator[np.ndarray]:
    """The runs of ``ORDER`` characters of a text, the first ones led in by line ends."""
    units = np.frombuffer(("\n" * (ORDER - 1) + (text or b"").decode("utf-8", "replace")).encode("utf-16-le"), "<u2")
    for start in range(0, len(units) - ORDER + 1, _PIECE_UNITS):
        piece = units[start:start + _PIECE_UNITS + ORDER - 1].astype(np.int64)
        count = len(piece) - ORDER + 1
        grams = piece[:count]
        for place in range(1, ORDER):
            grams = grams << _UNIT_BITS | piece[place:place + count]
        yield grams


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The runs of the texts, with their number in trusted ones, added up for some texts at a time."""
    held: dict[bool, list[np.ndarray]] = {True: [], False: []}
    sizes = {True: 0, False: 0}

    def counted(trusted: bool) -> pa.RecordBatch:
        grams, counts = np.unique(np.concatenate(held[trusted]), return_counts=True)
        held[trusted], sizes[trusted] = [], 0
        return pa.RecordBatch.from_arrays([pa.array(grams), pa.array(counts * trusted)], names=["gram", "count"])

    for batch in batches:
        for text, trusted in zip(batch.column("text").cast(pa.binary()), batch.column("trusted").to_pylist()):
            for grams in _grams(text.as_py()):
                held[trusted].append(grams)
                sizes[trusted] += len(grams)
                if sizes[trusted] >= 4 * _PIECE_UNITS:
                    yield counted(trusted)
    for trusted, grams in held.items():
        if grams:
            yield counted(trusted)


def _last(gram: Column, units: int) -> Column:
    return gram.bitwiseAND(F.lit((1 << _UNIT_BITS * units) - 1)) if units < ORDER else gram


def _before(gram: Column, units: int) -> Column:
    """The ``units`` characters before the last one."""
    return _last(F.shiftrightunsigned(gram, _UNIT_BITS), units)


def _shares(grams: DataFrame, order: int) -> tuple[DataFrame, DataFrame]:
    """For runs of ``order`` characters their discounted share of the context, and each context's rest."""
    frequencies = dict(grams.where("count <= 4").groupBy("count").agg(F.count("*")).collect())
    n1, n2, n3, n4 = (frequencies.get(k, 0) + 1 for k in range(1, 5))
    base = n1 / (n1 + 2 * n2)
    cuts = [min(max(cut, 0.1), k - 0.1) for k, cut in
            enumerate((1 - 2 * base * n2 / n1, 2 - 3 * base * n3 / n2, 3 - 4 * base * n4 / n3), 1)]
    cut = F.when(F.col("count") == 1, cuts[0]).when(F.col("count") == 2, cuts[1]).otherwise(cuts[2])
    parts = grams.withColumn("context", _before(F.col("gram"), order - 1)).withColumn("cut", cut)
    contexts = parts.groupBy("context").agg(F.sum("count").alias("total"), (F.sum("cut") / F.sum("count")).alias("rest"))
    # Contexts of up to one character are few in any script.
    joined = parts.join(F.broadcast(contexts) if order <= 2 else contexts, "context")
    return (joined.select(F.col("gram").alias("run"), ((F.col("count") - F.col("cut")) / F.col("total")).alias("share")),
            contexts.select("context", "rest"))


def gram_chances(grams: DataFrame) -> DataFrame:
    """``(gram, chance)``: the log probability of the last character of every run.

    ``grams`` has each run once, with its ``count`` in the texts to learn from, which may be 0.
    """
    levels = {ORDER: grams.where("count > 0")}
    for order in range(ORDER - 1, 0, -1):
        # Shorter runs count by how many different characters they follow.
        levels[order] = saved(levels[order + 1].groupBy(_last(F.col("gram"), order).alias("gram"))
                              .agg(F.count("*").alias("count")))
    found = grams.select("gram", F.lit(1 / (levels[1].count() + 1)).alias("chance"))
    for order in range(1, ORDER + 1):
        shares, rests = _shares(levels[order], order)
        found = (found.withColumns({"run": _last(F.col("gram"), order), "context": _before(F.col("gram"), order - 1)})
                 .join(F.broadcast(shares) if order == 1 else shares, "run", "left")
                 .join(F.broadcast(rests) if order <= 2 else rests, "context", "left")
                 .select("gram", (F.coalesce("share", F.lit(0.0)) + F.coalesce("rest", F.lit(1.0)) * F.col("chance")).alias("chance")))
    return found.select("gram", F.log("chance").alias("chance"))


def _add_up(texts: pa.Table, chances: pa.Table) -> pa.Table:
    """For the runs of one shard, the sum of their log probabilities in every text, and their number."""
    if not texts.num_rows or not chances.num_rows:
        # As every run has a chance, no text has a run here.
        return pa.schema([("text_id", pa.int64()), ("total", pa.float64()), ("count", pa.int64())]).empty_table()
    known, values = chances.column("gram").to_numpy(), chances.column("chance").to_numpy()
    order = np.argsort(known)
    text_ids, sizes, grams, counts = (texts.column(name).combine_chunks().flatten().to_numpy()
                                      for name in ("text_ids", "sizes", "grams", "counts"))
    text_ids, sizes = text_ids[sizes > 0], sizes[sizes > 0]
    owners = np.repeat(np.arange(len(sizes)), sizes)
    found = values[order][np.searchsorted(known[order], grams)] if len(grams) else np.empty(0)
    return pa.table({"text_id": text_ids, "total": np.bincount(owners, found * counts, len(sizes)).astype(np.float64),
                     "count": np.bincount(owners, counts, len(sizes)).astype(np.int64)})


def partial_sums(texts: DataFrame, chances: DataFrame, shards: int, blocks: int) -> DataFrame:
    """``text_id, total, count``: the log probabilities and the number of the runs of ``texts``, added up per shard.

    ``chances`` is dealt to ``shards`` shards. Each meets the texts in ``blocks`` groups.
    """
    def dealt(found: list[tuple[int, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        """One row per shard, with the runs of all these texts that belong there, text by text."""
        text_ids, grams, counts = zip(*found)
        text = np.repeat(np.arange(len(found)), [len(runs) for runs in grams])
        grams, counts = np.concatenate(grams), np.concatenate(counts)
        shard = grams % _SCATTER % shards
        order = np.argsort(shard, kind="stable")
        sizes = np.bincount(shard * len(found) + text, minlength=shards * len(found)).astype(np.int32)
        ends = np.concatenate(([0], np.cumsum(np.bincount(shard, minlength=shards)))).astype(np.int32)
        every = np.arange(shards + 1, dtype=np.int32) * len(found)
        return pa.RecordBatch.from_arrays(
            [pa.array(np.arange(shards)), pa.array(np.full(shards, text_ids[0] // TURNS % blocks)),
             pa.ListArray.from_arrays(every, np.tile(text_ids, shards)),
             pa.ListArray.from_arrays(every, sizes), pa.ListArray.from_arrays(ends, grams[order]),
             pa.ListArray.from_arrays(ends, counts[order].astype(np.int32))],
            names=["shard", "block", "text_ids", "sizes", "grams", "counts"])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for batch in batches:
            for text_id, text in zip(batch.column("text_id").to_pylist(), batch.column("text").cast(pa.binary())):
                for grams in _grams(text.as_py()):
                    found.append((text_id, *np.unique(grams, return_counts=True)))
                    size += len(found[-1][1])
                    if size >= _PIECE_UNITS // 16:
                        yield dealt(found)
                        found, size = [], 0
        if found:
            yield dealt(found)

    sharded = (chances.withColumn("shard", F.expr(f"pmod(pmod(gram, {_SCATTER}), {shards})"))
               .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))))
    columns = "shard long, block long, text_ids array<long>, sizes array<int>, grams array<long>, counts array<int>"
    return (texts.mapInArrow(deal, columns).groupBy("shard", "block").cogroup(sharded.groupBy("shard", "block"))
            .applyInArrow(_add_up, "text_id long, total double, count long"))


def perplexities(documents: DataFrame, chances: DataFrame) -> DataFrame:
    """``doc_id, lang, perplexity``; null and empty texts have none. ``chances`` holds every run of the texts."""
    # Equal texts share an id. Their sums and numbers are added up together, which leaves the perplexity as it is.
    text = F.col("text").cast("string")
    units = documents.agg(F.sum(F.length(text))).first()[0] or 0
    shards = chances.count() // SHARD_RUNS + 1
    blocks = units // (TURNS * shards * BLOCK_UNITS) + 1
    texts = spread_for_cpu(documents.select(F.xxhash64(text).alias("text_id"), text.alias("text")))
    turns = [written(partial_sums(texts.where(F.expr(f"pmod(text_id, {TURNS})") == turn), chances, shards, blocks)
                     .groupBy("text_id").agg(F.exp(-F.sum("total") / F.sum("count")).alias("perplexity")))
             for turn in range(TURNS)]
    return (documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("lang").cast("string").alias("lang"),
                             F.xxhash64(text).alias("text_id"))
            .join(reduce(DataFrame.union, turns), "text_id", "left").select("doc_id", "lang", "perplexity"))


def judge_quality(documents: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """``doc_id, perplexity, threshold, kept`` for every row of ``documents`` (``doc_id``, ``text``, ``lang``).

    ``trusted_ids`` (``doc_id``) names the documents to learn from. A language without trusted documents,
    and a null language, take the threshold of all trusted documents. Texts without characters are not kept.
    Without any trusted text there is no threshold, and every other document is kept.
    """
    ids = saved(trusted_ids.select("doc_id").where("doc_id is not null").distinct())
    ids = maybe_broadcast(ids, ids.count() <= BROADCAST_MAX_ROWS)
    marked = (documents.select("doc_id", F.col("text").cast("string").alias("text"))
              .join(ids.withColumn("trusted", F.lit(True)), "doc_id", "left")
              .select("text", F.coalesce("trusted", F.lit(False)).alias("trusted")))
    grams = written(spread_for_cpu(marked).mapInArrow(_count, "gram long, count long").groupBy("gram").agg(F.sum("count").alias("count")))
    measured = saved(perplexities(documents, written(gram_chances(grams))))
    trusted = measured.join(ids, "doc_id", "left_semi")
    quantile = F.percentile_approx("perplexity", TRUSTED_QUANTILE, 10_000)
    overall = trusted.agg(quantile).first()[0]
    by_language = trusted.where("lang is not null").groupBy("lang").agg(quantile.alias("own_threshold"))
    return (measured.join(by_language, "lang", "left")
            .withColumn("threshold", F.coalesce("own_threshold", F.lit(overall).cast("double")))
            .select("doc_id", "perplexity", "threshold",
                    (F.col("perplexity").isNotNull() & F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(True))).alias("kept")))


def run_text_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quality of all documents, judged by those labelled as good and not toxic."""
    trusted = read_table(spark, source_dir, "labels").where("quality = 1 and toxic = 0")
    return judge_quality(read_table(spark, source_dir, "documents"), trusted)

"""Finding benchmark passages in training documents with spaced seeds.

A spaced seed hashes the words under the ones of a mask and ignores the words under its zeros, so a hit
survives a replaced word. Benchmark seeds are entered in a filter of fixed size; document seeds that pass
it are joined with the benchmark seeds. Around each hit the two texts are compared word by word on full
length, and an overlap counts when at least three of four words agree. Words are runs of letters and
digits, without regard to case.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.storage import saved
from tallyhouse.llm.words import WordHasher, mix
from tallyhouse.operators.joins import BROADCAST_MAX_ROWS, maybe_broadcast
from tallyhouse.sources.raw import read_table

MASKS = ("110110111", "1110010111", "11010011011", "101110100111")
# Agreeing words that make an overlap a leak; three quarters of the item, if that is less.
LEAST_WORDS = 13
# A replaced word costs as much as three agreeing words bring.
REPLACED_COST = 3

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
# Bits of the filter: 1 MiB, however large the benchmark is.
_FILTER_BITS = 1 << 23
_SEED_FIELDS = "seed long, place int"


def _seeds(words: np.ndarray) -> Iterator[np.ndarray]:
    """For each mask, one number per place of the text."""
    for number, mask in enumerate(MASKS):
        count = len(words) - len(mask) + 1
        if count > 0:
            total = np.full(count, number + 1, np.uint64)
            for place, used in enumerate(mask):
                if used == "1":
                    total = total * np.uint64(0x9E3779B97F4A7C15) + words[place:place + count]
            yield mix(total)


def _seed_rows(key: str, passes: np.ndarray | None):
    """A ``mapInArrow`` function from ``(key, text)`` to ``(key, seed, place)`` for the seeds in the filter."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(_SEPARATORS)
        for batch in batches:
            keys, seeds, places = [], [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
            for number, text in zip(batch.column(key).to_pylist(), batch.column("text").cast(pa.binary())):
                for found in _seeds(hasher(text.as_py())):
                    kept = np.arange(len(found))
                    if passes is not None:
                        kept = np.flatnonzero(passes[_probe(found, 0)])
                        kept = kept[passes[_probe(found[kept], 1)]]
                    keys += [number] * len(kept)
                    seeds.append(found[kept])
                    places.append(kept)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.int64()), pa.array(np.concatenate(seeds).view(np.int64)),
                 pa.array(np.concatenate(places).astype(np.int32))], names=[key, "seed", "place"])
    return rows


def _probe(seeds: np.ndarray, which: int) -> np.ndarray:
    return (seeds >> np.uint64(40 * which) & np.uint64(_FILTER_BITS - 1)).astype(np.int64)


def _filter_of(seeds: DataFrame) -> np.ndarray:
    """The filter's bits. At most ``_FILTER_BITS`` places reach the driver."""
    probes = F.array(F.col("seed").bitwiseAND(F.lit(_FILTER_BITS - 1)),
                     F.shiftrightunsigned("seed", 40).bitwiseAND(F.lit(_FILTER_BITS - 1)))
    places = seeds.select(F.explode(probes.cast("array<int>")).alias("bit")).distinct().toPandas()["bit"].to_numpy()
    bits = np.zeros(_FILTER_BITS, bool)
    bits[places] = True
    return bits


def overlap(text: np.ndarray, item: np.ndarray, shift: int) -> int:
    """Agreeing words in the best stretch where ``item`` lies over ``text`` from place ``shift`` on."""
    first, last = max(shift, 0), min(shift + len(item), len(text))
    agree = text[first:last] == item[first - shift:last - shift]
    best = score = matched = best_matched = 0
    for same in agree.tolist():
        score, matched = (score + 1, matched + 1) if same else (score - REPLACED_COST, matched)
        if score <= 0:
            score = matched = 0
        elif score > best:
            best, best_matched = score, matched
    return best_matched


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher(_SEPARATORS)
    for batch in batches:
        rows = []
        for doc_id, text, hits in zip(batch.column("doc_id").to_pylist(), batch.column("text").cast(pa.binary()),
                                      batch.column("hits")):
            words, found = hasher(text.as_py()), {}
            for hit in hits.as_py():
                item = hasher(hit["item_text"])
                agreeing = overlap(words, item, hit["shift"])
                if agreeing >= min(LEAST_WORDS, 0.75 * len(item)):
                    found[hit["item_id"]] = max(found.get(hit["item_id"], 0), agreeing)
            rows += [(doc_id, item_id, agreeing) for item_id, agreeing in found.items()]
        columns = list(zip(*rows)) or [[], [], []]
        yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in columns],
                                         names=["doc_id", "item_id", "agreeing_words"])


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, agreeing_words``: each document with each benchmark item that it contains.

    Reads ``doc_id`` and ``text``, and ``item_id`` and ``text``. Null and empty texts contain nothing and are
    contained nowhere, and so are items of fewer words than the shortest mask (9). Rows without an id are
    left out. Repeated rows bring no more than one row for each pair of ids.
    """
    texts = documents.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.lower("text").alias("text"))
    items = benchmark.where("item_id is not null").select(F.col("item_id").cast("long").alias("item_id"), F.lower("text").alias("text"))
    item_seeds = saved(items.mapInArrow(_seed_rows("item_id", None), "item_id long, " + _SEED_FIELDS).distinct())
    small = item_seeds.count() <= BROADCAST_MAX_ROWS
    hits = (texts.mapInArrow(_seed_rows("doc_id", _filter_of(item_seeds)), "doc_id long, " + _SEED_FIELDS)
            .join(maybe_broadcast(item_seeds.withColumnRenamed("place", "item_place"), small), "seed")
            .select("doc_id", "item_id", (F.col("place") - F.col("item_place")).alias("shift")).distinct())
    compared = saved(hits.join(maybe_broadcast(items.withColumnRenamed("text", "item_text"), small), "item_id")
                     .groupBy("doc_id").agg(F.collect_set(F.struct("item_id", "shift", "item_text")).alias("hits")))
    few = compared.count() <= BROADCAST_MAX_ROWS // 20
    return (texts.join(maybe_broadcast(compared, few), "doc_id")
            .mapInArrow(_verify, "doc_id long, item_id long, agreeing_words long")
            .groupBy("doc_id", "item_id").agg(F.max("agreeing_words").alias("agreeing_words")))


def run_benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """The benchmark items that all documents contain."""
    return benchmark_leaks(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))

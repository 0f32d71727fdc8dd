"""Drawing the documents that resemble a target collection, by importance resampling over hashed features.

Features are all runs of one or two neighbouring words. Their counts over all documents and over the target
texts give each of ``BUCKETS`` buckets a gain: how much commoner its features are in the target. A document
weighs as much as its features gain on average. Noise drawn from the document's id is added to the weight,
so that taking the highest scores is a weighted draw without repeats.

A feature's bucket comes from the CRC-32 of its bytes. That checksum is linear: it is the XOR of what each
byte contributes at its distance from the end, and of a constant for the length. So the contributions are
looked up for all bytes of many texts at once and combined span by span. Spans longer than the table are cut
into blocks, and the checksum of the blocks so far is folded into the next one.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.llm.storage import written
from tallyhouse.sources.raw import read_table

BUCKETS = 10_000
# Only documents of this many words can be drawn, and this share of them is.
LEAST_WORDS = 20
DRAWN_PERCENT = 25
SEED = 7

# Bytes of a span that the table covers.
BLOCK = 64
WORDS_AT_ONCE = 1 << 17
TEXTS_AT_ONCE = 512

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_IN_WORD = np.ones(256, bool)
_IN_WORD[:128] = [chr(byte).isdigit() or chr(byte).islower() for byte in range(128)]


def _contributions() -> np.ndarray:
    """What each byte value adds to a checksum at each distance from the end; nothing at distance -1."""
    table = np.zeros((BLOCK + 1, 256), np.uint32)
    table[0] = [crc32(bytes([byte])) ^ crc32(b"\0") for byte in range(256)]
    for distance in range(1, BLOCK):
        nearer = table[distance - 1]
        table[distance] = nearer >> 8 ^ table[0][nearer & 255]
    return table


_TABLE = _contributions()
_ONES = np.uint32(0xFFFFFFFF)
_LENGTHS = np.array([crc32(bytes(length)) for length in range(BLOCK + 1)], np.uint32)


def span_checksums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of the bytes ``data[start:end]`` of each span. Each span starts one byte after the end of the last."""
    lengths = ends - starts
    blocks = -(-lengths // BLOCK)
    last = np.cumsum(blocks) - 1
    behind = np.repeat(last, blocks) - np.arange(last[-1] + 1)
    block_ends = np.repeat(ends, blocks) - behind * BLOCK
    block_starts = np.maximum(block_ends - BLOCK, np.repeat(starts, blocks))

    sizes = np.diff(block_starts, append=ends[-1])
    distances = np.repeat(block_ends - 1, sizes) - np.arange(starts[0], ends[-1])
    parts = np.bitwise_xor.reduceat(_TABLE[distances, data[starts[0]:ends[-1]]], block_starts - starts[0])

    first = last - blocks + 1
    found = parts[first] ^ _LENGTHS[lengths - (blocks - 1) * BLOCK]
    longer = np.flatnonzero(blocks > 1)
    done = 1
    while len(longer):
        before = found[longer] ^ _ONES
        folded = parts[first[longer] + done]
        for place in range(4):
            folded = folded ^ _TABLE[BLOCK - 1 - place, before >> np.uint32(8 * place) & np.uint32(255)]
        found[longer] = folded ^ _ONES
        done += 1
        longer = longer[blocks[longer] > done]
    return found


def text_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(text, bucket)`` of every feature of ``texts``, some words at a time; nulls have none."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if offsets[0] == offsets[-1]:
        return
    data = _FOLD[np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]]
    offsets = offsets - offsets[0]
    inside = _IN_WORD[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    filled = offsets[:-1] < offsets[1:]
    begins[offsets[:-1][filled]] = inside[offsets[:-1][filled]]
    stops[offsets[1:][filled] - 1] = inside[offsets[1:][filled] - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    owners = np.searchsorted(offsets, starts, "right") - 1

    # The words alone, with one blank between them, as features have them.
    ends_joined = np.cumsum(ends - starts)
    joined = np.insert(data[inside], ends_joined, 32)
    ends_joined += np.arange(len(ends))
    starts_joined = ends_joined - (ends - starts)
    for low in range(0, len(starts), WORDS_AT_ONCE):
        high = min(low + WORDS_AT_ONCE, len(starts))
        yield owners[low:high], span_checksums(joined, starts_joined[low:high], ends_joined[low:high]) % BUCKETS
        for first in (low, low + 1):
            lefts = np.arange(first, min(high, len(starts) - 1), 2)
            if len(lefts):
                found = span_checksums(joined, starts_joined[lefts], ends_joined[lefts + 1]) % BUCKETS
                together = owners[lefts] == owners[lefts + 1]
                yield owners[lefts][together], found[together]


def _count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
            for _, buckets in text_features(batch.column("text").slice(start, TEXTS_AT_ONCE)):
                counts += np.bincount(buckets, minlength=BUCKETS)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["bucket", "n"])


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all ``texts`` (``text``) fall into each bucket; ``BUCKETS`` numbers reach the driver."""
    found = (texts.select(F.col("text").cast("string").alias("text")).mapInArrow(_count_buckets, "bucket long, n long")
             .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros(BUCKETS, np.int64)
    counts[found["bucket"].to_numpy(int)] = found["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of how much likelier each bucket is in the target, smoothed by one, floored."""
    likelier = (target + 1.0) * (corpus.sum() + BUCKETS) / ((corpus + 1.0) * (target.sum() + BUCKETS))
    return np.floor(1000 * np.log(likelier)).astype(np.int64)


def weigh_documents(documents: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id, n_words, n_features, weight`` of every document."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                some = batch.slice(start, TEXTS_AT_ONCE)
                features, total = np.zeros((2, some.num_rows), np.int64)
                for owners, buckets in text_features(some.column("text")):
                    features += np.bincount(owners, minlength=some.num_rows)
                    np.add.at(total, owners, gains[buckets])
                weights = total // np.maximum(features, 1)
                yield pa.RecordBatch.from_arrays(
                    [some.column("doc_id"), pa.array((features + 1) // 2), pa.array(features), pa.array(weights)],
                    names=["doc_id", "n_words", "n_features", "weight"])

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def resample(documents: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT, seed: int = SEED) -> DataFrame:
    """``doc_id, n_features, weight, score, rank, n_words`` for every row of ``documents`` (``doc_id``, ``text``).

    ``percent`` of the documents with at least ``LEAST_WORDS`` words are drawn to resemble the texts of
    ``target`` (``text``); ``rank`` counts them from the highest score, and the smaller ``doc_id`` first among
    equals. The others have no rank. Null and empty texts have no features and weigh 0. Rows without a
    ``doc_id`` have no score and are never drawn; repeated rows count each time. Other columns are ignored.
    """
    weighed = weigh_documents(documents, bucket_gains(bucket_counts(documents), bucket_counts(target)))
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((draw.cast("double") + 0.5) / (1 << 32))))
    scored = written(weighed.withColumn("score", F.col("weight") + noise))

    # The noise spreads equal weights over thousands of scores, so that each score has few documents, and all
    # scores together are few enough to be added up in one task.
    eligible = (F.col("n_words") >= LEAST_WORDS) & F.col("score").isNotNull()
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    per_score = written(scored.where(eligible).groupBy("score").agg(F.count("*").alias("n"))
                      .select("score", "n", F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("n_higher")))
    drawn = (per_score.agg(F.sum("n")).first()[0] or 0) * percent // 100
    lowest = per_score.where(F.col("n_higher") < drawn).agg(F.min("score")).first()[0]
    reaches = F.coalesce(eligible & (F.col("score") >= F.lit(lowest)), F.lit(False))

    place = F.col("n_higher") + F.row_number().over(Window.partitionBy("score").orderBy("doc_id"))
    ranked = (scored.where(reaches).join(F.broadcast(per_score.drop("n")), "score")
              .withColumn("rank", F.when(place <= drawn, place)))
    others = scored.where(~reaches).withColumn("rank", F.lit(None).cast("long"))
    columns = ["doc_id", "n_features", "weight", "score", "rank", "n_words"]
    return ranked.select(columns).union(others.select(columns))


def run_target_resampling(spark: SparkSession, source_dir: str) -> DataFrame:
    """A quarter of the documents, drawn to resemble the benchmark texts; the others are listed without a rank."""
    return resample(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))

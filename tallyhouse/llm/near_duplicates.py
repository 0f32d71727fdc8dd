"""Near-duplicate documents by SuperMinHash signatures, banding, exact verification and grouping.

Two documents are linked when at least ``SIMILARITY`` percent of the word shingles that occur in either
occur in both. Every shingle draws one rank for each slot of the signature, and the slots it visits
first get the lowest ranks, so a signature is finished as soon as all slots hold a rank of an early
visit. Documents that agree on one band of slots are compared on their full shingle sets.

With 32 bands of 4 slots a pair at the threshold is missed with a probability of 0.000005; more similar
pairs are missed less often.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.candidates import link_bucket_mates
from tallyhouse.llm.edited_copies import SHINGLE_WORDS, link_edited_copies
from tallyhouse.llm.storage import saved
from tallyhouse.llm.words import WordHasher, mix, shingles
from tallyhouse.operators.joins import BROADCAST_MAX_ROWS, maybe_broadcast
from tallyhouse.sources.raw import read_table

SIMILARITY = 75
BANDS = 32
BAND_SLOTS = 4
SLOTS = BANDS * BAND_SLOTS
# Of the 128 slots' lowest bits, how many may differ between documents worth comparing. At the
# threshold 16 differ on average, with a standard deviation of 3.7.
MAX_BIT_DISTANCE = 36
# Documents with nothing in common differ in 64 bits on average, with a standard deviation of 5.7.
MAX_AKIN_DISTANCE = 48

_LEVEL_STEP = np.uint64(0x9E3779B97F4A7C15)
_LOW = np.uint64(0xFFFFFFFF)
_32 = np.uint64(32)
_ELEMENTS_AT_ONCE = 1 << 16


def signature(elements: np.ndarray) -> np.ndarray:
    """The SuperMinHash signature of a set of distinct 64-bit numbers: the lowest rank in each slot.

    On its visit number j an element brings a rank between j and j + 1 to one slot; over all visits it
    reaches each slot once. Later visits cannot lower a slot that an earlier visit has filled, so the
    visits stop when no slot is left for them.
    """
    lowest = np.full(SLOTS, np.iinfo(np.uint64).max, np.uint64)
    visit = 0
    while visit < SLOTS and len(elements) and lowest.max() >> _32 >= visit:
        count = min(SLOTS - visit, max(1, 4 * SLOTS // len(elements)))
        visits = np.arange(visit, visit + count, dtype=np.uint64)[:, None]
        for start in range(0, len(elements), _ELEMENTS_AT_ONCE):
            some = elements[start:start + _ELEMENTS_AT_ONCE]
            draws = mix(some + _LEVEL_STEP * (visits + np.uint64(1)))
            np.minimum.at(lowest, _slots(some, visits).ravel(), (visits << _32 | draws >> _32).ravel())
        visit += count
    return lowest


def _slots(elements: np.ndarray, visits: np.ndarray) -> np.ndarray:
    """The slot of each visit: a permutation of all slots that the element's own bits choose."""
    last = np.uint64(SLOTS - 1)
    slots = (visits * (elements | np.uint64(1)) + (elements >> np.uint64(8))) & last
    slots ^= slots >> np.uint64(4)
    slots = (slots * (elements >> np.uint64(16) | np.uint64(1)) + (elements >> np.uint64(24))) & last
    return slots.astype(np.int64)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher()
    weights = mix(np.arange(1, SLOTS + 1, dtype=np.uint64)).reshape(BANDS, BAND_SLOTS) | np.uint64(1)
    for batch in batches:
        sizes, digests, bands, bits = [], [], [], []
        for text in batch.column("text").cast(pa.binary()):
            found = shingles(hasher(text.as_py()), SHINGLE_WORDS)
            sizes.append(len(found))
            if not len(found):
                digests.append(None), bands.append(None), bits.append((None, None))
                continue
            slots = signature(found)
            digests.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest())
            bands.append(mix((slots.reshape(BANDS, BAND_SLOTS) * weights).sum(axis=1, dtype=np.uint64)).view(np.int64))
            bits.append(np.packbits((slots & np.uint64(1)).astype(np.uint8)).view(np.int64).tolist())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
             pa.array(bands, pa.list_(pa.int64())), pa.array([b[0] for b in bits], pa.int64()),
             pa.array([b[1] for b in bits], pa.int64())],
            names=["doc_id", "n_shingles", "digest", "bands", "bits_1", "bits_2"])


def _differing_bits(one: Column, other: Column) -> Column:
    return (F.bit_count(one["bits_1"].bitwiseXOR(other["bits_1"]))
            + F.bit_count(one["bits_2"].bitwiseXOR(other["bits_2"])))


def _akin(one: Column, other: Column) -> Column:
    """Whether two documents seem to have a good part of their text in common."""
    return _differing_bits(one, other) <= MAX_AKIN_DISTANCE


def _alike(one: Column, other: Column) -> Column:
    """Whether the sizes and signature bits of two documents allow enough similarity."""
    smaller, larger = F.least(one["n_shingles"], other["n_shingles"]), F.greatest(one["n_shingles"], other["n_shingles"])
    return (_differing_bits(one, other) <= MAX_BIT_DISTANCE) & (smaller * 100 >= larger * SIMILARITY)


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs whose full shingle sets are similar enough."""
    hasher = WordHasher()
    known, first = None, None
    for batch in batches:
        keep = []
        for a, a_text, b_text in zip(batch.column("a").to_pylist(), batch.column("a_text").cast(pa.binary()),
                                     batch.column("b_text").cast(pa.binary())):
            if a != known:
                known, first = a, shingles(hasher(a_text.as_py()), SHINGLE_WORDS)
            second = shingles(hasher(b_text.as_py()), SHINGLE_WORDS)
            both = np.sort(np.concatenate((first, second)))
            shared = int((both[1:] == both[:-1]).sum())
            keep.append(100 * shared >= SIMILARITY * (len(both) - shared))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def near_duplicates(documents: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``documents`` (``doc_id``, ``text``).

    ``component_id`` is the smallest ``doc_id`` that can be reached over links, the document's own
    included, and ``kept`` marks the document that stands for its component. Null, empty and blank texts
    have no shingles and are linked with nothing. Rows without a ``doc_id`` stay alone and are kept.
    Other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    described = saved(texts.mapInArrow(
        _describe, "doc_id long, n_shingles long, digest binary, bands array<long>, bits_1 long, bits_2 long"))

    # Documents with the same shingles are represented by one of them.
    distinct = saved(described.where("digest is not null and doc_id is not null").groupBy("digest")
                     .agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands"),
                          F.first(F.struct("n_shingles", "bits_1", "bits_2")).alias("sketch")))
    entries = distinct.select("node", "sketch", F.posexplode("bands").alias("band", "bucket")).select(
        F.xxhash64("band", "bucket").alias("bucket"), "node", "sketch")
    shared = entries.groupBy("bucket").agg(F.count("*").alias("entries")).where("entries > 1").select("bucket")
    crowded = saved(entries.join(shared, "bucket"))

    nodes = saved(crowded.select(F.col("node").alias("doc_id")).distinct())
    compared = saved(texts.join(maybe_broadcast(nodes, nodes.count() <= BROADCAST_MAX_ROWS), "doc_id")
                     .dropDuplicates(["doc_id"]))

    def verify(pairs: DataFrame) -> DataFrame:
        return (pairs.join(compared.select(F.col("doc_id").alias("b"), F.col("text").alias("b_text")), "b")
                .join(compared.select(F.col("doc_id").alias("a"), F.col("text").alias("a_text")), "a")
                .select("a", "b", "a_text", "b_text").mapInArrow(_confirm, "a long, b long"))

    components = link_bucket_mates(crowded, _alike, verify, contract=True,
                                   link_rest=lambda entries: link_edited_copies(entries, compared, _akin, _alike, verify))
    of_digest = (distinct.select("digest", "node").join(components, "node", "left")
                 .select("digest", F.coalesce("component", "node").alias("component_id")))
    return (described.select("doc_id", "n_shingles", "digest").join(of_digest, "digest", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def run_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicate components of all documents."""
    return near_duplicates(read_table(spark, source_dir, "documents"))

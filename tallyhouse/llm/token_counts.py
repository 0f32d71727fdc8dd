"""Counting tokens without producing any: initial symbols minus merges, plus extra fallback bytes."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.pieces import MODEL, SPACE, Memory, Pieces, share_model
from tallyhouse.llm.varied_segments import Segmenter
from tallyhouse.operators.partitioning import spread_for_cpu
from tallyhouse.sources.raw import read_table

LIMIT = 4096
# Texts are taken together up to about so many characters, and their units up to so many.
CHARACTERS_AT_ONCE = 1 << 17
UNITS_AT_ONCE = 1 << 15


def _groups(texts: Iterable[str | None]) -> Iterator[list[str]]:
    """Neighbouring texts together; null texts are empty."""
    group, size = [], 0
    for text in texts:
        group.append(text or "")
        size += len(group[-1])
        if size >= CHARACTERS_AT_ONCE:
            yield group
            group, size = [], 0
    yield group


class TokenCounter:
    """Counts the tokens of texts; the units that are new in some texts are merged together."""

    def __init__(self, pieces: Pieces) -> None:
        self._pieces = pieces
        self._known = Memory(Segmenter(pieces, dropout=0.0).count_tokens)

    def _unit_tokens(self, units: list[str]) -> list[int]:
        tokens = []
        for start in range(0, len(units), UNITS_AT_ONCE):
            some = units[start:start + UNITS_AT_ONCE]
            self._known.prepare(set(some))
            tokens.extend(map(self._known.__getitem__, some))
        return tokens

    def count(self, texts: Iterable[str | None]) -> Iterator[int]:
        """The number of tokens of each text."""
        for group in _groups(texts):
            units = [self._pieces.units(SPACE + text.replace(" ", SPACE)) if text else [] for text in group]
            tokens = iter(self._unit_tokens(list(chain.from_iterable(units))))
            yield from (sum(islice(tokens, len(some))) for some in units)


def count_tokens(documents: DataFrame, model_path: str, limit: int = LIMIT) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``documents`` (``doc_id``, ``text``).

    Counts are those of the SentencePiece library for the model at ``model_path``, without begin and end
    tokens. Null texts count as empty; empty texts have no tokens. Other columns are ignored.
    """
    name = share_model(documents.sparkSession, model_path)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(Pieces.shared(name))
        for batch in batches:
            totals = list(counter.count(text.as_py() for text in batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), pa.array(totals, pa.int64())],
                                             names=["doc_id", "n_bytes", "n_tokens"])

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"),
                             F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                             F.col("text").cast("string").alias("text"))
    return (spread_for_cpu(texts).mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))


def run_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts of all documents; the model is read from the folder in ``TOKENIZER_DIR``."""
    return count_tokens(read_table(spark, source_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], MODEL))

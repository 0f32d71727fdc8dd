"""SentencePiece segmentation with seeded merge-dropout, and its lossless decoding.

Every word has an agenda of the neighbouring symbols that could merge, the best-ranked pair first. When a pair
comes up, a hash of the seed, the document, the place of the word, the pair and its place in the word decides
whether it is skipped. So a word is cut differently at each of its places, and equally in every run with the same
seed. The agendas of many words are worked off together, one pair of each word at a time.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.pieces import MODEL, SPACE, Pieces, share_model
from tallyhouse.llm.words import mix
from tallyhouse.operators.partitioning import spread_for_cpu
from tallyhouse.sources.raw import read_table

DROPOUT = 0.1
SEED = 7

# Words of up to these lengths are worked off together; longer ones, such as texts without blanks, one by one.
WIDTHS = (4, 6, 8, 10, 12, 16, 24, 48)
WORDS_AT_ONCE = 1 << 14
TEXTS_AT_ONCE = 256

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_CHARACTERS = 0x110000
# Stands for the mark of a blank where a text itself has it. It is spelt in bytes, so that it comes back.
_MARK = _CHARACTERS
_PLACES = 64
_NEVER = np.iinfo(np.int32).max


class Segmenter:
    """Encodes texts to ids with merge-dropout and decodes ids to texts.

    A symbol is the id of a piece or, for a character that is no piece, the number of all ids plus its code point.
    """

    def __init__(self, pieces: Pieces, dropout: float = DROPOUT, seed: int = SEED) -> None:
        self._pieces, self._seed = pieces, np.uint64(seed % (1 << 64))
        self._skipped_below = np.uint64(min(int(dropout * 2.0 ** 64), (1 << 64) - 1))
        self._ids = max(*pieces.ids.values(), *pieces.byte_ids) + 1
        self._symbols = np.arange(self._ids, self._ids + _CHARACTERS + 1, dtype=np.int64)
        for piece, number in pieces.ids.items():
            if len(piece) == 1:
                self._symbols[ord(piece)] = number

        by_rank = sorted(pieces.ranks, key=pieces.ranks.__getitem__)
        self._ranked = np.array([pieces.ids[piece] for piece in by_rank])
        self._base = self._ids + _CHARACTERS + 2
        pairs = {}
        for rank, piece in enumerate(by_rank):
            for cut in range(1, len(piece)):
                left, right = self._symbol(piece[:cut]), self._symbol(piece[cut:])
                if left is not None and right is not None:
                    pairs[left * self._base + right] = rank
        self._pairs = np.array(sorted(pairs) + [1 << 62])
        self._pair_ranks = np.array([pairs[pair] for pair in self._pairs[:-1].tolist()] + [0])

        self._texts = {number: piece.replace(SPACE, " ").encode("utf-8") for piece, number in pieces.ids.items()}
        self._texts |= {number: bytes([byte]) for byte, number in enumerate(pieces.byte_ids)}

    def _symbol(self, text: str) -> int | None:
        return int(self._symbols[ord(text)]) if len(text) == 1 else self._pieces.ids.get(text)

    def _agenda(self, left: np.ndarray, right: np.ndarray, place: np.ndarray) -> np.ndarray:
        """The order in which pairs of symbols come up, by rank and then by place; ``_NEVER`` if they form no piece."""
        pairs = left * self._base + right
        found = np.searchsorted(self._pairs, pairs)
        return np.where(self._pairs[found] == pairs, self._pair_ranks[found] * _PLACES + place, _NEVER).astype(np.int32)

    def _skips(self, keys: np.ndarray, merged: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Whether the merge into ``merged`` at ``place`` is skipped in the words with these ``keys``."""
        candidate = merged.astype(np.uint64) << np.uint64(32) | place.astype(np.uint64)
        return mix(keys + _GOLDEN * (candidate + np.uint64(1))) < self._skipped_below

    def _merge_together(self, symbols: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """The symbols left of many words, one word a column; -1 stands where a symbol went into the one before."""
        width, count = symbols.shape
        # One more row at each end spares asking whether a symbol has neighbours.
        state = np.full((width + 2, count), -1, np.int64)
        state[1:-1] = symbols
        after = np.repeat(np.arange(1, width + 3, dtype=np.int8)[:, None], count, axis=1)
        before = after - np.int8(2)
        places = np.arange(width + 1)[:, None]
        agenda = self._agenda(state[:-1], state[1:], places)
        words = np.arange(count)
        while True:
            first = agenda.min(axis=0)
            open_ = np.flatnonzero(first < _NEVER)
            if not len(open_):
                return state[1:-1]
            if 2 * len(open_) < len(words):
                agenda, words, first, open_ = agenda[:, open_], words[open_], first[open_], np.arange(len(open_))
            place, merged = first[open_] % _PLACES, self._ranked[first[open_] // _PLACES]
            agenda[place, open_] = _NEVER
            if self._skipped_below:
                kept = ~self._skips(keys[words[open_]], merged, place)
                place, merged, open_ = place[kept], merged[kept], open_[kept]
            word = words[open_]
            gone = after[place, word]
            follower, leader = after[gone, word], before[place, word]
            state[place, word], state[gone, word] = merged, -1
            after[place, word], before[follower, word] = follower, place
            # A symbol that is gone leads no pair. The last row is never in the agenda, as it has no follower.
            agenda[np.minimum(gone, width), open_] = _NEVER
            agenda[place, open_] = self._agenda(merged, state[follower, word], place)
            agenda[leader, open_] = self._agenda(state[leader, word], merged, leader)

    def _merge_alone(self, unit: str, key: np.uint64) -> np.ndarray:
        """As ``_merge_together`` for one word of any length."""
        def skip(piece: str, place: int) -> bool:
            return bool(self._skips(key, np.array([self._pieces.ids[piece]]), np.array([place + 1]))[0])

        found = self._pieces.merge(unit, skip if self._skipped_below else None)[1]
        return np.array([self._symbol(symbol) if symbol else -1 for symbol in found])

    def _merge_all(self, codes: np.ndarray, words: np.ndarray, lengths: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """The symbols left of the characters ``codes`` after all merges within words; -1 stands where one went into another.

        Each word has its start in ``words``, its length and its key.
        """
        symbols = self._symbols[codes]
        narrower = 1
        for width in WIDTHS:
            some = np.flatnonzero((lengths > narrower) & (lengths <= width))
            for low in range(0, len(some), WORDS_AT_ONCE):
                chosen = some[low:low + WORDS_AT_ONCE]
                places = words[chosen] + np.arange(width)[:, None]
                inside = np.arange(width)[:, None] < lengths[chosen]
                merged = self._merge_together(np.where(inside, symbols[np.minimum(places, len(codes) - 1)], -1), keys[chosen])
                symbols[places[inside]] = merged[inside]
            narrower = width
        for word in np.flatnonzero(lengths > narrower).tolist():
            span = slice(words[word], words[word] + lengths[word])
            symbols[span] = self._merge_alone(codes[span].astype(np.uint32).tobytes().decode("utf-32-le"), keys[word])
        return symbols

    def count_tokens(self, units: list[str]) -> list[int]:
        """How many tokens each of ``units`` has: its characters less its merges, plus extra fallback bytes."""
        if not units:
            return []
        codes = np.frombuffer("".join(units).encode("utf-32-le"), np.uint32).astype(np.int64)
        lengths = np.array(list(map(len, units)))
        starts = np.cumsum(lengths) - lengths
        symbols = self._merge_all(codes, starts, lengths, np.zeros(len(units), np.uint64))
        tokens = (symbols >= 0).astype(np.int64)
        unknown = np.flatnonzero(symbols >= self._ids)
        tokens[unknown] = [1 + self._pieces.fallback_bytes([character]) for character in map(chr, codes[unknown].tolist())]
        return np.add.reduceat(tokens, starts).tolist()

    def encode_all(self, texts: list[str | None], doc_ids: list[int | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``texts``, one after the other, and where each text's ids begin, with the end."""
        # The library puts a blank before every text that is not empty.
        spaced = [f" {text}" if text else "" for text in texts]
        starts = np.cumsum([0, *map(len, spaced)])
        codes = np.frombuffer("".join(spaced).encode("utf-32-le"), np.uint32).astype(np.int64)
        blank, mark = codes == 32, codes == ord(SPACE)
        codes[mark], codes[blank] = _MARK, ord(SPACE)

        # A word starts at the first of its blanks, and a mark is a word of its own.
        begins = mark.copy()
        if self._pieces.cuts_at_blanks:
            begins |= blank
            begins[1:] &= ~blank[:-1] | mark[1:]
        begins[1:] |= mark[:-1]
        begins[starts[:-1][starts[:-1] < starts[1:]]] = True
        words = np.flatnonzero(begins)
        lengths = np.diff(words, append=len(codes))
        owners = np.searchsorted(starts, words, "right") - 1
        numbers = np.arange(len(words)) - np.searchsorted(words, starts)[owners]
        documents = mix(np.array([(doc_id or 0) % (1 << 64) for doc_id in doc_ids], np.uint64) * _GOLDEN + self._seed)
        keys = mix(documents[owners] + numbers.astype(np.uint64) * _GOLDEN)

        symbols = self._merge_all(codes, words, lengths, keys)
        left = np.flatnonzero(symbols >= 0)
        return self._spell_unknown(symbols[left], np.searchsorted(left, starts))

    def _spell_unknown(self, symbols: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of ``symbols``; characters that are no piece become the ids of their bytes."""
        unknown = np.flatnonzero(symbols >= self._ids)
        if not len(unknown):
            return symbols.astype(np.int32), starts
        spelt = [chr(code) if code != _MARK else SPACE for code in (symbols[unknown] - self._ids).tolist()]
        sizes = np.ones(len(symbols), np.int64)
        sizes[unknown] = [len(character.encode("utf-8")) for character in spelt]
        ends = np.concatenate(([0], np.cumsum(sizes)))
        ids = np.repeat(symbols, sizes)
        ids[np.repeat(symbols >= self._ids, sizes)] = [self._pieces.byte_ids[byte] for byte in "".join(spelt).encode("utf-8")]
        return ids.astype(np.int32), ends[starts]

    def encode(self, text: str | None, doc_id: int | None = None) -> list[int]:
        """The ids of ``text``; null and empty texts have none."""
        return self.encode_all([text], [doc_id])[0].tolist()

    def _spelt(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self._texts.__getitem__, ids))[1:]

    def decode(self, ids: Iterable[int]) -> str:
        return self._spelt(ids).decode("utf-8")

    def restores(self, ids: Iterable[int], text: str | None) -> bool | None:
        """Whether decoding ``ids`` brings back exactly ``text``; null for a null text."""
        return None if text is None else self._spelt(ids) == text.encode("utf-8")


def encode_varied(documents: DataFrame, model_path: str, dropout: float = DROPOUT, seed: int = SEED) -> DataFrame:
    """``doc_id, token_ids, restored, n_tokens`` for every row of ``documents`` (``doc_id``, ``text``).

    ``restored`` tells whether decoding the ids gave the text back exactly. Null texts have null ids, empty
    texts none. Repeated rows are cut alike. Other columns are ignored, and an empty table gives no rows.
    """
    name = share_model(documents.sparkSession, model_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segmenter = Segmenter(Pieces.shared(name), dropout, seed)
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                some = batch.slice(start, TEXTS_AT_ONCE)
                texts = some.column("text").to_pylist()
                ids, starts = segmenter.encode_all(texts, some.column("doc_id").to_pylist())
                restored = [segmenter.restores(ids[low:high].tolist(), text) for text, low, high in zip(texts, starts, starts[1:])]
                lists = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(ids), mask=some.column("text").is_null())
                yield pa.RecordBatch.from_arrays([some.column("doc_id"), lists, pa.array(restored, pa.bool_())],
                                                 names=["doc_id", "token_ids", "restored"])

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return (spread_for_cpu(texts).mapInArrow(encode, "doc_id long, token_ids array<int>, restored boolean")
            .withColumn("n_tokens", F.coalesce(F.size("token_ids"), F.lit(0))))


def decode_varied(encoded: DataFrame, model_path: str) -> DataFrame:
    """``doc_id, text`` for every row of ``encoded`` (``doc_id``, ``token_ids``): the texts that were encoded."""
    name = share_model(encoded.sparkSession, model_path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segmenter = Segmenter(Pieces.shared(name))
        for batch in batches:
            texts = [None if ids is None else segmenter.decode(ids) for ids in batch.column("token_ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], names=["doc_id", "text"])

    return encoded.select("doc_id", "token_ids").mapInArrow(decode, "doc_id long, text string")


def run_varied_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents as token ids; the model is read from the folder in ``TOKENIZER_DIR``."""
    return encode_varied(read_table(spark, source_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], MODEL))

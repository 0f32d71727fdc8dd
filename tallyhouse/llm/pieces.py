"""Byte-pair merges over the vocabulary of a SentencePiece model.

The library's own tokenizer merges the two neighbouring symbols that give the best-ranked piece, the
leftmost pair first among equals, until no pair is left. Merges never cross a place where the vocabulary
has no piece with the same two characters side by side, so a text is cut there into short units, and
the values of units are remembered. Texts of any length need no more memory than their units.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Callable, Iterable

from pyspark import SparkFiles
from pyspark.sql import SparkSession

MODEL = "piece_bpe_32k.model"
SPACE = "▁"
# Units remembered by one worker; beyond it, the half that was used less lately is forgotten.
REMEMBERED_UNITS = 100_000


def share_model(spark: SparkSession, path: str) -> str:
    """Send the model file to every executor; returns the name to load it by in a task."""
    spark.sparkContext.addFile(path)
    return path.rsplit("/", 1)[-1]


class Pieces:
    """The vocabulary of a byte-pair SentencePiece model with byte fallback."""

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        self.ids: dict[str, int] = {}
        self.ranks: dict[str, float] = {}
        self.byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        for number in range(model.get_piece_size()):
            if not (model.is_control(number) or model.is_unknown(number) or model.is_byte(number) or model.is_unused(number)):
                piece = model.id_to_piece(number)
                self.ids[piece], self.ranks[piece] = number, -model.get_score(number)
        # Only white space is cut at: a unit is a run of blanks and what follows up to the next blank.
        inside = any(SPACE in piece.lstrip(SPACE) for piece in self.ids)
        self.cuts_at_blanks = not inside
        self.units = re.compile(r".+" if inside else f"{SPACE}*[^{SPACE}]+|{SPACE}+", re.DOTALL).findall

    @classmethod
    def shared(cls, name: str) -> Pieces:
        return cls(SparkFiles.get(name))

    def merge(self, unit: str, skip: Callable[[str, int], bool] | None = None) -> tuple[int, list[str]]:
        """The number of symbols left after all merges, and the symbols, with empty strings between them.

        Symbols are a linked list over the characters; a heap holds the pairs that could merge, the best
        rank and then the leftmost first. An entry is out of date when one of its symbols has changed.
        ``skip`` may turn down a pair, given its piece and place.
        """
        ranks = self.ranks
        symbols = list(unit)
        count = len(symbols)
        heap = [(ranks[pair], place, pair, place + 1) for place, pair in enumerate(map(str.__add__, unit, unit[1:]))
                if pair in ranks]
        if not heap:
            return count, symbols
        heapq.heapify(heap)
        after = list(range(1, count + 1))
        before = list(range(-1, count - 1))
        size = count
        while heap:
            _, left, pair, right = heapq.heappop(heap)
            if not symbols[left] or not symbols[right] or after[left] != right or symbols[left] + symbols[right] != pair:
                continue
            if skip is not None and skip(pair, left):
                continue
            symbols[left], symbols[right] = pair, ""
            count -= 1
            follower = after[left] = after[right]
            if follower < size:
                before[follower] = left
                joined = pair + symbols[follower]
                if joined in ranks:
                    heapq.heappush(heap, (ranks[joined], left, joined, follower))
            leader = before[left]
            if leader >= 0:
                joined = symbols[leader] + pair
                if joined in ranks:
                    heapq.heappush(heap, (ranks[joined], leader, joined, left))
        return count, symbols

    def fallback_bytes(self, symbols: list[str]) -> int:
        """By how many tokens the bytes of symbols outside the vocabulary outnumber those symbols."""
        ids = self.ids
        return sum(len(symbol.encode("utf-8", "surrogatepass")) - 1 for symbol in symbols if symbol and symbol not in ids)


class Memory(dict):
    """Remembers the values of keys; when full, it forgets what was not asked for since it last filled up.

    ``make`` gives the values of many keys at once.
    """

    def __init__(self, make: Callable[[list], Iterable], size: int = REMEMBERED_UNITS) -> None:
        super().__init__()
        self._make, self._size, self._older = make, size // 2, {}

    def prepare(self, keys: set) -> None:
        """Have the value of every one of ``keys`` at hand until the next call."""
        if len(self) + len(keys) > self._size:
            self._older = dict(self)
            self.clear()
        missing = keys.difference(self)
        new = list(missing.difference(self._older))
        self.update((key, self._older[key]) for key in missing.intersection(self._older))
        self.update(zip(new, self._make(new)))

"""Grouping the spelling variants of a vocabulary: words one edit apart, led by the much commoner one.

Two words that differ by one edit still share the first or the last half. So a word is placed with the words
that have one of its halves, and each group gets an index over its words, set between delimiters, and over the
same words read backwards. A search matches one half exactly and extends it across the other half, where one
character may be added, missing or replaced. It holds intervals of suffix ranks, and steps all searches of a
group at once; the first half is searched for in the words read backwards.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.storage import written

LEAST_LETTERS = 7
LEAST_COUNT = 2
# How many times as common as a variant its form must be.
FORM_RATIO = 10

# Words that one index holds, about; also words that a worker counts before it hands them on.
WORDS_PER_INDEX = 100_000
WORDS_COUNTED = 500_000

_WORD = re.compile(f"[a-zÀ-ÿ]{{{LEAST_LETTERS},}}")


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[str] = Counter()

    def rows() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts, pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])

    for batch in batches:
        for text in batch.column("text").cast(pa.binary()):
            # Bytes fold A to Z alone.
            counts.update(_WORD.findall((text.as_py() or b"").lower().decode("utf-8")))
            if len(counts) >= WORDS_COUNTED:
                yield rows()
                counts.clear()
    yield rows()


def count_words(texts: DataFrame) -> DataFrame:
    """``word, n`` of the words of ``texts`` (``text``) with enough letters and occurrences; A to Z are lower-cased."""
    return (texts.select(F.col("text").cast("string").alias("text")).mapInArrow(_count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT))


class WordIndex:
    """Suffix ranks of distinct words, written one after the other in a ring with a delimiter before each."""

    def __init__(self, words: list[str]) -> None:
        ring = np.frombuffer("".join("\n" + word for word in words).encode("utf-32-le"), np.uint32)
        self.alphabet, self.ring = np.unique(ring, return_inverse=True)
        self.size = len(ring)
        self.word_at = np.cumsum(self.ring == 0) - 1
        self.suffixes = self._sorted_suffixes()
        self.before = self.ring[self.suffixes - 1]
        # A suffix with one more symbol in front ranks by that symbol, and then as it did without it.
        order = np.argsort(self.before, kind="stable")
        self._longer = self.before[order] * self.size + order
        self._rank_longer = np.empty_like(order)
        self._rank_longer[order] = np.arange(self.size)

    def _sorted_suffixes(self) -> np.ndarray:
        """The places of the ring in the order of what follows them, found by doubling the length compared."""
        ranks, length = self.ring, 1
        while True:
            keys = ranks * self.size + np.roll(ranks, -length)
            order = np.argsort(keys, kind="stable")
            fresh = np.concatenate(([0], np.diff(keys[order]) != 0))
            ranks = np.empty_like(order)
            ranks[order] = np.cumsum(fresh)
            if fresh.sum() == self.size - 1:
                return order
            length *= 2

    def extend(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rank intervals of the suffixes in ``low`` to ``high`` with ``symbols`` put in front."""
        # Where a single suffix is left, what stands before it is known.
        longer_low = self._rank_longer[np.minimum(low, self.size - 1)]
        longer_high = longer_low + (self.before[np.minimum(low, self.size - 1)] == symbols)
        several = np.flatnonzero(high - low > 1)
        for bound, longer in ((low, longer_low), (high, longer_high)):
            longer[several] = np.searchsorted(self._longer, symbols[several] * self.size + bound[several])
        return longer_low, longer_high

    def symbols_before(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(interval, symbol)`` of the letters that may stand before the suffixes of each interval."""
        letters = len(self.alphabet)
        wide = np.flatnonzero(high - low > letters)
        narrow = np.flatnonzero(high - low <= letters)
        widths = (high - low)[narrow]
        ranks = np.arange(widths.sum()) + np.repeat(low[narrow] - np.cumsum(widths) + widths, widths)
        found = np.unique(np.repeat(narrow, widths) * letters + self.before[ranks])
        found = np.concatenate((found, (wide[:, None] * letters + np.arange(letters)).ravel()))
        found = found[found % letters > 0]
        return found // letters, found % letters


def near_words(words: list[str], asking: list[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(asking word, word)`` of the ``words`` one edit away from an asking word, with its last ``exact`` letters alike."""
    index = WordIndex(words)
    lengths = np.array([len(word) for word in asking])
    # The asking words' symbols; letters that no indexed word has match nothing.
    letters = np.frombuffer("".join(asking).encode("utf-32-le"), np.uint32)
    symbols = np.searchsorted(index.alphabet, letters)
    symbols[index.alphabet[np.minimum(symbols, len(index.alphabet) - 1)] != letters] = len(index.alphabet)
    begins = np.cumsum(lengths) - lengths

    def matched(states: np.ndarray) -> np.ndarray:
        """``states`` after one more letter of their words; a state is a word, letters left, and a rank interval."""
        asks, left, low, high = states
        low, high = index.extend(symbols[begins[asks] + left - 1], low, high)
        return np.stack((asks, left - 1, low, high))[:, low < high]

    # All suffixes that start with a delimiter, which ranks lowest.
    clean = np.stack((np.arange(len(asking)), lengths, np.zeros_like(lengths), np.full_like(lengths, len(words))))
    edited = np.empty((4, 0), np.int64)
    found = []
    while clean.size or edited.size:
        whole = edited[1] == 0
        asks, _, low, high = edited[:, whole]
        low, high = index.extend(np.zeros_like(low), low, high)
        found.append(np.stack((asks, index.word_at[index.suffixes[np.minimum(low, index.size - 1)]]))[:, low < high])
        edited = matched(edited[:, ~whole])

        asks, left, low, high = erring = clean[:, lengths[clean[0]] - clean[1] >= exact[clean[0]]]
        which, put = index.symbols_before(low, high)
        low, high = index.extend(put, low[which], high[which])
        which, put, low, high = (values[low < high] for values in (which, put, low, high))
        added = np.stack((asks[which], left[which], low, high))
        open_ = added[:, left[which] > 0]
        replaced = open_[:, symbols[begins[open_[0]] + open_[1] - 1] != put[left[which] > 0]]
        missing = erring[:, left > 0]
        one_less = np.array([[0], [1], [0], [0]])
        edited = np.concatenate((edited, added, replaced - one_less, missing - one_less), axis=1)
        clean = matched(clean[:, clean[1] > 0])
    pairs = np.unique(np.concatenate(found, axis=1), axis=1)
    return pairs[0], pairs[1]


def _search(group: pd.DataFrame) -> pd.DataFrame:
    """``word, near, near_n`` within a group of words that were placed by their last or by their first halves."""
    backwards = group["side"].iloc[0] == "first"
    held, asking = group[group["held"]], group[group["asks"]].drop_duplicates("word")
    # Searches that go the same way follow each other.
    asking = asking.sort_values("half", key=lambda halves: halves if backwards else halves.str[::-1])
    counts = dict(zip(held["word"], held["n"]))
    if not len(held) or not len(asking):
        return pd.DataFrame(columns=["word", "near", "near_n"], dtype=object)
    words, step = list(counts), -1 if backwards else 1
    asks, found = near_words([word[::step] for word in words], [word[::step] for word in asking["word"]],
                             asking["half"].str.len().to_numpy())
    # A word may also be here by another half, or share both halves with the asking word: each pair counts once.
    placed = set(zip(held["half"], held["word"]))
    askers, halves = asking["word"].tolist(), asking["half"].tolist()
    pairs = [(askers[i], words[k], counts[words[k]]) for i, k in zip(asks.tolist(), found.tolist())
             if (halves[i], words[k]) in placed and not (backwards and words[k].endswith(askers[i][len(askers[i]) // 2:]))]
    return pd.DataFrame(pairs, columns=["word", "near", "near_n"], dtype=object)


def find_near_words(vocabulary: DataFrame) -> DataFrame:
    """``word, near, near_n``: every two words of ``vocabulary`` (``word``, ``n``) that are one edit apart, both ways.

    A word asks by its own halves, and is held by what the halves of a word of one letter more or less would be.
    """
    length = F.length("word")
    sides = []
    for side, own in (("first", F.floor(length / 2)), ("last", F.ceil(length / 2))):
        sizes = F.array_distinct(F.array(*[F.expr(f"{'floor' if side == 'first' else 'ceil'}((length(word) + {more}) / 2)")
                                           for more in (-1, 0, 1)]))
        placed = vocabulary.select("word", "n", F.explode(sizes).alias("size"), F.lit(side).alias("side"), own.alias("own"))
        half = F.expr("left(word, int(size))" if side == "first" else "right(word, int(size))")
        sides.append(placed.select("side", half.alias("half"), "word", "n", (F.col("size") == F.col("own")).alias("asks")))
    placed = written(sides[0].union(sides[1]))

    # A half that very many words share is dealt over several indexes, and its words ask all of them.
    crowded = (placed.groupBy("side", "half").agg(F.count("*").alias("words"))
               .where(F.col("words") > WORDS_PER_INDEX)
               .select("side", "half", F.ceil(F.col("words") / WORDS_PER_INDEX).cast("int").alias("parts")))
    groups = placed.count() // WORDS_PER_INDEX + 1
    own_part = F.pmod(F.xxhash64("word"), F.col("parts")).cast("int")
    dealt = (placed.join(F.broadcast(crowded), ["side", "half"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
             .withColumn("own_part", own_part)
             .withColumn("part", F.explode(F.when(F.col("asks"), F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array("own_part"))))
             .withColumn("held", F.col("part") == F.col("own_part"))
             .withColumn("group", F.pmod(F.xxhash64("half", "part"), F.lit(groups))))
    return (dealt.select("side", "group", "half", "word", "n", "asks", "held").groupBy("side", "group")
            .applyInPandas(_search, "word string, near string, near_n long"))


def group_spellings(vocabulary: DataFrame) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word of ``vocabulary`` (distinct ``word``, and its count ``n``).

    ``n_near`` counts the words one edit away. The commonest of them, the first in code-point order among equals,
    is the word's ``form`` if it is ``FORM_RATIO`` times as common. ``root`` is where following the forms ends: the
    word itself, if it has none. An empty vocabulary gives no rows.
    """
    near = (find_near_words(vocabulary).groupBy("word")
            .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near")).alias("best")))
    is_form = -F.col("best.minus_n") >= FORM_RATIO * F.col("n")
    words = written(vocabulary.join(near, "word", "left")
                  .select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                          F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, -F.col("best.minus_n")).alias("form_n")))

    # Counts grow tenfold with every step, so there are few steps.
    forms = words.where("form is not null").select(F.col("word").alias("root"), F.col("form").alias("next"))
    roots = forms.toDF("word", "root")
    while not roots.join(forms, "root").isEmpty():
        roots = written(roots.join(forms, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
    return (words.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))


def spelling_variants(documents: DataFrame) -> DataFrame:
    """The spelling variants among the words of all ``documents`` (``text``), as ``group_spellings`` lists them.

    Words are runs of Latin letters. Null and empty texts have none; repeated rows count each time. Other
    columns are ignored.
    """
    return group_spellings(written(count_words(documents)))

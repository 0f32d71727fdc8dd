"""Telling the language of texts, mixed ones included.

The script of a word narrows the languages it may belong to; those get a score from the word's letter
runs. A Viterbi pass over the words, with a penalty for every change of language, cuts the text into
spans. The text's language is the one whose spans hold the most letters.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.samples import remainder, sample_per_label
from tallyhouse.operators.partitioning import spread_for_cpu
from tallyhouse.sources.raw import read_table

SAMPLE_SIZE = 300
UNKNOWN = "und"
SWITCH_PENALTY = 12.0
# A language uses a script if at least this share of its words is written in it.
SCRIPT_SHARE = 0.01
LONGEST_RUN = 4
FOLDS, HELD_OUT_FOLD = 5, 0

# The first code point of each range and the script that letters from there on belong to.
SCRIPT_RANGES = [
    (0x0000, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"), (0x0590, "Hebrew"),
    (0x0600, "Arabic"), (0x0900, "Devanagari"), (0x0980, "Bengali"), (0x0A00, "Other Indic"), (0x0E00, "Thai"),
    (0x0E80, "Lao"), (0x0F00, "Tibetan"), (0x1000, "Myanmar"), (0x10A0, "Georgian"), (0x1100, "Hangul"),
    (0x1200, "Ethiopic"), (0x1E00, "Latin"), (0x1F00, "Greek"), (0x2000, "Other"), (0x3040, "Kana"),
    (0x3130, "Hangul"), (0x3400, "Han"), (0xA000, "Other"), (0xAC00, "Hangul"), (0xF900, "Han"), (0xFB50, "Arabic"),
    (0xFF00, "Other"), (0x20000, "Han"),
]
_STARTS = [start for start, _ in SCRIPT_RANGES]

_words = re.compile(r"[^\W\d_]+").findall
_REMEMBERED_WORDS = 300_000
_WORDS_AT_ONCE = 1_000_000
_WORDS_LOOKED_UP_AT_ONCE = 100_000
_WORDS_SCORED_AT_ONCE = 10_000
# Longer words are few, and their runs are cut out word by word.
_LONGEST_CUT_TOGETHER = 40


def script_of(word: str) -> str:
    return SCRIPT_RANGES[bisect_right(_STARTS, ord(word[0])) - 1][1]


def _runs(word: str) -> list[str]:
    word = f" {word} "
    return [word[start:start + size] for size in range(2, LONGEST_RUN + 1) for start in range(len(word) - size + 1)]


@dataclass
class LanguageModel:
    languages: list[str] = field(default_factory=list)
    # For each script, which languages use it.
    scripts: dict[str, np.ndarray] = field(default_factory=dict)
    # For each run of letters its row in ``table``, the log probabilities by language; row 0 is for unseen runs.
    runs: dict[str, int] = field(default_factory=dict)
    table: np.ndarray = field(default_factory=lambda: np.zeros((1, 0), np.float32))

    def _rows(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The rows in ``table`` of all runs of ``words``, word by word as ``_runs`` gives them, and where each word begins.

        Runs at the same place of neighbouring words of one length are cut out together, so ``words`` are best sorted by length.
        """
        cut, shapes = [], []
        for length, group in groupby(words, len):
            alike = list(group)
            if length > _LONGEST_CUT_TOGETHER:
                cut.extend(pa.array(_runs(word)) for word in alike)
                shapes.extend((len(runs), 1) for runs in cut[-len(alike):])
                continue
            spaced = pa.array([f" {word} " for word in alike])
            runs = [pc.utf8_slice_codeunits(spaced, start, start + size)
                    for size in range(2, LONGEST_RUN + 1) for start in range(length + 2 - size + 1)]
            cut.extend(runs)
            shapes.append((len(runs), len(alike)))
        found = pc.index_in(pa.chunked_array(cut), value_set=pa.array(list(self.runs), pa.string())).fill_null(-1).to_numpy() + 1
        parts = np.split(found, np.cumsum([runs * count for runs, count in shapes])[:-1])
        rows = np.concatenate([part.reshape(shape).T.ravel() for part, shape in zip(parts, shapes)])
        sizes = np.repeat(*np.transpose(shapes))
        return rows, np.cumsum(sizes) - sizes

    def scores(self, words: list[str]) -> np.ndarray:
        """How well each word fits each language; languages that do not use its script are far behind."""
        rows, starts = self._rows(words)
        scores = np.add.reduceat(self.table[rows], starts) / (LONGEST_RUN - 1)
        every = np.ones(len(self.languages), bool)
        candidates = np.array([self.scripts.get(script_of(word), every) for word in words])
        return np.where(candidates, scores, scores.min(axis=1, keepdims=True) - 4 * SWITCH_PENALTY)


def fit(texts: list[tuple[str, str]]) -> LanguageModel:
    """A model of the languages in ``(language, text)`` pairs."""
    words: dict[str, Counter] = defaultdict(Counter)
    for language, text in texts:
        words[language].update(_words(text.lower()))
    languages = sorted(language for language, counts in words.items() if counts)
    if not languages:
        return LanguageModel()
    runs: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(len(languages), np.float32))
    scripts: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(len(languages)))
    for place, language in enumerate(languages):
        for word, count in words[language].items():
            scripts[script_of(word)][place] += count
            for run in _runs(word):
                runs[run][place] += count
    totals = np.sum(list(runs.values()), axis=0)
    repeated = [run for run, counts in runs.items() if counts.sum() > 1]
    table = np.log((np.array([np.zeros(len(languages)), *map(runs.get, repeated)]) + 0.5) / totals)
    shares = {script: counts / [words[language].total() for language in languages] for script, counts in scripts.items()}
    return LanguageModel(languages, {script: share >= SCRIPT_SHARE for script, share in shares.items() if share.max() >= SCRIPT_SHARE},
                         {run: row for row, run in enumerate(repeated, 1)}, table.astype(np.float32))


class Labeller:
    """Labels the words of many texts at once; the scores of words are remembered."""

    def __init__(self, model: LanguageModel) -> None:
        self._model = model
        self._places: dict[str, int] = {}
        self._scores = np.zeros((_REMEMBERED_WORDS, len(model.languages)), np.float32)

    def _word_scores(self, words: list[str]) -> np.ndarray:
        if len(words) > _REMEMBERED_WORDS:
            half = len(words) // 2
            return np.concatenate((self._word_scores(words[:half]), self._word_scores(words[half:])))
        places = self._places
        new = sorted(set(words).difference(places), key=len)
        if len(places) + len(new) > _REMEMBERED_WORDS:
            places.clear()
            new = sorted(set(words), key=len)
        for start in range(0, len(new), _WORDS_SCORED_AT_ONCE):
            some = new[start:start + _WORDS_SCORED_AT_ONCE]
            self._scores[len(places):len(places) + len(some)] = self._model.scores(some)
            places.update(zip(some, range(len(places), len(places) + len(some))))
        return self._scores[list(map(places.__getitem__, words))]

    def _scored(self, texts: Iterable[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each text the lengths and the scores of its words; the words of neighbouring texts are looked up together."""
        waiting, size = [], 0
        for text in texts:
            words = _words((text or "").lower()) if self._model.languages else []
            # The pattern takes number signs such as ½ for letters; alone they make no text.
            waiting.append(words if any(map(str.isalpha, chain.from_iterable(words))) else [])
            size += len(waiting[-1])
            if size >= _WORDS_LOOKED_UP_AT_ONCE:
                yield from self._looked_up(waiting)
                waiting, size = [], 0
        yield from self._looked_up(waiting)

    def _looked_up(self, texts: list[list[str]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        words = list(chain.from_iterable(texts))
        ends = np.cumsum(list(map(len, texts)), dtype=np.int64)[:-1]
        lengths = np.array(list(map(len, words)), np.int32)
        # Without texts, splitting would still give one part.
        return zip(np.split(lengths, ends), np.split(self._word_scores(words), ends)) if texts else iter(())

    def label(self, texts: Iterable[str | None]) -> Iterator[tuple[str, float, list[dict]]]:
        """For each text its language, the share of its letters in it, and its spans."""
        waiting, size = [], 0
        for lengths, scores in self._scored(texts):
            waiting.append((lengths, scores))
            size += len(lengths)
            if size >= _WORDS_AT_ONCE:
                yield from self._summaries(waiting)
                waiting, size = [], 0
        yield from self._summaries(waiting)

    def _summaries(self, waiting: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[str, float, list[dict]]]:
        for (lengths, _), labels in zip(waiting, best_paths([scores for _, scores in waiting])):
            if not len(labels):
                yield UNKNOWN, 0.0, []
                continue
            letters = np.bincount(labels, lengths, len(self._model.languages))
            starts = np.concatenate(([0], np.flatnonzero(np.diff(labels)) + 1, [len(labels)]))
            spans = [{"lang": self._model.languages[labels[start]], "words": int(end - start)}
                     for start, end in zip(starts[:-1], starts[1:])]
            yield self._model.languages[letters.argmax()], float(letters.max() / letters.sum()), spans


def best_paths(scores: list[np.ndarray]) -> list[np.ndarray]:
    """The best label for every row of each score table, where each change of label costs a penalty.

    All tables take their first step together, then their second, and so on, the longest ones first in
    line, so that the tables still running are always the first ones.
    """
    order = sorted(range(len(scores)), key=lambda place: -len(scores[place]))
    lengths = np.array([len(scores[place]) for place in order])
    if not len(order) or not lengths[0]:
        return [np.zeros(0, np.int64) for _ in scores]
    flat = np.concatenate([scores[place] for place in order])
    starts = np.concatenate(([0], np.cumsum(lengths)[:-1]))
    running = np.searchsorted(-lengths, -np.arange(1, lengths[0] + 1), side="right")
    value = np.zeros((running[0], flat.shape[1]), np.float32)
    label = np.zeros(running[0], np.int64)
    sources, stayed = [], []
    for step in range(lengths[0]):
        value = value[:running[step]]
        source = value.argmax(axis=1)
        change = value[np.arange(len(value)), source][:, None] - SWITCH_PENALTY
        stay = value >= change
        value = np.where(stay, value, change) + flat[starts[:running[step]] + step]
        value -= value.max(axis=1, keepdims=True)
        sources.append(source), stayed.append(stay)
        label[:running[step]] = value.argmax(axis=1)

    # Back from the last word: a label was kept, or came from the best one before.
    labels = np.zeros(len(flat), np.int64)
    for step in range(lengths[0] - 1, -1, -1):
        now = label[:running[step]]
        labels[starts[:running[step]] + step] = now
        label[:running[step]] = np.where(stayed[step][np.arange(len(now)), now], now, sources[step])
    found = np.split(labels, starts[1:])
    return [path for _, path in sorted(zip(order, found), key=lambda pair: pair[0])]


def fit_languages(documents: DataFrame, size: int = SAMPLE_SIZE) -> LanguageModel:
    """Fit to up to ``size`` documents of each language (``doc_id``, ``text``, ``lang``)."""
    rows = sample_per_label(documents.select("doc_id", F.col("lang").alias("label")), documents, size)
    return fit([(row.label, row.text) for row in rows])


def label_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score, spans`` for every row of ``documents`` (``doc_id``, ``text``).

    ``score`` is the share of the letters in spans of the predicted language. Null texts and texts without a
    letter are ``und``, with score 0 and no spans; so is every text if the model knows no language.
    """
    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labeller = Labeller(model)
        for batch in batches:
            found = list(labeller.label(text.as_py() for text in batch.column("text")))
            languages, scores, spans = zip(*found) if found else ([], [], [])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(languages, pa.string()), pa.array(scores, pa.float64()),
                 pa.array(spans, pa.list_(pa.struct([("lang", pa.string()), ("words", pa.int64())])))],
                names=["doc_id", "lang_pred", "score", "spans"])

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return spread_for_cpu(texts).mapInArrow(
        label, "doc_id long, lang_pred string, score double, spans array<struct<lang string, words long>>")


def run_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The languages of all documents; one of five folds is held out from fitting."""
    documents = read_table(spark, source_dir, "documents")
    model = fit_languages(documents.where(remainder("doc_id", FOLDS) != HELD_OUT_FOLD))
    return (label_languages(documents, model)
            .select("doc_id", (remainder("doc_id", FOLDS) == HELD_OUT_FOLD).alias("held_out"), "lang_pred", "score", "spans"))

"""Scoring toxicity by compression distance.

Two zstandard dictionaries are trained, one on words that are typical of toxic texts and one on words of
ordinary texts. Each window of a text is compressed twice: with the ordinary dictionary alone and with
both. Ordinary windows come out equally long; the bytes that the toxic dictionary saves are the window's
gain. How many windows reach certain gains decides the score of a text, with weights that are fitted to
labelled texts the dictionaries have not seen.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.samples import remainder, sample_per_label
from tallyhouse.operators.partitioning import spread_for_cpu
from tallyhouse.sources.raw import read_table

# Texts drawn for each label; 60 percent train the dictionaries, the rest the weights.
SAMPLE_SIZE = 1000
WINDOW_WORDS = 12
TOXIC_BYTES, ORDINARY_BYTES = 2500, 6000
LEVEL = 12
GAINS = (1, 2, 3, 4, 6, 8)
THRESHOLD = 0.7
# A typical word occurs in this share of the toxic texts, and so many times as often as in ordinary ones.
TYPICAL_SHARE, TYPICAL_RATIO = 0.01, 15
# A run of four letters is rare if it occurs in fewer words than this share of the ordinary texts.
RARE_RUN = 0.02
FOLDS, HELD_OUT_FOLD = 3, 1

_words = re.compile(r"\S+").findall
_EDGES = ".,;:!?*&$#%|\"'()"


@dataclass
class ToxicityModel:
    toxic: bytes = b""
    ordinary: bytes = b""
    weights: np.ndarray = field(default_factory=lambda: np.zeros(len(GAINS) + 2))

    def scorer(self):
        """A function from a text to its features."""
        alone, both = _compressor(self.ordinary), _compressor(self.toxic + self.ordinary)

        def features(text: str | None) -> np.ndarray:
            words = _words((text or "").lower())
            gains = []
            for start in range(0, len(words), WINDOW_WORDS):
                window = (" ".join(words[start:start + WINDOW_WORDS]) + " ").encode("utf-8", "surrogatepass")
                gains.append(len(alone(window)) - len(both(window)))
            gains = np.array(gains or [0])
            return np.array([1, np.log1p(len(words)), *(np.log1p(np.count_nonzero(gains >= least)) for least in GAINS)])

        return features

    def score(self, features: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(features @ self.weights, -30, 30))))


def _runs(word: str) -> list[str]:
    return [word[start:start + 4] for start in range(len(word) - 3)]


def _stem(word: str, runs: Counter, rare: float) -> str:
    """The longest part of a word whose runs of four letters are rare in ordinary texts.

    Endings that ordinary words have too would let the toxic dictionary gain on ordinary windows.
    """
    best = start = 0
    found = ""
    for place, run in enumerate(_runs(word)):
        if runs[run] > rare:
            start = place + 1
        elif place + 1 - start > best:
            best, found = place + 1 - start, word[start:place + 4]
    return found


def _compressor(dictionary: bytes):
    data = zstandard.ZstdCompressionDict(dictionary or b"\n" * 8, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=data, write_content_size=False, write_checksum=False,
                                    write_dict_id=False).compress


def _train(samples: list[bytes], size: int) -> bytes:
    """The content of a dictionary trained on ``samples``; too few samples are used as they are."""
    try:
        return zstandard.train_dictionary(size + 256, samples, k=32, d=6, level=3).as_bytes()[-size:]
    except zstandard.ZstdError:
        return b"".join(samples)[:size]


def fit(toxic: list[str], ordinary: list[str], toxic_share: float) -> ToxicityModel:
    """Fit to two lists of texts; without texts of both kinds every score is the share of toxic ones."""
    model = ToxicityModel()
    if len(toxic) < 5 or len(ordinary) < 5:
        model.weights[0] = np.log((toxic_share + 1e-3) / (1 - toxic_share + 1e-3))
        return model
    cut = [len(texts) * 6 // 10 for texts in (toxic, ordinary)]
    spoken = [[[word.strip(_EDGES) for word in dict.fromkeys(_words(text.lower()))] for text in texts[:end]]
              for texts, end in zip((toxic, ordinary), cut)]
    seen = [Counter(word for words in texts for word in set(words)) for texts in spoken]
    typical = {word for word, count in seen[0].items() if count >= max(2, TYPICAL_SHARE * cut[0])
               and count / cut[0] >= TYPICAL_RATIO * seen[1][word] / cut[1]}
    common = {word for word, count in seen[1].items() if count >= 5 and word not in typical}
    runs = Counter(run for word, count in seen[1].items() for run in _runs(word) for _ in range(count))
    stems = {word: _stem(word, runs, RARE_RUN * cut[1]) for word in typical}
    extracts = [[" ".join([*(kept[word] for word in words if kept.get(word)), ""]).encode() for words in texts]
                for texts, kept in zip(spoken, (stems, {word: word for word in common}))]
    model.toxic, model.ordinary = _train(extracts[0], TOXIC_BYTES), _train(extracts[1], ORDINARY_BYTES)

    features = model.scorer()
    rows = np.array([features(text) for text in toxic[cut[0]:] + ordinary[cut[1]:]])
    truth = np.arange(len(rows)) < len(toxic) - cut[0]
    model.weights = _logistic(rows, truth)
    return model


def _logistic(rows: np.ndarray, truth: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression with equal weight for both classes, by Newton's method."""
    weights, importance = np.zeros(rows.shape[1]), np.where(truth, 0.5 / truth.mean(), 0.5 / (1 - truth.mean()))
    for _ in range(25):
        chance = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (importance * (truth - chance)) - 0.5 * weights
        curve = (rows * (importance * chance * (1 - chance))[:, None]).T @ rows + 0.5 * np.eye(len(weights))
        weights = weights + np.linalg.solve(curve, slope)
    return weights


def fit_toxicity(documents: DataFrame, labels: DataFrame, size: int = SAMPLE_SIZE) -> ToxicityModel:
    """Fit to up to ``size`` labelled documents of each kind (``labels``: ``doc_id``, ``toxic`` 0 or 1)."""
    labelled = labels.select("doc_id", F.col("toxic").alias("label")).where("label in (0, 1)")
    rows = sample_per_label(labelled, documents, size)
    share = labelled.agg(F.avg("label")).first()[0]
    return fit([row.text for row in rows if row.label == 1], [row.text for row in rows if row.label == 0], share or 0.0)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score, predicted`` for every row of ``documents`` (``doc_id``, ``text``).

    The score lies between 0 and 1; null and empty texts get the score of a text without windows.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = model.scorer()
        for batch in batches:
            scores = [model.score(features(text.as_py())) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return (spread_for_cpu(texts).mapInArrow(score, "doc_id long, score double")
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))


def drop_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of ``documents``, all columns, whose ``text`` scores under ``THRESHOLD``."""
    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = model.scorer()
        for batch in batches:
            yield batch.filter(pa.array([model.score(features(text.as_py())) < THRESHOLD for text in batch.column("text")], pa.bool_()))

    return spread_for_cpu(documents).mapInArrow(kept, documents.schema)


def training_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """The labels to learn from; one of three folds is held out."""
    return read_table(spark, source_dir, "labels").where(remainder("doc_id", FOLDS) != HELD_OUT_FOLD)


def run_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity scores of all documents."""
    documents = read_table(spark, source_dir, "documents")
    return (score_toxicity(documents, fit_toxicity(documents, training_labels(spark, source_dir)))
            .select("doc_id", (remainder("doc_id", FOLDS) == HELD_OUT_FOLD).alias("held_out"), "score", "predicted"))

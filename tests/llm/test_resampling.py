"""Drawing documents that resemble a target, against a plain version, on texts made up for these tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pyarrow as pa

from tallyhouse.llm import target_resampling
from tallyhouse.llm.target_resampling import resample, text_features

ODD_TEXTS = [None, "", "a", "Hello  World", "x" * 300 + " y" + "é" * 100, "1 2 3 ...", "zz" + "!" * 5,
             "q" * 64 + " " + "r" * 63 + " " + "s" * 65, "t" * 5000, " ÀB c_d {e} "]


def _buckets(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, [crc32(run.encode()) % 10_000 for run in words + list(map(" ".join, zip(words, words[1:])))]


def test_features_equal_the_library_checksum(monkeypatch):
    for words_at_once in (1 << 17, 1, 2, 3):
        monkeypatch.setattr(target_resampling, "WORDS_AT_ONCE", words_at_once)
        found = [[] for _ in ODD_TEXTS]
        for owners, buckets in text_features(pa.array(["left out", *ODD_TEXTS]).slice(1)):
            for owner, bucket in zip(owners, buckets):
                found[owner].append(bucket)
        assert [Counter(buckets) for buckets in found] == [Counter(_buckets(text)[1]) for text in ODD_TEXTS]


def test_draw_equals_a_plain_version(spark):
    rnd = random.Random(1)
    vocabulary = ["".join(rnd.choices("abcdefg", k=4)) for _ in range(60)]
    target = [" ".join(rnd.choices(vocabulary[:20], k=30)) for _ in range(12)] + [None]
    texts = ODD_TEXTS + [" ".join(rnd.choices(vocabulary[:rnd.choice([20, 60])], k=rnd.choice([18, 19, 20, 21, 90]))) for _ in range(300)]
    texts += [texts[-1]] * 20
    corpus, wanted = (Counter(b for text in some for b in _buckets(text)[1]) for some in (texts, target))
    expected, drawable = {}, []
    for doc_id, text in enumerate(texts):
        words, buckets = _buckets(text)
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * (corpus.total() + 10_000)
                                            / ((corpus[b] + 1) * (wanted.total() + 10_000)))) for b in buckets]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))
        expected[doc_id] = [len(buckets), weight, score, None]
        if len(words) >= 20:
            drawable.append((-score, doc_id))
    for rank, (_, doc_id) in enumerate(sorted(drawable)[:len(drawable) // 4], 1):
        expected[doc_id][3] = rank
    documents = spark.createDataFrame([(i, text, i) for i, text in enumerate(texts)], "doc_id long, text string, score int")
    found = resample(documents.repartition(5), spark.createDataFrame([(text,) for text in target], "text string")).collect()
    assert {row.doc_id: list(row)[1:5] for row in found} == expected and len(found) == len(texts)


def test_resampling_of_nothing_and_of_repeated_rows(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    assert resample(nothing, nothing).count() == 0
    long_text = "word " * 20
    rows = spark.createDataFrame([(1, long_text)] * 4 + [(2, "word")] * 4 + [(None, long_text)] * 2, "doc_id long, text string")
    found = resample(rows, nothing).collect()
    assert sorted((row.doc_id or 0, row.rank or 0) for row in found) == [(0, 0)] * 2 + [(1, 0)] * 3 + [(1, 1)] + [(2, 0)] * 4

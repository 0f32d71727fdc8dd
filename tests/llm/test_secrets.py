"""Secrets against Python's regular expressions. All credentials here are made up for these tests."""

from __future__ import annotations

import hashlib
import random
import re

from tallyhouse.llm.secret_scan import find_secrets, run_secret_scan
from tests.conftest import scale

PATTERNS = {
    "assign": (r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A, 12),
    "access": (r"(AKIA[A-Z0-9]+)", 0, 18),
    "hex": (r"([0-9a-f]+)", 0, 16),
}


def _labelled(text):
    found = [(match.start(), number, match.end(), kind) for number, (kind, (pattern, flags, least)) in enumerate(PATTERNS.items())
             for match in re.finditer(pattern, text or "", flags) if len(match[1]) >= least]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def test_labelled_secrets_equal_the_patterns(spark):
    rnd = random.Random(4)
    parts = ["password", "PassWd", "secret", "Token", "api_key", "apikey", "=", ":", " ", "  ", '"', "'", "AKIA", "0123456789ABCDEF",
             "deadbeef", "0f1e2d3c", "é", "🎉", "\n", "abc.DEF/", "x", "==", "_-"]
    texts = [None, "", "password=secret:abcdefghijklmnop", "a" * 16, "f" * 50_000, "token = abcdefghijk1 " * 3000]
    texts += ["".join(rnd.choices(parts, k=rnd.randint(1, 60))) for _ in range(500)]
    rows = [(i, text, f"owner {i % 4}", "x") for i, text in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, value string").repartition(7)
    found = {row.doc_id: [(s.start, s.end, s.kind) for s in row.secrets if s.kind != "opaque"] for row in find_secrets(documents).collect()}
    assert found == {i: _labelled(text) for i, text in enumerate(texts)}


def test_ownership_tells_examples_from_live_secrets(spark):
    copied, own = "Zx81kQpLm20vBn77TyUiOp44", "Qw92mErTy18uIo35PaSdFg60"
    rows = [(i, f"see {copied} and token={'k' * 9}{i % 5:03}", f"owner {i % 5}") for i in range(20)]
    rows += [(20 + i, f"{own} password={'s' * 15}", "owner 1") for i in range(6)]
    rows += [(26, f"token = {own}", None), (26, f"token = {own}", None), (None, own, "owner 2"), (None, None, None)]
    found = find_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert len(found) == len(rows)
    kinds = {(row.doc_id, tuple((s.kind, s.live) for s in row.secrets)) for row in found}
    assert kinds == ({(i, (("assign", True),)) for i in range(20)} | {(20 + i, (("opaque", True), ("assign", True))) for i in range(6)}
                     | {(26, (("assign", True),)), (None, (("opaque", True),)), (None, ())})
    shared = [(i, f"api_key: {own}", f"owner {i}") for i in range(3)]
    found = find_secrets(spark.createDataFrame(shared, "doc_id long, text string, source string")).collect()
    assert {(s.kind, s.live) for row in found for s in row.secrets} == {("assign", False)}


def test_no_documents(spark):
    assert find_secrets(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0


def test_digest_of_each_document(spark):
    found = {row.doc_id: row for row in run_secret_scan(spark, scale("sf0.001")).collect()}
    texts = spark.read.parquet(f"{scale('sf0.001')}/documents.parquet").select("doc_id", "text").collect()
    assert len(found) == len(texts)
    for doc_id, text in texts:
        spans = _labelled(text)
        joined = ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)
        assert found[doc_id].base_sha256 == hashlib.sha256(joined.encode()).hexdigest()
        assert list(found[doc_id])[1:4] == [sum(kind == name for *_, kind in spans) for name in PATTERNS]
        assert set(filter(None, joined.split(","))) <= set(found[doc_id].spans.split(","))

"""Languages, toxicity, quality, leaks and tokens, on texts made up for these tests."""

from __future__ import annotations

import itertools
import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm import languages, text_quality, token_counts, toxicity, varied_segments
from tallyhouse.llm.benchmark_leaks import benchmark_leaks
from tallyhouse.llm.pieces import Memory, Pieces
from tallyhouse.llm.token_counts import MODEL, TokenCounter, count_tokens
from tallyhouse.llm.varied_segments import Segmenter, decode_varied, encode_varied
from tests.conftest import scale

MODEL_PATH = os.path.join(os.environ["TOKENIZER_DIR"], MODEL)
ODD_TEXTS = ["", " ", "  a  b\n\tc", "<s> </s> \x00", " " * 99, "a" * 3000, "日本語のテキスト 🎉", "▁ a▁b▁", "é é", "x y " * 20_000]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(None, None, 0), *((i, text, i) for i, text in enumerate(ODD_TEXTS))],
                                 "doc_id long, text string, n_tokens int")


def test_token_counts_equal_the_library(spark, odd):
    library = SentencePieceProcessor(model_file=MODEL_PATH)
    found = {row.doc_id: row for row in count_tokens(odd, MODEL_PATH).collect()}
    assert found.pop(None)[1:] == (0, 0, False)
    for i, text in enumerate(ODD_TEXTS):
        count = len(library.encode(text))
        assert found[i][1:] == (len(text.encode()), count, count > 4096)


def test_token_counts_do_not_depend_on_which_texts_are_taken_together(monkeypatch):
    rnd = random.Random(8)
    texts = [None, *ODD_TEXTS, *("".join(rnd.choices("aeinrst ▁é🎉\n.", k=rnd.randint(1, 200))) for _ in range(200))] * 2
    library = SentencePieceProcessor(model_file=MODEL_PATH)
    expected = [len(library.encode(text or "")) for text in texts]
    assert list(TokenCounter(Pieces(MODEL_PATH)).count(texts)) == expected
    monkeypatch.setattr(token_counts, "CHARACTERS_AT_ONCE", 50)
    monkeypatch.setattr(token_counts, "UNITS_AT_ONCE", 3)
    assert list(TokenCounter(Pieces(MODEL_PATH)).count(texts)) == expected


def test_new_keys_are_made_together_and_old_ones_forgotten():
    made = []

    def lengths(keys):
        made.append(sorted(keys))
        return map(len, keys)

    memory = Memory(lengths, size=8)
    for keys in ({"a", "bb", "ccc"}, {"a", "d"}, {"a", "e"}, {"bb", "f", "g"}, {"a", "h"}):
        memory.prepare(keys)
        assert {key: memory[key] for key in keys} == {key: len(key) for key in keys}
    assert made[:2] == [["a", "bb", "ccc"], ["d"]]
    assert len(memory) <= 4


def test_varied_segments_decode_to_the_texts(spark, odd):
    encoded = encode_varied(odd, MODEL_PATH, dropout=0.3).cache()
    assert {row.doc_id: row.text for row in decode_varied(encoded, MODEL_PATH).collect()} == {
        None: None, **dict(enumerate(ODD_TEXTS))}
    other = encode_varied(odd, MODEL_PATH, dropout=0.3, seed=8)
    assert sorted(encoded.collect(), key=str) != sorted(other.collect(), key=str)
    assert sorted(encoded.collect(), key=str) == sorted(encode_varied(odd, MODEL_PATH, dropout=0.3).collect(), key=str)


def test_encoding_tells_whether_the_text_came_back(spark, odd):
    found = {row.doc_id: row.restored for row in encode_varied(odd, MODEL_PATH).collect()}
    assert found == {None: None, **dict.fromkeys(range(len(ODD_TEXTS)), True)}
    segmenter = Segmenter(Pieces(MODEL_PATH))
    assert not segmenter.restores(segmenter.encode("some text"), "some  text")


def test_a_word_is_cut_in_many_ways_within_and_across_documents(spark):
    docs = spark.createDataFrame([(i, "international " * 50) for i in range(4)], "doc_id long, text string")
    library = SentencePieceProcessor(model_file=MODEL_PATH)
    pieces = [library.id_to_piece(row.token_ids) for row in encode_varied(docs, MODEL_PATH, dropout=0.3).collect()]
    ways = [{word for word in "|".join(found).split("▁") if word.strip("|")} for found in pieces]
    assert min(map(len, ways)) > 5 and len(set(map(tuple, pieces))) == 4
    plain = encode_varied(docs, MODEL_PATH, dropout=0.0).first().token_ids
    assert plain == library.encode("international " * 50)


def test_leaks_are_found_with_replaced_words(spark):
    rnd = random.Random(2)
    words = ["".join(rnd.choices("abcdefgh", k=6)) for _ in range(400)]
    item = words[:40]
    replaced = [word if place % 13 else "new" for place, word in enumerate(item)]
    rows = [(1, " ".join(words[100:200] + item), 0), (2, "!! ".join(words[200:300] + replaced).upper(), 0),
            (3, " ".join(words[100:300]), 0), (4, None, 0), (5, "", 0), (None, " ".join(item), 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id int")
    items = spark.createDataFrame([(7, " ".join(item)), (7, " ".join(item)), (8, None), (9, "too short"), (None, "x")],
                                  "item_id long, text string")
    found = benchmark_leaks(docs, items).collect()
    assert sorted((row.doc_id, row.item_id) for row in found) == [(1, 7), (2, 7)]
    assert benchmark_leaks(docs, items.limit(0)).count() == 0


def test_best_paths_equal_brute_force():
    rnd = np.random.default_rng(1)
    tables = [rnd.normal(size=(n, 3)).astype(np.float32) * 9 for n in (1, 4, 0, 6, 6, 2)]

    def value(table, path):
        return sum(table[i, k] for i, k in enumerate(path)) - languages.SWITCH_PENALTY * sum(map(int.__ne__, path, path[1:]))

    for table, path in zip(tables, languages.best_paths(tables)):
        best = max(value(table, p) for p in itertools.product(range(3), repeat=len(table)))
        assert abs(value(table, path.tolist()) - best) < 1e-3


def test_languages_of_mixed_and_wordless_texts(spark):
    model = languages.fit([("en", "the cat and the dog are with this man " * 9), ("ru", "и это не так как было у нас " * 9)])
    rows = [(1, "the dog and the man это не было у нас как так и это"), (2, "12 !"), (3, None), (4, "the man"), (5, "½ 5 ²")]
    found = {row.doc_id: row for row in languages.label_languages(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()}
    assert [span.lang for span in found[1].spans] == ["en", "ru"]
    assert [(found[i].lang_pred, found[i].score) for i in (2, 3, 4, 5)] == [("und", 0.0), ("und", 0.0), ("en", 1.0), ("und", 0.0)]


def test_labels_do_not_depend_on_which_texts_are_taken_together(monkeypatch):
    model = languages.fit([("en", "the cat and the dog are with this man " * 9), ("de", "der hund und die katze sind bei dem mann " * 9),
                           ("ru", "и это не так как было у нас " * 9)])
    texts = [None, "", "½ 5 ²", "the man und die katze " * 5, "это не the dog", "a", "hund" * 50, "the cat и это не так"] * 3
    together = list(languages.Labeller(model).label(texts))
    assert list(languages.Labeller(model).label([])) == []
    assert together == [found for text in texts for found in languages.Labeller(model).label([text])]
    monkeypatch.setattr(languages, "_WORDS_LOOKED_UP_AT_ONCE", 7)
    assert together == list(languages.Labeller(model).label(texts))


def test_new_words_of_many_texts_are_scored_together(monkeypatch):
    model = languages.fit([("en", "the cat and the dog " * 9), ("de", "der hund und die katze " * 9)])
    asked, scores = [], languages.LanguageModel.scores
    monkeypatch.setattr(languages.LanguageModel, "scores", lambda self, words: asked.append(sorted(words)) or scores(self, words))
    assert len(list(languages.Labeller(model).label(["the cat", "the hund", "die katze"]))) == 3
    assert asked == [["cat", "die", "hund", "katze", "the"]]


def test_letter_runs_get_the_rows_of_the_model():
    model = languages.fit([("en", "the cat and the dog " * 9), ("ru", "и это не так " * 9)])
    words = ["a", "ж", "the", "dog", "этот", "cat" * 20, "it" * 30, "unseen"]
    rows, starts = model._rows(words)
    runs = [[f" {word} "[start:start + size] for size in (2, 3, 4) for start in range(len(word) + 3 - size)] for word in words]
    assert [part.tolist() for part in np.split(rows, starts[1:])] == [[model.runs.get(run, 0) for run in some] for some in runs]


def test_held_out_accuracy(spark):
    labels = spark.read.parquet(f"{scale('sf0.1')}/labels.parquet")
    truth = spark.read.parquet(f"{scale('sf0.1')}/documents.parquet").select("doc_id", "lang")
    found = languages.run_languages(spark, scale("sf0.1")).where("held_out").join(truth, "doc_id").toPandas()
    assert (found["lang"] == found["lang_pred"]).mean() > 0.98
    scores = toxicity.run_toxicity(spark, scale("sf0.1")).where("held_out").join(labels, "doc_id").toPandas()
    toxic = scores["toxic"] == 1
    assert scores["predicted"][toxic].mean() > 0.5 and scores["predicted"][~toxic].mean() < 0.08
    judged = text_quality.run_text_quality(spark, scale("sf0.1")).join(labels.where("toxic = 0"), "doc_id").toPandas()
    good = judged["quality"] == 1
    assert judged["kept"][good].mean() > 0.95 and judged["kept"][~good].mean() < 0.1


def _plain_perplexity(trusted, text):
    """Interpolated modified Kneser-Ney over four characters, one run at a time."""
    runs = lambda line: [("\n\n\n" + line)[i:i + 4] for i in range(len(line))]
    levels = {4: Counter(run for line in trusted for run in runs(line))}
    for order in (3, 2, 1):
        levels[order] = Counter(run[1:] for run in levels[order + 1])
    cuts = {}
    for order, level in levels.items():
        n = [1 + sum(count == k for count in level.values()) for k in range(1, 5)]
        cuts[order] = [min(max(k - (k + 1) * n[0] / (n[0] + 2 * n[1]) * n[k] / n[k - 1], 0.1), k - 0.1) for k in (1, 2, 3)]

    def chance(run):
        if not run:
            return 1 / (len(levels[1]) + 1)
        level, cut = levels[len(run)], cuts[len(run)]
        mates = [count for other, count in level.items() if other[:-1] == run[:-1]]
        if not mates:
            return chance(run[1:])
        taken = sum(cut[min(count, 3) - 1] for count in mates)
        own = level[run] - cut[min(level[run], 3) - 1] if run in level else 0
        return (own + taken * chance(run[1:])) / sum(mates)

    return math.exp(-sum(math.log(chance(run)) for run in runs(text)) / len(text))


def test_perplexities_equal_a_plain_model_in_any_script(spark):
    # Texts made up for this test; the last ones are words of the first ones with their letters in another order.
    texts = ["the cat sat on the mat, the cat ate", "это не так как было у нас и это не так", "今天天气很好，我们今天去公园。",
             "The Cat 🎉 sat", "eht tac tas no eht tam", "отэ ен кат как олыб у сан", "好很气天天今，园公去们我", "the cat sat on the mat, the cat ate"]
    docs = spark.createDataFrame([(i, text, None) for i, text in enumerate(texts)], "doc_id long, text string, lang string")
    found = {row.doc_id: row for row in text_quality.judge_quality(docs, docs.where("doc_id < 3").select("doc_id")).collect()}
    for i, text in enumerate(texts):
        if "🎉" not in text:
            assert found[i].perplexity == pytest.approx(_plain_perplexity(texts[:3], text), rel=1e-9)
    assert [found[i].kept for i in range(7)] == [True, True, True, False, False, False, False]


def test_partial_sums_follow_the_model_and_not_the_partitions(spark, monkeypatch):
    rnd = random.Random(4)
    # Letters drawn at random for this test.
    docs = spark.createDataFrame([(i, "".join(rnd.choices("abcde ", k=200)), None) for i in range(60)],
                                 "doc_id long, text string, lang string")
    summed = []
    real = text_quality.partial_sums
    monkeypatch.setattr(text_quality, "partial_sums", lambda *args: summed.append(real(*args)) or summed[-1])
    whole = text_quality.judge_quality(docs, docs.where("doc_id < 20").select("doc_id")).collect()
    assert sum(sums.count() for sums in summed) == 60
    monkeypatch.setattr(text_quality, "SHARD_RUNS", 300)
    monkeypatch.setattr(text_quality, "BLOCK_UNITS", 100)
    parts = text_quality.judge_quality(docs, docs.where("doc_id < 20").select("doc_id")).collect()
    assert {row.doc_id: row.perplexity for row in parts} == pytest.approx({row.doc_id: row.perplexity for row in whole})


def test_models_of_nothing(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, None, "en")], "doc_id long, text string, lang string")
    nothing = docs.limit(0)
    assert {row.lang_pred for row in languages.label_languages(docs, languages.fit_languages(nothing)).collect()} == {"und"}
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert {row.predicted for row in toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).collect()} == {0}
    assert {row.doc_id: row.kept for row in text_quality.judge_quality(docs, nothing).collect()} == {1: True, 2: False}


def test_words_merged_together_are_cut_as_one_by_one(monkeypatch):
    rnd = random.Random(6)
    texts = [*ODD_TEXTS, *("".join(rnd.choices("aeinrst ▁é🎉", k=rnd.randint(1, 200))) for _ in range(200))]
    segmenter = Segmenter(Pieces(MODEL_PATH), dropout=0.3)
    together = segmenter.encode_all(texts, list(range(len(texts))))
    monkeypatch.setattr(varied_segments, "WIDTHS", (1,))
    alone = segmenter.encode_all(texts, list(range(len(texts))))
    assert all(np.array_equal(*both) for both in zip(together, alone))


def test_segments_of_no_rows_and_of_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "international words " * 9)] * 3, "doc_id long, text string")
    assert len({tuple(row.token_ids) for row in encode_varied(docs, MODEL_PATH, dropout=0.3).collect()}) == 1
    assert encode_varied(docs.limit(0), MODEL_PATH).count() == 0

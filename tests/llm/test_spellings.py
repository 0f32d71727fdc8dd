"""Spelling variants against brute force, on words made up for these tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from tallyhouse.llm import spelling_variants
from tallyhouse.llm.spelling_variants import group_spellings, near_words


def _one_edit(a, b):
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a != b and (a[same + 1:] == b[same + 1:] or a[same:] == b[same + 1:] or a[same + 1:] == b[same:])


def _plain(counts):
    near = {word: [other for other in counts if _one_edit(word, other)] for word in counts}
    best = {word: min(found, key=lambda other: (-counts[other], other)) for word, found in near.items() if found}
    forms = {word: form for word, form in best.items() if counts[form] >= 10 * counts[word]}
    rows = set()
    for word, n in counts.items():
        root = word
        while root in forms:
            root = forms[root]
        form = forms.get(word)
        rows.add((word, form, root, n, len(near[word]), counts.get(form)))
    return rows


def test_one_sided_search_equals_brute_force():
    rnd = random.Random(2)
    for _ in range(20):
        words = sorted({"".join(rnd.choices("abé", k=rnd.randint(1, 7))) for _ in range(rnd.randint(1, 150))})
        asking = [*words[::2], "zzab"]
        exact = [(len(word) + 1) // 2 for word in asking]
        found = {(asking[i], words[k]) for i, k in zip(*near_words(words, asking, np.array(exact)))}
        assert found == {(a, b) for a, size in zip(asking, exact) for b in words if _one_edit(a, b) and b.endswith(a[-size:])}


def test_groups_equal_brute_force(spark, monkeypatch):
    rnd = random.Random(3)
    counts = {}
    for _ in range(25):
        word = "".join(rnd.choices("abcdeß", k=rnd.randint(7, 11)))
        n = 10 ** rnd.randint(2, 5)
        while n:
            counts[word] = n
            for _ in range(6):
                place = rnd.randrange(len(word))
                counts.setdefault(word[:place] + rnd.choice(["", "a", "b" + word[place]]) + word[place + 1:], max(2, n // rnd.randint(5, 30)))
            word, n = word[:3] + rnd.choice("abc") + word[4:], n // 12
    counts = {word: n for word, n in counts.items() if len(word) > 6}
    vocabulary = spark.createDataFrame(list(counts.items()), "word string, n long")
    expected = _plain(counts)
    assert len({root for _, form, root, *_ in expected if form and form != root}) > 5
    assert set(map(tuple, group_spellings(vocabulary).collect())) == expected
    # Small indexes, so that crowded halves are dealt over several.
    monkeypatch.setattr(spelling_variants, "WORDS_PER_INDEX", 4)
    assert set(map(tuple, group_spellings(vocabulary).collect())) == expected


def test_words_of_odd_texts(spark):
    texts = [None, "", "Internal internal INTERNAL internak", "ÀBCDEFG àbcdefg Àbcdefg", "short words", "x" * 20_000, "x" * 20_000, "internal1internak"]
    documents = spark.createDataFrame([(text, 1) for text in texts], "text string, n int")
    counts = Counter(word for text in texts for word in re.findall("[a-zÀ-ÿ]{7,}", (text or "").encode().lower().decode()))
    found = spelling_variants.spelling_variants(documents).collect()
    assert set(map(tuple, found)) == _plain({word: n for word, n in counts.items() if n > 1})
    assert spelling_variants.spelling_variants(documents.limit(0)).count() == 0

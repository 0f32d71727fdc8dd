"""Near copies of documents and repeated lines against brute force, on texts made up for these tests."""

from __future__ import annotations

import os
import random
import re

import numpy as np
from tallyhouse.llm.components import connected_components
from tallyhouse.llm.edit_distance import maybe_within_edits
from tallyhouse.llm.edited_copies import differences
from tallyhouse.llm.near_duplicates import near_duplicates
from tallyhouse.llm.storage import written


def _sentence(rnd, count):
    return " ".join("".join(rnd.choices("abcdefghij", k=5)) for _ in range(count))


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words)} - {()} if len(words) < 5 else {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def _roots(links, nodes):
    root = {node: node for node in nodes}

    def find(node):
        while root[node] != node:
            node = root[node]
        return node

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {node: find(node) for node in nodes}


def test_components_of_a_long_chain_and_a_hub(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 150)] + [(7, 7)]
    expected = {n: r for n, r in _roots(links, {n for link in links for n in link}).items() if n != r}
    for contract in (False, True):
        found = connected_components(spark.createDataFrame(links, "a long, b long"), contract).collect()
        assert {row.node: row.component for row in found} == expected


def test_near_copies_equal_brute_force(spark):
    rnd = random.Random(3)
    texts = [None, "", " \n\t", "one", "ONE", "one two three", "one two  three"]
    for _ in range(8):
        words = _sentence(rnd, 120).split()
        texts.append(" ".join(words))
        for edits in (0, 1, 3, 5, 8):
            copy = list(words)
            for place in rnd.sample(range(120), edits):
                copy[place] = "changed"
            texts.append(" ".join(copy))
    texts.append(_sentence(rnd, 30_000))
    sets = {i: _shingles(text) for i, text in enumerate(texts)}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    roots = _roots(links, sets)
    rows = [(i, text, i) for i, text in enumerate(texts)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, component_id int")).collect()
    assert {row.doc_id: (row.n_shingles, row.component_id, row.kept) for row in found} == {
        i: (len(sets[i]), roots[i], roots[i] == i) for i in sets}


def test_crowds_just_under_the_threshold_equal_brute_force(spark):
    rnd = random.Random(9)
    words = _sentence(rnd, 150).split()
    texts = {}
    for _ in range(160):
        copy = list(words)
        for place in rnd.sample(range(0, 150, 5), rnd.randint(1, 7)):
            copy[place] = rnd.choice(["changed", "".join(rnd.choices("xyz", k=9))])
        for _ in range(rnd.choice([0, 0, 3])):
            del copy[rnd.randrange(len(copy))]
        texts[" ".join(copy[:rnd.choice([150, 150, 120])])] = None
    sets = dict(enumerate(map(_shingles, texts)))
    links = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    roots = _roots(links, sets)
    assert len(set(roots.values())) > 15
    found = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {row.doc_id: row.component_id for row in found} == roots


def test_linked_documents_share_one_of_their_first_differences():
    rnd = random.Random(4)
    original = set(range(1000, 1060))
    linked = 0
    for _ in range(4000):
        common = original - set(rnd.sample(sorted(original), rnd.randint(0, 25))) | set(rnd.sample(range(2000), rnd.randint(0, 25)))
        pair = [common ^ set(rnd.sample(range(900, 1100), rnd.randint(0, 9))) for _ in range(2)]
        (*_, far, one, _, n_far), (*_, other, n_any, _) = (
            differences(np.array(sorted(text)), np.array(sorted(original))) for text in pair)
        assert far == (100 * len(pair[0] & original) < 75 * len(pair[0] | original))
        if far and 100 * len(pair[0] & pair[1]) >= 75 * len(pair[0] | pair[1]):
            linked += 1
            assert set(one[:n_far].tolist()) & set(other[:n_any].tolist())
    assert linked > 500


def _edited(rnd, line, edits):
    for _ in range(edits):
        place = rnd.randrange(len(line))
        line = line[:place] + rnd.choice(["", "x", "x" + line[place]]) + line[place + 1:]
    return line


def test_no_pair_within_its_edits_is_ruled_out(spark):
    rnd = random.Random(8)
    rows = []
    for i in range(1500):
        line = _sentence(rnd, rnd.randint(1, 40)) + rnd.choice(["", "é🎉", "日本語"])
        rows.append((i, -i, line, _edited(rnd, line, rnd.randint(0, len(line) // 8)) if i % 3 else _sentence(rnd, 9)))
    pairs = spark.createDataFrame(rows, "a long, b long, a_line string, b_line string")
    similar = "levenshtein(a_line, b_line) <= int(greatest(length(a_line), length(b_line)) * 10 / 100)"
    left = pairs.mapInArrow(lambda batches: maybe_within_edits(batches, 10), pairs.schema)
    assert sorted(left.where(similar).collect()) == sorted(pairs.where(similar).collect())
    assert 300 < left.count() < 1100


def test_written_steps_leave_no_shuffled_data_behind(spark):
    def shuffled():
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {files.apply(i).getName() for i in range(files.size()) if files.apply(i).getName().startswith("shuffle")}

    before = shuffled()
    kept = written(spark.range(1000).repartition(5, "id"))
    assert shuffled() <= before
    assert kept.count() == 1000

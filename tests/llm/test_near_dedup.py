"""Near duplicates against all pairs compared one by one."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from halflife.llm.components import connected_components
from halflife.llm.near_dedup import min_max_signatures, near_duplicates


def brute_force(rows, size, percent=80):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    sets = {}
    for i, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(lower))
        sets[i] = {tuple(w[k : k + size]) for k in range(len(w) - size + 1)} or ({tuple(w)} if w else set())
    component = {i: i for i in sets}
    ids = sorted(sets)
    changed = True
    links = [(a, b) for a in ids for b in ids if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            low = min(component[a], component[b])
            if component[a] != low or component[b] != low:
                component[a] = component[b] = low
                changed = True
    return {i: (len(sets[i]), component[i], component[i] == i) for i in sets}


def corpus(seed, n_bases=12, copies=14):
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = []
    for _ in range(n_bases):
        base = [rng.choice(vocabulary) for _ in range(rng.randint(15, 90))]
        for _ in range(copies):
            words = list(base)
            for _ in range(rng.choice([0, 1, 2, 4, 8])):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            texts.append(" ".join(words))
    return texts + ["", None, "one", "One", " one\n", "Été été", "été Été", "a b", "A\tB", " ", "x" * 5000]


@pytest.mark.parametrize(("size", "block_size"), [(2, 512), (2, 4), (5, 512)])
def test_same_groups_as_all_pairs(spark, size, block_size):
    rows = list(enumerate(corpus(size + block_size)))
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(df, shingle_words=size, block_size=block_size).collect()}
    assert got == brute_force(rows, size)


def test_odd_rows(spark):
    rows = [(1, "a b c d e f", "x"), (1, "a b c d e f", None), (None, "a b c d e f", "y"), (7, "A b c d e f", "z"), (8, None, "z")]
    df = spark.createDataFrame(rows, "doc_id long, text string, bucket string")
    got = sorted(near_duplicates(df).collect(), key=str)
    assert sorted((str(r.doc_id), r.component_id, r.kept) for r in got) == [("1", 1, True), ("1", 1, True), ("7", 1, False), ("8", 8, True), ("None", None, True)]
    assert near_duplicates(df.limit(0)).collect() == []


@pytest.mark.parametrize("block_size", [512, 4])
def test_different_texts_under_one_id(spark, block_size):
    texts = [t for t in corpus(5, n_bases=6, copies=6) if t and t.strip()]
    rng = random.Random(9)
    rows = [(rng.randrange(30), t) for t in texts]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    # Rows as nodes, with rows of one id linked to one another.
    alone = brute_force(list(enumerate(texts)), 2)
    lowest = {i: i for i, _ in rows}
    for _ in lowest:
        for a, (i, _) in enumerate(rows):
            for b, (j, _) in enumerate(rows):
                if alone[a][1] == alone[b][1]:
                    lowest[i] = lowest[j] = min(lowest[i], lowest[j])
    got = near_duplicates(df, shingle_words=2, block_size=block_size).collect()
    assert len(got) == len(rows) and {r.doc_id: r.component_id for r in got} == lowest
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_signatures_estimate_similarity():
    values = np.random.default_rng(3).integers(0, 2**63, 1200, dtype=np.uint64)
    a, b = np.sort(values[:1000]), np.sort(values[200:])
    s = min_max_signatures([a, b], 400)
    assert abs((s[0] == s[1]).mean() - 800 / 1200) < 0.06


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(300, 400)] + [(7, 7), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    assert got == {**{i: 100 for i in range(101, 161)}, **{i: 5 for i in range(300, 400)}}

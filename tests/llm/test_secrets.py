"""Known patterns exactly; the tagger on secrets that no pattern knows. All credentials
here are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np

from halflife.llm.quality import minimise
from halflife.llm.queries import documents_with_secrets
from halflife.llm.secrets import SecretTagger, find_secrets, fit_on_known_secrets, fit_tagger, known_secrets


def spans(text):
    return [(("assign", "access", "hex")[k], text[a:b]) for a, k, b in known_secrets(text)]


def test_patterns():
    assert spans('é PassWord = "abc123" x') == [("assign", 'PassWord = "abc123')]
    assert spans("api_key:abcdef apikey=\t123456 token=12345") == [("assign", "api_key:abcdef")]
    # A match that is too short still uses up its characters.
    assert spans("password: token: abcdefgh") == []
    assert spans("ſecret=abcdefgh to\u212aen=abcdefgh") == []
    key = "AKIA" + "Q7" * 8
    digest = hashlib.sha1(b"x").hexdigest()
    assert spans(f"{key} {key[:-1]} {digest} {digest[:23]}") == [("access", key), ("hex", digest)]
    assert spans(f"token={digest}") == [("assign", f"token={digest}"), ("hex", digest)]
    assert spans("") == []


def corpus(n, seed, form):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("aeiounrstl", k=rng.randint(1, 9)))
    rows = []
    for i in range(n):
        words = [word() for _ in range(60)]
        secret = "".join(rng.choices("abcdefghijkmpqrstuvwxyz0123456789", k=22))
        if i % 2:
            words[rng.randrange(5, 50)] = form.format(secret)
        rows.append((i, " ".join(words), secret))
    return rows


def test_tagger_finds_what_patterns_miss(spark):
    known = spark.createDataFrame(corpus(400, 1, "password={}"), "doc_id long, text string, secrets string")
    tagger = fit_on_known_secrets(known)
    other = corpus(200, 2, 'pwd "{}"')
    assert not any(known_secrets(t) for _, t, _ in other)
    out = {r.doc_id: r for r in find_secrets(spark.createDataFrame(other, "doc_id long, text string, source string"), tagger).collect()}
    hits = [[r.text[s.start : s.end] for s in r.secrets if s.kind == "tagged"] for r in (out[i] for i in range(200))]
    assert np.mean([any(other[i][2] in h for h in hits[i]) for i in range(1, 200, 2)]) > 0.9
    assert sum(map(len, hits[::2])) < 4


def test_odd_rows(spark):
    rows = [(1, None, "x"), (None, "token=abcdefg", None), (2, "", None), (2, "é token=abcdefg", None), (3, "a1" * 40_000, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, secrets string")
    got = {(r.doc_id, (r.text or "")[:3]): r.secrets for r in find_secrets(df, None).collect()}
    assert [tuple(s) for s in got[2, "é t"]] == [("assign", 2, 15)]
    assert got[1, ""] == got[2, ""] == [] and len(got[3, "a1a"]) == 1 and len(got[None, "tok"]) == 1
    assert fit_on_known_secrets(df.limit(0)) is None
    assert find_secrets(df.limit(0), None).collect() == []


def test_islands_give_the_best_path():
    rng = np.random.default_rng(3)
    tagger = SecretTagger(rng.normal(size=(40, 3)) + [0.8, 0, 0], rng.normal(size=(3, 3)))
    features, first = rng.integers(0, 40, (300, 4)), np.array([0, 7, 7, 120, 300])
    tags = tagger.tags(features, first)
    scores = tagger.weights[features].sum(1)
    for a, b in zip(first[:-1], first[1:], strict=True):
        best, back = tagger.steps[0], []
        for t in range(a, b):
            ways = (best if t == a else best[:, None] + tagger.steps)
            back.append(None if t == a else ways.argmax(0))
            best = (ways if t == a else ways.max(0)) + scores[t]
        if b > a:
            path = [int((best + tagger.steps[:, 0]).argmax())]
            for k in range(b - a - 1, 0, -1):
                path.append(int(back[k][path[-1]]))
            assert tags[a:b].tolist() == path[::-1]


def test_slope_of_the_fit_is_right():
    rng = np.random.default_rng(6)
    features, tags = rng.integers(0, 30, (6, 5, 3)), rng.integers(0, 3, (6, 5))
    seen = {}

    def stop(loss, start, steps):
        x = rng.normal(size=len(start))
        _, slope = loss(x)
        for i in rng.integers(0, len(x), 12):
            d = np.zeros(len(x))
            d[i] = 1e-5
            seen[i] = (slope[i], (loss(x + d)[0] - loss(x - d)[0]) / 2e-5)
        return minimise(loss, start, 3)

    import halflife.llm.secrets as secrets

    secrets.minimise, kept = stop, secrets.minimise
    try:
        fit_tagger(features, tags)
    finally:
        secrets.minimise = kept
    assert all(abs(a - b) < 1e-5 for a, b in seen.values())


def test_query_counts_and_digests_known_secrets(spark, tmp_path):
    """All credentials here are made up for the test."""
    texts = [
        "Password: hunter22x and é api_key='abc.DEF-123' end", "AKIA" + "Q7" * 9 + " then " + "0af3" * 8, "token=abc secret = short", None, "",
        "passwd:" + "x" * 50_000, "my SECRET=" + "ab12" * 10, "AKIA123 deadbeef",
    ] * 3
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    kinds = [
        ("assign", re.compile(r"(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII), 6),
        ("access", re.compile("AKIA[A-Z0-9]+"), 20), ("hex", re.compile("[0-9a-f]+"), 24),
    ]
    for r in documents_with_secrets(spark, str(tmp_path)).collect():
        spans = []
        for order, (kind, pattern, least) in enumerate(kinds):
            spans += [(m.start(), order, kind, m.end()) for m in pattern.finditer(texts[r.doc_id] or "") if len(m[m.re.groups]) >= least]
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans))
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(s[2] == k for s in spans) for k in ("assign", "access", "hex"))
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert set(filter(None, listed.split(","))) <= set(r.spans.split(","))

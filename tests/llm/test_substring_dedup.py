"""Repeated passages go from all documents but the first; everything else stays."""

from __future__ import annotations

import random

import numpy as np
import pytest

from halflife.llm.substring_dedup import SpanHasher, remove_repeated_passages


def prose(rng, n):
    words = ["".join(rng.choices("abcdefghijklmnopé", k=rng.randint(2, 9))) for _ in range(n)]
    return " ".join(w + rng.choice(["", "", "", "", "", ".", "\n", "!"]) for w in words)


def cleaned(spark, rows, **options):
    df = spark.createDataFrame(rows, "doc_id long, text string, run string").repartition(3)
    out = remove_repeated_passages(df, **options)
    assert out.columns == df.columns
    return sorted(out.collect(), key=str)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_passages_stay_in_their_first_document(spark, seed):
    rng = random.Random(seed)
    passages = [prose(rng, 55) for _ in range(8)]
    plain = "".join(rng.choices("abcdefgh ", k=420))
    rows, parts = [], {}
    for i in range(40):
        own = [prose(rng, rng.randint(5, 200)) for _ in range(2)]
        p = passages[i % 8]
        parts[i] = (own, p)
        rows.append((i, f"{own[0]} {p} {own[1]}", "x"))
    rows += [(100, "clean " + plain, None)]
    out = {r.doc_id: r.text for r in cleaned(spark, rows)}
    assert out[100] == rows[-1][1]
    for i, (own, p) in parts.items():
        if i < 8:
            assert out[i] == rows[i][1]
            continue
        kept = out[i].split()
        before, after = own[0].split(), own[1].split()
        # No more than the ends of the passage, inside other sentences, may stay.
        assert len(kept) - len(before) - len(after) < 30
        assert all(w in kept for w in before[: max(0, len(before) - 12)])
        assert all(w in kept for w in after[12:])


def test_case_of_plain_letters_is_ignored(spark):
    text = prose(random.Random(4), 80).replace("é", "e")
    first, second = cleaned(spark, [(1, text, None), (2, text.upper(), None)])
    assert first.text == text
    assert second.text == ""


def test_exact_copies_end_up_empty(spark):
    rng = random.Random(6)
    lengths = [[5, 5, 5, 5, 5, 4], [9, 9, 9, 1], [1, 1, 30, 2, 2], [7, 7, 7], [3] * 25]
    texts = [" \n" + " ".join(" ".join(prose(rng, 1).strip(".!\n") for _ in range(n)) + "." for n in each) for each in lengths]
    out = cleaned(spark, [(i, text, None) for i, text in enumerate(texts + texts)])
    assert {r.doc_id: r.text for r in out} == dict(enumerate(texts + [""] * len(texts)))


def test_repeats_within_and_odd_rows(spark):
    rng = random.Random(9)
    line = " ".join(f"word{i}" for i in range(9)) + ". "
    text = prose(rng, 80)
    rows = [(1, line * 30, None), (2, None, None), (3, "", None), (4, "Short. One.", None), (5, "Short. One.", None), (6, text, "a"), (6, text, "a"), (None, text, "c"), (8, " \n ", None), (9, "é" * 70_000, None)]
    out = {}
    for r in cleaned(spark, rows):
        out.setdefault(r.doc_id, []).append(r.text)
    assert out.pop(1)[0].count("word0") == 1
    assert out == {2: [None], 3: [""], 4: ["Short. One."], 5: ["Short. One."], 6: [text, text], None: [text], 8: [" \n "], 9: ["é" * 70_000]}
    df = spark.createDataFrame(rows, "doc_id long, text string, run string")
    assert remove_repeated_passages(df.limit(0)).collect() == []


def test_texts_are_cut_alike_whatever_is_beside_them():
    rng = random.Random(5)
    texts = [" ".join(prose(rng, 1).strip(".!\n") for _ in range(rng.randint(0, 40))) for _ in range(300)]
    hasher = SpanHasher(3, 20)

    def cuts(texts):
        raw = [t.encode() for t in texts]
        starts = np.cumsum([0, *map(len, raw)])
        begins, text, *_ = hasher.spans(np.frombuffer(b"".join(raw), dtype=np.uint8), starts)
        return [(begins[text == i] - starts[i]).tolist() for i in range(len(texts))]

    assert cuts(texts) == [cuts([t])[0] for t in texts]

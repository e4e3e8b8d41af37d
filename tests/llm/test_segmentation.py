"""Sampled segmentations against every possible one of short texts."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import numpy as np
import sentencepiece

from halflife.llm.queries import sampled_segmentations
from halflife.llm.segmentation import Vocabulary, decode_pieces, sample_segmentations

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def every_path(text):
    vocabulary = Vocabulary(MODEL)
    weights = {}
    for keys, pieces, scores in vocabulary.by_length.values():
        weights |= {vocabulary.model.id_to_piece(int(i)): (int(i), s) for i, s in zip(pieces, scores, strict=True)}
    paths = {}

    def grow(rest, ids, total):
        if not rest:
            paths[ids] = total
        for n in range(1, len(rest) + 1):
            if rest[:n] in weights:
                i, s = weights[rest[:n]]
                grow(rest[n:], (*ids, i), total + s)

    grow("▁" + text.replace(" ", "▁"), (), 0.0)
    whole = math.log(sum(map(math.exp, paths.values())))
    return {k: v - whole for k, v in paths.items()}


def test_samples_follow_the_probabilities(spark):
    text, n, k = "a cat", 6000, 3
    paths = every_path(text)
    rows = sample_segmentations(spark.range(n).selectExpr("id AS doc_id", f"'{text}' AS text").repartition(4), MODEL, k).collect()
    assert len(rows) == k * n and len({(r.doc_id, tuple(r.pieces)) for r in rows}) == k * n
    assert all(abs(paths[tuple(r.pieces)] - r.log_probability) < 1e-9 for r in rows)
    first, second = (Counter(tuple(r.pieces) for r in rows if r.sample == s) for s in (1, 2))
    p = {path: math.exp(v) for path, v in paths.items()}
    for path, q in p.items():
        assert abs(first[path] / n - q) < 5 * math.sqrt(q * (1 - q) / n) + 1e-3
        # The second draw is from what the first has left.
        then = sum(o * q / (1 - o) for other, o in p.items() if other != path)
        assert abs(second[path] / n - then) < 5 * math.sqrt(then / n) + 1e-3
    pieces = np.array([len(r.pieces) * math.exp(r.log_probability) / r.inclusion for r in rows]).sum() / n
    assert abs(pieces - sum(len(path) * q for path, q in p.items())) < 0.05


def test_pieces_decode_to_the_text(spark):
    rng = random.Random(2)
    alphabet = ["the", " ", "  ", "\n", "été", "ß", "字", "😀", "\t", "<s>", "<0x41>", "x", "ing", "\x07", "梦", ".", "▁"]
    texts = ["".join(rng.choices(alphabet, k=rng.randint(1, 300))) for _ in range(80)] + ["", None, " ", "a" * 20_000, "\n"]
    df = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, sample int").repartition(3)
    out = decode_pieces(sample_segmentations(df, MODEL, 2), MODEL).collect()
    by_id = {}
    for r in out:
        assert r.text == (texts[r.doc_id] or "")
        by_id.setdefault(r.doc_id, []).append(tuple(r.pieces))
    assert set(by_id) == set(range(len(texts)))
    assert all(len(set(v)) == len(v) for v in by_id.values())
    assert all(len(v) == 2 for i, v in by_id.items() if len(texts[i] or "") > 5)


def test_repeatable_by_row_and_odd_rows(spark):
    rows = [(1, "same text here", None), (1, "same text here", None), (None, "x", None), (2, "same text here", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, pieces string")
    draw = lambda d: sorted((str(r.doc_id), r.sample, tuple(r.pieces)) for r in sample_segmentations(d, MODEL, 2).collect())
    once = draw(df.coalesce(1))
    assert once == draw(df.repartition(3))
    assert once[:4] == [once[0], once[0], once[2], once[2]]
    assert draw(df.limit(0)) == []
    assert sentencepiece.SentencePieceProcessor(model_file=MODEL).decode(list(once[0][2])) == "same text here"


def test_query_restores_every_text(spark, tmp_path):
    rows = [(1, "Some words ▁ and  more"), (2, None), (3, ""), (4, "été " * 5000), (4, "another text")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = sampled_segmentations(spark, str(tmp_path)).collect()
    assert sorted((r.doc_id, r.sample) for r in got) == [(1, 1), (1, 2), (2, 1), (3, 1), (4, 1), (4, 1), (4, 2), (4, 2)]
    assert all(r.restored for r in got)

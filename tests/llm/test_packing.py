"""Packed sequences against plain tokenising of each document."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from halflife.llm.packing import balanced_pieces, pack_documents
from halflife.llm.tokens import BatchTokenizer

WORD, BYTE = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("word_bpe_49k.json", "byte_bpe_50k.json"))


def odd_texts():
    rng = random.Random(5)
    letters = ["the", "Ein", "été", "é", "İ", "ΑΣ", "it's", "don't.", "x.,", "...,", "²", "٣", "<|endoftext|>", "<|ENDOFTEXT|>.", "字", "\x1c", " ", "\t", "", "\r\n", "'", ".'s", "a.b,c"]
    return ["", None, " ", "\n\n", "A" * 3000] + [" ".join(rng.choices(letters, k=rng.randint(1, 400))) for _ in range(60)]


@pytest.mark.parametrize("path", [WORD, BYTE])
def test_ids_are_those_of_the_tokenizer(path):
    texts = [t or "" for t in odd_texts()]
    ids, lengths = BatchTokenizer(path, remember=50).encode(texts)
    plain = [e.ids for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert lengths.tolist() == [len(p) for p in plain]
    assert ids.tolist() == [i for p in plain for i in p]


def test_each_token_lies_in_one_gapless_sequence(spark):
    rows = [(i if i else None, t, i) for i, t in enumerate(odd_texts())]
    df = spark.createDataFrame(rows, "doc_id long, text string, sequence_id long").repartition(3)
    pieces = pack_documents(df, WORD, sequence_tokens=256, group_tokens=3000).collect()
    plain = Tokenizer.from_file(WORD)
    for doc_id, text, _ in rows:
        own = sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.start)
        want = plain.encode(text or "", add_special_tokens=False).ids + [1]
        assert np.frombuffer(b"".join(bytes(p.tokens) for p in own), dtype="<u4").tolist() == want
        assert [p.start for p in own] == np.cumsum([0] + [p.length for p in own])[:-1].tolist()
        assert {p.doc_tokens for p in own} == {len(want)}
    sequences = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == sequences.get(p.sequence_id, 0)
        sequences[p.sequence_id] = p.offset + p.length
    assert all(n == 256 or n < 256 and n & (n - 1) == 0 for n in sequences.values())
    assert pack_documents(df.limit(0), WORD).collect() == []


def test_costs_are_balanced_and_few_documents_cut():
    lengths = np.random.default_rng(1).integers(1, 700, 4000)
    pieces = balanced_pieces(lengths, 2048, 1 / 6144)
    cost = np.bincount(pieces[:, 3], weights=pieces[:, 2] + pieces[:, 2] ** 2 / 6144)
    cost = cost[: int(lengths.sum()) // 2048]
    assert cost.std() < 0.03 * cost.mean()
    assert len(pieces) < 1.2 * len(lengths)

"""Packing documents into training sequences of equal length and balanced cost."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halflife.llm.tokens import worker_tokenizer

PIECES = "id long, start long, length long, tokens binary, doc_tokens long, sequence_id long, offset long"


def balanced_pieces(lengths: np.ndarray, sequence_tokens: int, quadratic: float) -> np.ndarray:
    """Rows (document, start, length, sequence, offset) that place every token once.

    A piece of n tokens costs ``n + quadratic * n**2``: attention within it grows with
    the square. Documents go, longest first, to the sequence of least cost that has room
    for them; one that fits nowhere whole is cut to fill the cheapest. Sequences are
    full; the last tokens make sequences whose lengths are powers of two.
    """
    total = int(lengths.sum())
    rest = total % sequence_tokens
    room = np.array([sequence_tokens] * (total // sequence_tokens) + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1], dtype=np.int64)
    filled, cost = np.zeros(len(room), dtype=np.int64), np.zeros(len(room))
    whole = lengths // sequence_tokens
    todo = [(sequence_tokens, int(d), k * sequence_tokens) for d in np.flatnonzero(whole) for k in range(whole[d])]
    last = lengths % sequence_tokens
    todo += [(int(last[d]), int(d), int(whole[d]) * sequence_tokens) for d in np.argsort(-last, kind="stable") if last[d]]
    out = []
    for length, document, start in todo:
        while length:
            fits = np.where(room >= length, cost, np.inf)
            to = int(fits.argmin())
            if fits[to] == np.inf:
                to = int(np.where(room > 0, cost, np.inf).argmin())
            n = min(length, int(room[to]))
            out.append((document, start, n, to, int(filled[to])))
            room[to] -= n
            filled[to] += n
            cost[to] += n + quadratic * n * n
            length, start = length - n, start + n
    return np.array(out, dtype=np.int64).reshape(-1, 5)


def _pack(batches: Iterator[pa.RecordBatch], tokenizer_path: str, end_id: int, sequence_tokens: int, group_tokens: int, quadratic: float, remember: int) -> Iterator[pa.RecordBatch]:
    tokenizer = worker_tokenizer(tokenizer_path, remember)
    next_sequence = TaskContext.get().partitionId() << 32
    names: list[pa.Array] = []
    held: list[np.ndarray] = []
    counts: list[np.ndarray] = []

    def packed() -> pa.RecordBatch:
        nonlocal next_sequence
        lengths, tokens, ids = np.concatenate(counts), np.concatenate(held), pa.concat_arrays(names)
        first = np.concatenate(([0], np.cumsum(lengths)))
        pieces = balanced_pieces(lengths, sequence_tokens, quadratic)
        document, start, length, sequence, offset = pieces[np.argsort(first[pieces[:, 0]] + pieces[:, 1])].T
        ends = np.concatenate(([0], np.cumsum(length))) * 4
        columns = [
            ids.take(pa.array(document)), pa.array(start), pa.array(length),
            pa.Array.from_buffers(pa.binary(), len(length), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(tokens.astype("<u4"))]),
            pa.array(lengths[document]), pa.array(sequence + next_sequence), pa.array(offset),
        ]
        next_sequence += int(sequence.max()) + 1
        names.clear(), held.clear(), counts.clear()
        return pa.record_batch(columns, names=["id", "start", "length", "tokens", "doc_tokens", "sequence_id", "offset"])

    for batch in batches:
        texts = batch.column(1).fill_null("").to_pylist()
        for at in range(0, len(texts), 256):
            ids, lengths = tokenizer.encode(texts[at : at + 256])
            held.append(np.insert(ids, np.cumsum(lengths), end_id))
            counts.append(lengths + 1)
            names.append(batch.column(0).slice(at, 256))
            if sum(map(len, held)) >= group_tokens:
                yield packed()
    if held:
        yield packed()


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    end_id: int = 1,
    sequence_tokens: int = 2048,
    group_tokens: int = 4_000_000,
    quadratic: float = 1 / 6144,
    remember: int = 500_000,
) -> DataFrame:
    """Cut and pack all documents into sequences of ``sequence_tokens``, without padding.

    Returns a row for each piece: ``id_column``, ``start`` (its document's tokens before
    it), ``length``, ``tokens`` (little-endian unsigned 32-bit ids), ``doc_tokens``
    (with the ``end_id`` that ends each document), ``sequence_id`` and ``offset``
    (place in the sequence). Each partition's documents are packed among themselves,
    ``group_tokens`` at a time, so nothing is shuffled and memory is bounded; a
    group's last tokens make up to eleven shorter sequences, powers of two long.

    Each Python worker remembers the tokens of up to ``remember`` words, some hundred bytes each:
    fewer take less memory and more time, for the same result.

    A null or empty text is the end id alone. A null id is carried through, and rows
    that repeat an id are packed as documents of their own. ``tokenizer_path`` must be
    readable on every executor.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    pieces = texts.mapInArrow(lambda batches: _pack(batches, tokenizer_path, end_id, sequence_tokens, group_tokens, quadratic, remember), PIECES)
    return pieces.withColumnRenamed("id", id_column)

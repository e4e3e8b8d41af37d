"""Spelling variants: words that are one edit apart, led back to their common form.

Two words that differ by one inserted, deleted or replaced letter have letter counts at a
squared distance of 1 or 2. Blocks of words are compared all at once by a matrix product of
their counts, and only pairs that near have their letters compared in order.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halflife.llm.columns import quoted
from halflife.llm.text_hashing import mix
from halflife.session import materialize

LETTERS = "[A-Za-zÀ-ÿ]"
ASCII_UPPER, ASCII_LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Letters fall into four parts. One edit changes the counts of two parts at most, so two
# others agree: each pair of parts is a key, and no near words miss each other in all six.
PARTS = 4
KEYS = list(combinations(range(PARTS), 2))


def letter_runs(docs: DataFrame, text_column: str = "text", least: int = 7) -> DataFrame:
    """A row for each run of at least ``least`` letters, with ``word`` (A-Z lowered) behind the
    columns of ``docs``, without the text. A run ends only where no letter follows."""
    runs = F.regexp_extract_all(F.col(quoted(text_column)), F.lit(f"{LETTERS}{{{least},}}"), F.lit(0))
    others = [F.col(quoted(c)) for c in docs.columns if c not in (text_column, "word")]
    return docs.select(*others, F.explode(runs).alias("word")).withColumn("word", F.translate("word", ASCII_UPPER, ASCII_LOWER))


def _letters(words: pa.Array) -> np.ndarray:
    """Words of one length as rows of code points."""
    return np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), dtype=np.uint32).reshape(len(words), -1)


def _counts(letters: np.ndarray) -> np.ndarray:
    """How often each word has each of the 256 first code points; others share their low byte,
    which brings words nearer, never further apart."""
    rows = np.arange(len(letters))[:, None] * 256
    return np.bincount((rows + letters % 256).ravel(), minlength=256 * len(letters)).reshape(-1, 256)


def _buckets(counts: np.ndarray, n_buckets: int) -> np.ndarray:
    """Each word's bucket by each of ``KEYS``."""
    weights = mix(np.arange(1, 257, dtype=np.uint64))
    parts = [mix(counts[:, p::PARTS].astype(np.uint64) @ weights[p::PARTS]) for p in range(PARTS)]
    return np.stack([mix(parts[a] + parts[b] * np.uint64(31)) % np.uint64(n_buckets) for a, b in KEYS], axis=1).astype(np.int64)


def _one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which rows of ``a`` become those of ``b``, as long or one longer, by a single edit."""
    length = a.shape[1]
    if length == b.shape[1]:
        return (a != b).sum(axis=1) == 1
    same_start = np.logical_and.accumulate(a == b[:, :length], axis=1).sum(axis=1)
    same_end = np.logical_and.accumulate((a == b[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return same_start + same_end >= length


def _near_words(block: pa.Table, n_buckets: int, tile: int) -> pa.Table:
    """Near pairs of a block's words among each other and with words one letter longer, each
    told in both directions, and only under the first key where the two agree."""
    key, longer = block["key"][0].as_py(), block["longer"].to_numpy()
    sides = [block.filter(pa.array(~longer)).combine_chunks(), block.filter(pa.array(longer)).combine_chunks()]
    found = []
    if len(sides[0]):
        own = _letters(sides[0]["word"])
        own_counts = _counts(own)
        own_buckets = _buckets(own_counts, n_buckets)
        for other, distance in zip(sides, (2, 1), strict=True):
            if not len(other):
                continue
            letters = own if distance == 2 else _letters(other["word"])
            counts = own_counts if distance == 2 else _counts(letters)
            buckets = own_buckets if distance == 2 else _buckets(counts, n_buckets)
            used = np.flatnonzero(own_counts.any(axis=0) | counts.any(axis=0))
            # Whole numbers below 2 ** 24 are exact in single precision.
            kind = np.float32 if letters.shape[1] < 2000 else np.float64
            left, right = own_counts[:, used].astype(kind), counts[:, used].astype(kind)
            left_size, right_size = (left**2).sum(axis=1), (right**2).sum(axis=1)
            for i in range(0, len(left), tile):
                for j in range(i if distance == 2 else 0, len(right), tile):
                    squared = left_size[i : i + tile, None] + right_size[None, j : j + tile] - 2 * (left[i : i + tile] @ right[j : j + tile].T)
                    a, b = np.nonzero(squared == distance)
                    a, b = a + i, b + j
                    if distance == 2:
                        a, b = a[a < b], b[a < b]
                    fresh = ~(own_buckets[a, :key] == buckets[b, :key]).any(axis=1)
                    a, b = a[fresh], b[fresh]
                    for at in range(0, len(a), step := max(1, (1 << 22) // letters.shape[1])):
                        p, q = a[at : at + step], b[at : at + step]
                        edit = _one_edit(own[p], letters[q])
                        one, two = sides[0].take(pa.array(p[edit])), other.take(pa.array(q[edit]))
                        for x, y in ((one, two), (two, one)):
                            found.append(pa.table({"word": x["word"], "near": y["word"], "near_n": y["n"]}))
    return pa.concat_tables(found) if found else pa.table({"word": pa.array([], pa.string()), "near": pa.array([], pa.string()), "near_n": pa.array([], pa.int64())})


def near_words(words: DataFrame, block_size: int = 1000, tile: int = 1024) -> DataFrame:
    """(word, near, near_n) for all pairs of distinct words one edit apart, in both directions.

    ``words`` is a stored table of distinct ``word`` with ``n``. A word meets those of its own length
    and the next whose counts agree in two parts of the alphabet. Such blocks hold about
    ``block_size`` words and are compared ``tile`` by ``tile``, so memory stays bounded.
    """
    lengths = words.groupBy(F.length("word").alias("length")).count().where(F.col("count") > block_size)
    n_buckets = {r.length: -(-r["count"] // block_size) for r in lengths.collect()}

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            strings = batch["word"].to_pylist()
            by_length: dict[int, list[int]] = {}
            for i, word in enumerate(strings):
                by_length.setdefault(len(word), []).append(i)
            for length, places in by_length.items():
                for at in range(0, len(places), step := max(1, (1 << 22) // (length + 256))):
                    part = batch.take(pa.array(places[at : at + step]))
                    counts = _counts(_letters(part["word"]))
                    for base in (length, length - 1):
                        buckets = _buckets(counts, n_buckets.get(base, 1))
                        for key in range(len(KEYS)):
                            same = lambda value, kind: pa.array(np.full(len(part), value), kind)
                            yield pa.record_batch({"length": same(base, pa.int32()), "key": same(key, pa.int32()), "bucket": pa.array(buckets[:, key]), "longer": same(base < length, pa.bool_()), "word": part["word"], "n": part["n"]})

    blocks = words.select("word", F.col("n").cast("long").alias("n")).mapInArrow(keyed, "length int, key int, bucket long, longer boolean, word string, n long")
    compare = lambda block: _near_words(block, n_buckets.get(block["length"][0].as_py(), 1), tile)
    return blocks.groupBy("length", "key", "bucket").applyInArrow(compare, "word string, near string, near_n long")


def spelling_variants(occurrences: DataFrame, word_column: str = "word", least_letters: int = 7, least_count: int = 2, dominance: int = 10) -> DataFrame:
    """Count words and lead each to the form it is most likely a variant of.

    ``occurrences`` has a row each time a word occurs. Returns a row per distinct word of at
    least ``least_letters`` code points that occurs ``least_count`` times or more: ``word``,
    ``n``, ``n_near`` (words one edit away), ``form`` (the most frequent of these, the first in
    code-point order of several, if it occurs ``dominance`` times as often), ``form_n``, and
    ``root``, where following the forms ends; the word itself if it has no form.

    Null and shorter words are passed over; no words, no rows. Other columns are not looked at.
    """
    if dominance < 2:
        raise ValueError("a form must be more frequent than its variants, or forms could go in circles")
    counted = occurrences.select(F.col(quoted(word_column)).alias("word")).where(F.length("word") >= max(1, least_letters))
    words = materialize(counted.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count), "words")
    first = F.min(F.struct((-F.col("near_n")).alias("rank"), "near"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), first.alias("first"))
    near = words.join(near, "word", "left").withColumn("form", F.when(-F.col("first.rank") >= dominance * F.col("n"), F.col("first.near")))
    near = materialize(near.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form", F.when(F.col("form").isNotNull(), -F.col("first.rank")).alias("form_n")), "forms")

    # Each step doubles how far a word looks ahead. Counts grow by the dominance at every
    # form, so there are few steps.
    ahead = materialize(near.where("form IS NOT NULL").select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "roots")
    while ahead.where("moved").limit(1).count():
        onward = ahead.select(F.col("word").alias("root"), F.col("root").alias("further"))
        ahead = materialize(ahead.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
    return near.join(ahead.drop("moved"), "word", "left").select("word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))

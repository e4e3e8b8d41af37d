"""Near-duplicate texts by min-max hashing.

A text is the set of its word shingles. Each hash function over a set gives two
signature values, its minimum and its maximum, so a signature costs half the
hashing of one that keeps minima only. Values are banded; texts that agree on a
whole band are compared on their full sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halflife.llm.columns import broadcast_if_few
from halflife.llm.components import connected_components
from halflife.llm.text_hashing import WordHasher, mix, shingles, text_slices
from halflife.session import materialize


def min_max_signatures(sets: list[np.ndarray], n_functions: int) -> np.ndarray:
    """A row for each non-empty set: the minimum, then the maximum, under each function."""
    rng = np.random.default_rng(7)
    factors = rng.integers(1, 2**63, n_functions, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    masks = rng.integers(0, 2**63, n_functions, dtype=np.uint64)
    values = np.concatenate(sets)
    first = np.cumsum([0] + [len(s) for s in sets[:-1]])
    out = np.empty((len(sets), 2 * n_functions), dtype=np.uint64)
    for i in range(n_functions):
        hashed = (values ^ masks[i]) * factors[i]
        out[:, i] = np.minimum.reduceat(hashed, first)
        out[:, n_functions + i] = np.maximum.reduceat(hashed, first)
    return out


def band_keys(signatures: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit key for each band of each signature; equal only within a band."""
    rows = signatures.shape[1] // bands
    keys = np.repeat(np.arange(1, bands + 1, dtype=np.uint64)[None, :], len(signatures), axis=0)
    for r in range(rows):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + signatures[:, r * bands : (r + 1) * bands])
    return keys.view(np.int64)


def _text_features(batches: Iterator[pa.RecordBatch], shingle_words: int, bands: int, rows: int) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher()
    for batch in batches:
        for first, last, data, starts in text_slices(batch.column(1)):
            hashes, _, _, first_word = hasher.words(data, starts)
            sets = shingles(hashes, first_word, shingle_words)
            full = [i for i, s in enumerate(sets) if len(s)]
            keys: list = [None] * len(sets)
            if full:
                found = band_keys(min_max_signatures([sets[i] for i in full], bands * rows // 2), bands)
                for i, k in zip(full, found, strict=True):
                    keys[i] = k
            yield pa.record_batch(
                {
                    "id": batch.column(0).slice(first, last - first),
                    "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                    "set_key": pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                    "bands": pa.array(keys, pa.list_(pa.int64())),
                }
            )


def similar_sets(sets: list[np.ndarray], groups: np.ndarray, asks: np.ndarray | None, percent: int) -> list[tuple[int, int]]:
    """Links that join the groups of sets wherever any two sets of different groups
    are similar enough; pairs already joined by others are not listed.

    Every set that ``asks`` marks is compared with all others. Without ``asks`` all
    are, save those of the group that has grown largest: the rest have met them.
    """
    lengths = np.array([len(s) for s in sets])
    first = np.concatenate(([0], np.cumsum(lengths)[:-1]))
    vocabulary, tokens = np.unique(np.concatenate(sets), return_inverse=True)
    groups = np.unique(groups, return_inverse=True)[1]
    waiting = np.ones(len(sets), dtype=bool) if asks is None else asks.copy()
    links = []
    while True:
        sizes = np.bincount(groups)
        open_ = waiting & (groups != sizes.argmax()) if asks is None else waiting
        if sizes.max() == len(sets) or not open_.any():
            return links
        hub = int(open_.argmax())
        waiting[hub] = False
        marked = np.zeros(len(vocabulary), dtype=bool)
        marked[tokens[first[hub] : first[hub] + lengths[hub]]] = True
        common = np.add.reduceat(marked[tokens], first, dtype=np.int64)
        near = 100 * common >= percent * (lengths + lengths[hub] - common)
        for group in np.unique(groups[near & (groups != groups[hub])]):
            links.append((hub, int((near & (groups == group)).argmax())))
            groups[groups == group] = groups[hub]


def _link_block(block: pa.Table, shingle_words: int, percent: int) -> pa.Table:
    """Links between the texts of one block of a bucket."""
    # An id may come with several texts, and a text more than once.
    _, once = np.unique(np.stack([block[c].to_numpy().astype(np.int64) for c in ("id", "asks", "text_key")]), axis=1, return_index=True)
    hasher, sets = WordHasher(), []
    block = block.take(pa.array(once))
    for _, _, data, starts in text_slices(block["text"]):
        hashes, _, _, first_word = hasher.words(data, starts)
        sets += shingles(hashes, first_word, shingle_words)
    ids, asks = block["id"].to_numpy(), block["asks"].to_numpy()
    found = similar_sets(sets, block["component"].to_numpy(), asks if asks.any() else None, percent)
    return pa.table({"a": pa.array([ids[a] for a, _ in found], pa.int64()), "b": pa.array([ids[b] for _, b in found], pa.int64())})


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 5,
    percent: int = 80,
    bands: int = 32,
    rows: int = 5,
    block_size: int = 512,
) -> DataFrame:
    """Group texts whose shingle sets have a Jaccard similarity of ``percent``/100 or more.

    Returns a row for each input row: ``id_column``, ``n_shingles`` (size of its set),
    ``component_id`` (smallest id reachable over links, its own included) and
    ``kept`` (whether it is that smallest). Ids are integers.

    Two texts of similarity s share none of the bands with probability
    (1 - s**rows)**bands, 3 in a million at 0.8; what shares one is compared on full
    sets, so no link is ever wrong. Texts with equal sets are one text until the end.
    A bucket of many texts is split into blocks of about ``block_size``: first each
    block finds its links, then texts outside the bucket's largest component are held
    against all its blocks, so a hot bucket is neither cut short nor one task's work.

    Null, empty and blank texts have no shingles and link with nothing. Rows that repeat
    an id share its component, and different texts under one id join what each is similar
    to; those without shingles stay out of it. A row without an id stays unlinked: its component_id is
    null and it is kept. Other columns are not looked at, whatever their names.
    """
    if (bands * rows) % 2:
        raise ValueError("bands * rows must be even: each hash function gives two values")
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    features = materialize(
        texts.mapInArrow(lambda batches: _text_features(batches, shingle_words, bands, rows), "id long, n_shingles long, set_key binary, bands array<long>"), "signatures"
    )
    linkable = features.where("id IS NOT NULL AND set_key IS NOT NULL")
    classes = linkable.groupBy("set_key").agg(F.min("id").alias("id"), F.first("bands").alias("bands"))
    members = classes.select("id", F.xxhash64("set_key").alias("set"), F.explode("bands").alias("bucket"))

    # The same texts often meet in several buckets: one of these is enough.
    buckets = members.groupBy("bucket").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("id", "set")).alias("who"), F.min("id").alias("lowest")).where("n > 1")
    buckets = buckets.groupBy("n", "who", "lowest").agg(F.min("bucket").alias("bucket")).select("bucket", "n")
    members = materialize(members.drop("set").join(buckets, "bucket"), "buckets")
    candidates = materialize(members.select("id").distinct(), "candidates")
    candidates = texts.withColumn("text_key", F.xxhash64("text")).join(broadcast_if_few(candidates), "id", "left_semi")
    candidates = materialize(candidates.where("text IS NOT NULL"), "candidates")

    # Several sets under one id link the classes that these belong to.
    sets = linkable.select("id", "set_key", F.xxhash64("set_key").alias("set")).groupBy("id").agg(F.min("set").alias("low"), F.max("set").alias("high")).where("low < high")
    own = linkable.join(sets, "id", "left_semi").select(F.col("id").alias("a"), "set_key").join(classes.select("set_key", F.col("id").alias("b")), "set_key").select("a", "b")
    own = materialize(own, "links")

    def compare(parts: DataFrame) -> DataFrame:
        grouped = parts.join(candidates, "id").groupBy("bucket", "block", "ask_block")
        return materialize(grouped.applyInArrow(lambda block: _link_block(block, shingle_words, percent), "a long, b long"), "links")

    blocks = F.ceil(F.col("n") / block_size)
    block_of = lambda n_blocks: F.pmod(F.xxhash64("id", "bucket"), n_blocks)
    alone = members.select("id", "bucket", block_of(blocks).alias("block"), F.lit(0).alias("ask_block"), F.col("id").alias("component"), F.lit(False).alias("asks"))
    links = compare(alone).unionByName(own)
    components = connected_components(links, "a", "b")

    large = members.where(F.col("n") > block_size)
    if large.take(1):
        large = large.join(components.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
        sizes = large.groupBy("bucket", "component").agg(F.count("*").alias("size"))
        largest = sizes.groupBy("bucket").agg(F.max_by("component", "size").alias("largest"), (F.sum("size") - F.max("size")).alias("n_others")).where("n_others > 0")
        large = large.join(largest, "bucket")
        ask_blocks = F.ceil(F.col("n_others") / block_size)
        every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), n.cast("long") - 1))
        told = large.select("id", "bucket", block_of(blocks).alias("block"), every(ask_blocks).alias("ask_block"), "component", F.lit(False).alias("asks"))
        asking = large.where("component <> largest").select("id", "bucket", every(blocks).alias("block"), block_of(ask_blocks).alias("ask_block"), "component", F.lit(True).alias("asks"))
        links = links.unionByName(compare(told.unionByName(asking)))
        components = connected_components(links, "a", "b")

    of_class = classes.select("set_key", "id").join(components.withColumnRenamed("node", "id"), "id", "left").select("set_key", F.coalesce("component", "id").alias("of_class"))
    out = features.join(of_class, "set_key", "left").select("id", "n_shingles", F.when(F.col("id").isNotNull(), F.coalesce("of_class", "id")).alias("component_id"))
    return out.select(F.col("id").alias(id_column), "n_shingles", "component_id", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"))

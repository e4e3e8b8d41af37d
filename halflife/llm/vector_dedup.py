"""Near-duplicate vectors, found through learned binary codes.

Iterative quantisation turns the principal directions of a sample until the signs of
the turned vectors describe them best. Many such bits are cut into keys of Hamming
tables; vectors that agree on a key are compared by their exact cosine.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halflife.llm.columns import quoted
from halflife.llm.components import connected_components
from halflife.llm.vectors import matrix, sample_matrix, usable_vectors
from halflife.session import materialize


def _unit(vectors: np.ndarray) -> np.ndarray:
    # Scaled first, so that squares of very large or small components stay finite.
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def learn_codes(sample: np.ndarray, n_bits: int, rounds: int = 25, seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The mean of the sample's unit vectors, and directions whose signs are the bits.

    Each block of directions comes from its own random start, turned by turns towards
    the nearest corners of the cube, which balances the bits.
    """
    unit = _unit(sample)
    mean = unit.mean(axis=0)
    centred = unit - mean
    _, main = np.linalg.eigh(centred.T @ centred)
    projected = centred @ main
    rng, blocks = np.random.default_rng(seed), []
    for _ in range(-(-n_bits // sample.shape[1])):
        turn = np.linalg.qr(rng.normal(size=(sample.shape[1], sample.shape[1])))[0]
        for _ in range(rounds):
            left, _, right = np.linalg.svd(np.where(projected @ turn >= 0, 1.0, -1.0).T @ projected)
            turn = (left @ right).T
        blocks.append(main @ turn)
    return mean, np.concatenate(blocks, axis=1)[:, rng.permutation(len(blocks) * sample.shape[1])[:n_bits]]


def table_plan(n_vectors: int, cosine: float, recall: float) -> tuple[int, int]:
    """Bits of a table's key, and how many tables find a pair at ``cosine`` with ``recall``.

    Keys grow with the logarithm of the rows, so chance meetings stay few for each. A bit
    differs between two vectors about as often as their angle is of a half turn.
    """
    bits = min(40, max(8, math.ceil(math.log2(max(2, n_vectors)))))
    same = (1 - math.acos(cosine) / math.pi) ** bits
    return bits, max(1, math.ceil(math.log(1 - recall) / math.log(1 - same)))


def fitted_codes(sample: np.ndarray, n_vectors: int, cosine: float, recall: float, seed: int = 6) -> tuple[int, int, np.ndarray, np.ndarray]:
    """Bits of a key, number of tables, and the mean and directions of ``learn_codes``.

    Where vectors share a direction, their angles grow as the mean is taken off, and keys
    agree less often than planned, most of all near the mean. So the quarter of the sample
    nearest to it is paired with vectors turned to ``cosine``, and tables are added until
    ``recall`` of the pairs meet in one, and of the sample's own pairs little above ``cosine``,
    which may lie on both sides of the mean. Where twice the tables don't do, keys get shorter:
    that costs comparisons, but no links.
    """
    bits, n_tables = table_plan(n_vectors, cosine, recall)
    rng, unit = np.random.default_rng(seed), _unit(sample)
    central = np.argsort(np.linalg.norm(unit - unit.mean(axis=0), axis=1))[: -(-len(unit) // 4)]
    some = unit[rng.permutation(len(unit))[:2000]]
    near = some @ unit.T
    a, b = np.nonzero((near >= cosine) & (near < (1 + cosine) / 2))
    chosen = rng.permutation(len(a))[:4000]
    own = some[a[chosen]], unit[b[chosen]]
    unit = unit[rng.choice(central, 4000)]
    aside = rng.normal(size=unit.shape)
    aside -= (aside * unit).sum(axis=1, keepdims=True) * unit
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-9)
    turned = _unit(cosine * unit + math.sqrt(1 - cosine**2) * aside)
    # A few pairs of the sample's own say too little.
    kinds = [(unit, turned), own] if len(chosen) >= 100 else [(unit, turned)]

    least, most = n_tables, n_tables
    while True:
        mean, directions = learn_codes(sample, bits * most)
        same = [((a - mean) @ directions >= 0) == ((b - mean) @ directions >= 0) for a, b in kinds]
        while True:
            agree = (s[:, : bits * most].reshape(len(s), most, bits).all(axis=2) for s in same)
            met = np.min([np.logical_or.accumulate(keys, axis=1).mean(axis=0) for keys in agree], axis=0)
            enough = np.flatnonzero(met[least - 1 :] >= recall)
            if len(enough):
                n_tables = least + int(enough[0])
                return bits, n_tables, mean, directions[:, : bits * n_tables]
            if most == n_tables:
                break
            bits, least = bits - 1, 1
        most = 2 * n_tables


def _linked(rows: pa.Table, cosine: float) -> pa.Table:
    """Within a block, or between two, each vector's number of links and the links that
    connect it, counting a pair only in the first table where its keys agree."""
    table, across = rows["table"][0].as_py(), rows["across"][0].as_py()
    keys = rows["keys"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
    ids, copies, side = rows["id"].to_numpy(), rows["copies"].to_numpy(), rows["side"].to_numpy()
    unit = _unit(matrix(rows["vector"]))
    links, labels = np.zeros(len(ids), dtype=np.int64), np.arange(len(ids))
    pairs = []
    for at in range(0, len(ids), 512):
        near = unit[at : at + 512] @ unit.T >= cosine
        a, b = np.nonzero(near & (keys[at : at + 512, table, None] == keys[None, :, table]))
        a += at
        fresh = (a != b) & ~(keys[a, :table] == keys[b, :table]).any(axis=1)
        if across:
            fresh &= side[a] != side[b]
        a, b = a[fresh], b[fresh]
        links += np.bincount(a, copies[b], minlength=len(ids)).astype(np.int64)
        pairs.append((a, b))
    a, b = (np.concatenate(p) for p in zip(*pairs, strict=True))
    while True:
        before = labels.copy()
        np.minimum.at(labels, a, labels[b])
        labels = labels[labels]
        if (labels == before).all():
            break
    some = links > 0
    return pa.table({"id": pa.array(ids[some]), "links": pa.array(links[some]), "to": pa.array(ids[labels[some]])})


def near_duplicate_vectors(
    rows: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    cosine: float = 0.95,
    recall: float = 0.97,
    sample: int = 10_000,
    block_size: int = 1024,
) -> DataFrame:
    """Link vectors whose cosine is ``cosine`` or more, and group them.

    Returns a row for each input row: ``id_column``, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest id reachable over links, its own included) and
    ``kept`` (whether it is that smallest). No link is ever wrong. ``recall`` is the share
    of pairs at the threshold itself that the tables are laid out to find; closer
    pairs are found more surely.

    The codes are learned on at most ``sample`` distinct vectors; all are compared. Equal
    vectors are one until the end. Buckets are compared in pairs of blocks of about
    ``block_size``; links are counted there and only those that connect a block leave it.

    Null, zero and unfinished vectors link with nothing, and nor do rows without an id,
    whose component_id is null and which are kept. Repeated rows count once and get the
    same result. Other columns are not looked at.
    """
    vectors = usable_vectors(rows, id_column, vector_column)
    kind = vectors.schema["vector"].dataType.simpleString()
    classes = materialize(vectors.distinct().groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "vectors")
    n_vectors = classes.count()
    everyone = rows.select(F.col(quoted(id_column)).cast("long").alias("id"), F.col(quoted(vector_column)).alias("vector"))
    if not n_vectors:
        return everyone.select(F.col("id").alias(id_column), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))

    bits, n_tables, mean, directions = fitted_codes(sample_matrix(classes, sample), n_vectors, cosine, recall)
    places = 1 << np.arange(bits, dtype=np.int64)

    def with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 2048):
                part = batch.slice(at, 2048)
                signs = (_unit(matrix(part["vector"])) - mean) @ directions >= 0
                keys = signs.reshape(len(part), n_tables, bits) @ places
                yield part.append_column("keys", pa.array(list(keys), pa.list_(pa.int64())))

    coded = classes.mapInArrow(with_keys, f"vector {kind}, id long, copies long, keys array<long>")
    members = materialize(coded, "codes").select("*", F.posexplode("keys").alias("table", "key"))
    members = members.withColumn("bucket", F.pmod(F.xxhash64("key"), F.lit(max(1, n_vectors * 2 // block_size)))).drop("key")
    blocks = members.groupBy("table", "bucket").agg(F.ceil(F.count("*") / block_size).alias("n_blocks"))
    members = members.join(blocks, ["table", "bucket"]).withColumn("side", F.pmod(F.xxhash64("id"), "n_blocks"))
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_blocks") - 1)))
    pairs = members.select("table", "bucket", F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high"), (F.col("side") != F.col("other")).alias("across"), "side", "id", "copies", "keys", "vector")
    found = pairs.groupBy("table", "bucket", "low", "high").applyInArrow(lambda block: _linked(block, cosine), "id long, links long, to long")
    found = materialize(found, "links")

    components = connected_components(found, "id", "to").withColumnRenamed("node", "id")
    of_class = classes.join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left").join(components, "id", "left")
    of_class = of_class.select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    out = everyone.join(of_class, "vector", "left")
    named = F.col("id").isNotNull()
    return out.select(
        F.col("id").alias(id_column),
        F.when(named, F.coalesce("n_links", F.lit(0))).otherwise(0).cast("long").alias("n_links"),
        F.when(named, F.coalesce("component_id", "id")).alias("component_id"),
        F.coalesce(F.col("id") == F.coalesce("component_id", "id"), F.lit(True)).alias("kept"),
    )

"""Nearest neighbours by a tree of k-means clusters, nearest clusters first."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halflife.llm.vectors import matrix, sample_matrix, usable_vectors
from halflife.session import materialize


def _squares(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.maximum((points**2).sum(1)[:, None] + (centres**2).sum(1)[None, :] - 2 * points @ centres.T, 0)


class ClusterTree:
    """Clusters of clusters; leaves are numbered from 0."""

    def __init__(self, points: np.ndarray, branches: int = 8, leaf_points: int = 32, seed: int = 1) -> None:
        self.centres = [np.zeros((0, points.shape[1]))]
        self.children: list[list[int]] = [[]]
        self.leaf: list[int] = [-1]
        self.n_leaves = 0
        rng = np.random.default_rng(seed)
        todo = [(0, points)]
        while todo:
            node, own = todo.pop()
            centres = self._cluster(own, branches, rng) if len(own) > leaf_points else own[:0]
            if len(centres) < 2:
                self.leaf[node] = self.n_leaves
                self.n_leaves += 1
                continue
            nearest = _squares(own, centres).argmin(1)
            self.centres[node] = centres
            for i in range(len(centres)):
                self.children[node].append(len(self.leaf))
                todo.append((len(self.leaf), own[nearest == i]))
                self.centres.append(centres[:0])
                self.children.append([])
                self.leaf.append(-1)

    @staticmethod
    def _cluster(points: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 8) -> np.ndarray:
        centres = points[rng.permutation(len(points))[:k]]
        for _ in range(rounds):
            nearest = _squares(points, centres).argmin(1)
            centres = np.stack([points[nearest == i].mean(0) for i in np.unique(nearest)])
        return centres[np.unique(_squares(points, centres).argmin(1))]

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """The leaf that each point belongs to, by the nearest centre at every level."""
        out = np.zeros(len(points), dtype=np.int32)
        todo = [(0, np.arange(len(points)))]
        while todo:
            node, own = todo.pop()
            if self.leaf[node] >= 0:
                out[own] = self.leaf[node]
            elif len(own):
                nearest = _squares(points[own], self.centres[node]).argmin(1)
                todo += [(child, own[nearest == i]) for i, child in enumerate(self.children[node])]
        return out

    def leaves_from(self, point: np.ndarray) -> Iterator[int]:
        """All leaves, the most promising first: a queue opens the nearest cluster next."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if self.leaf[node] >= 0:
                yield self.leaf[node]
            else:
                for far, child in zip(_squares(point[None, :], self.centres[node])[0].tolist(), self.children[node], strict=True):
                    heapq.heappush(queue, (far, child))


def visits_for_recall(tree: ClusterTree, points: np.ndarray, k: int, recall: float, n_asked: int = 200) -> int:
    """How many leaves a search must visit to find that share of the k nearest points,
    widened until held against all points it is reached."""
    asked = np.random.default_rng(2).permutation(len(points))[:n_asked]
    leaf = tree.leaf_of(points)
    far = _squares(points[asked], points)
    far[np.arange(len(asked)), asked] = np.inf
    k = min(k, len(points) - 1)
    if k < 1:
        return 1
    nearest = np.argpartition(far, k - 1, axis=1)[:, :k]
    found = np.zeros(tree.n_leaves + 1)
    for i, q in enumerate(asked):
        place = np.empty(tree.n_leaves, dtype=np.int64)
        place[list(tree.leaves_from(points[q]))] = np.arange(tree.n_leaves)
        found += np.bincount(place[leaf[nearest[i]]] + 1, minlength=tree.n_leaves + 1)
    return int((np.cumsum(found) >= recall * found.sum() - 1e-9).argmax())


def _nearest_in_block(asked: pa.Table, points: pa.Table, k: int) -> pa.Table:
    """Each query's k nearest points of the block, by exact distances."""
    out = []
    ids = points["id"].to_numpy()
    if len(ids):
        vectors = matrix(points["vector"])
        for query, vector in zip(asked["id"].to_pylist(), matrix(asked["vector"]), strict=True):
            rough = _squares(vector[None, :], vectors)[0]
            if len(ids) > k + 1:
                # A margin for rounding, so that ties stay in.
                rough_limit = np.partition(rough, k)[k]
                near = np.flatnonzero(rough <= rough_limit + 1e-9 * (1 + rough_limit + (vector**2).sum()))
            else:
                near = np.arange(len(ids))
            near = near[ids[near] != query]
            far = np.sqrt(((vectors[near] - vector) ** 2).sum(1))
            best = np.lexsort((ids[near], far))[:k]
            out += zip([query] * len(best), ids[near[best]].tolist(), far[best].tolist(), strict=True)
    columns = zip(*out, strict=True) if out else ((), (), ())
    return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()), strict=True)], names=["query_id", "id", "score"])


def nearest_neighbours(
    rows: DataFrame,
    asking: Column,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    k: int = 10,
    recall: float = 0.98,
    sample: int = 10_000,
    block_points: int = 4096,
    block_queries: int = 1024,
) -> DataFrame:
    """The k nearest rows, by Euclidean distance, of each row for which ``asking`` is true.

    Returns ``query_id``, ``rank`` from 1, ``id_column`` and ``score`` (the distance), ties
    by smaller id; fewer than k only where there are no more rows. A row is not its own
    neighbour. Null, zero and unfinished vectors take no part, nor do rows without an
    id; a repeated id is a neighbour once, and asks
    with the smallest of its vectors.

    The tree is fitted on at most ``sample`` distinct vectors, and so is the number of
    leaves to visit: the smallest that finds ``recall`` of the sample's true neighbours.
    All vectors are indexed. Of equal vectors, only the k + 1 smallest ids can ever be
    among the k nearest, so others stay out of the index. A leaf with many points or
    queries is searched in blocks of bounded size.
    """
    vectors = usable_vectors(rows, id_column, vector_column, asking.alias("asks"))
    asked = vectors.where("asks").groupBy("id").agg(F.min("vector").alias("vector"))
    vectors = vectors.select("id", "vector")
    first = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    known = sample_matrix(vectors, sample)
    if not len(known):
        return vectors.limit(0).select(F.col("id").alias("query_id"), F.lit(0).alias("rank"), F.col("id").alias(id_column), F.lit(0.0).alias("score"))
    tree = ClusterTree(known)
    visits = visits_for_recall(tree, known, k, recall)

    def with_leaf(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("leaf", pa.array(tree.leaf_of(matrix(batch["vector"])), pa.int32()))

    kind = vectors.schema["vector"].dataType.simpleString()
    points = vectors.distinct().withColumn("copy", first).where(F.col("copy") <= k + 1).select("id", "vector")
    points = materialize(points.mapInArrow(with_leaf, f"id long, vector {kind}, leaf int"), "points")
    # One number for each leaf of the tree, whose size the sample bounds.
    sizes = np.zeros(tree.n_leaves, dtype=np.int64)
    for leaf, n in points.groupBy("leaf").count().collect():
        sizes[leaf] = n

    def with_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            visited = []
            for vector in matrix(batch["vector"]):
                own, reached = [], 0
                for leaf in tree.leaves_from(vector):
                    if len(own) >= visits and reached > k:
                        break
                    own.append(leaf)
                    reached += sizes[leaf]
                visited.append(own)
            yield batch.append_column("leaves", pa.array(visited, pa.list_(pa.int32())))

    asked = asked.repartition(F.xxhash64("id")).mapInArrow(with_leaves, f"id long, vector {kind}, leaves array<int>")
    asked = materialize(asked.select("id", "vector", F.explode("leaves").alias("leaf")), "queries")
    blocks = points.groupBy("leaf").agg(F.ceil(F.count("*") / block_points).alias("n_blocks"))
    blocks = blocks.join(asked.groupBy("leaf").agg(F.ceil(F.count("*") / block_queries).alias("n_asked")), "leaf")
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    own = lambda n: F.pmod(F.xxhash64("id"), F.col(n))
    left = asked.join(blocks, "leaf").select("leaf", each("n_blocks").alias("block"), own("n_asked").alias("part"), "id", "vector")
    right = points.join(blocks, "leaf").select("leaf", own("n_blocks").alias("block"), each("n_asked").alias("part"), "id", "vector")
    keys = ("leaf", "block", "part")
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(lambda a, b: _nearest_in_block(a, b, k), "query_id long, id long, score double")
    # A repeated id with several vectors counts by its nearest.
    found = found.groupBy("query_id", "id").agg(F.min("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_column), "score")

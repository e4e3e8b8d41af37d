"""Ranking, catalog enrichment and recommendation lists."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from halflife.functions.columns import round_score
from halflife.operators.affinity import rank_window

REC_STRUCT = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("score", T.DoubleType()),
    ]
)
RECS_TYPE = T.ArrayType(REC_STRUCT)


def enrich_catalog(ranked: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add title and price by exact product id; unknown products stay with nulls.

    A left equi-join: Spark broadcasts the catalog when its estimated size is
    under ``spark.sql.autoBroadcastJoinThreshold`` (AQE re-checks the measured
    size at run time) and falls back to a sort-merge join otherwise.
    """
    cat = catalog.select("product_id", "title", "price")
    return ranked.join(cat, "product_id", "left")


def ranked_top(scores: DataFrame, n: int, floor: float | None = None) -> DataFrame:
    """Rows ranked 1..n per user among scores at or above the floor, with ``rank``."""
    s = scores if floor is None else scores.where(F.col("score") >= F.lit(floor))
    return s.withColumn("rank", F.row_number().over(rank_window())).where(F.col("rank") <= F.lit(n))


def top_n_long(scores: DataFrame, catalog: DataFrame, n: int, floor: float) -> DataFrame:
    """One row per (user, rank) for ranks 1..n, enriched, scores rounded."""
    top = ranked_top(scores, n, floor)
    return enrich_catalog(top, catalog).select(
        "user_id",
        F.col("rank").cast("int").alias("rank"),
        "product_id",
        "title",
        "price",
        round_score("score").alias("score"),
    )


def top_n_lists(
    scores: DataFrame,
    catalog: DataFrame | None,
    n: int,
    floor: float,
    updated_ms: float,
    rerank: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """One row per user present in ``scores``: the ordered top n at or above the
    floor (empty when none survive), scores rounded, and ``updated_ms``.

    ``rerank`` is the model hook: a function from the candidate scores
    (user_id, product_id, score) to re-scored candidates, applied before the cut.

    Users with nothing above the floor keep one placeholder row through the
    window so they get an empty list; the list itself is built from at most n
    rows per user.
    """
    cand = scores.select("user_id", "product_id", "score")
    if rerank is not None:
        cand = rerank(cand).select("user_id", "product_id", "score")
    kept = F.col("score") >= F.lit(floor)
    w = Window.partitionBy("user_id").orderBy(
        kept.desc(), F.col("score").desc(), F.col("product_id").asc()
    )
    top = cand.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= F.lit(n))
    top = top.withColumn("kept", F.col("score") >= F.lit(floor))
    if catalog is not None:
        top = enrich_catalog(top, catalog)
        item = F.struct(
            F.col("rank"),
            F.col("product_id"),
            F.col("title"),
            F.col("price"),
            round_score("score").alias("score"),
        )
    else:
        item = F.struct(F.col("rank"), F.col("product_id"), round_score("score").alias("score"))
    lists = top.groupBy("user_id").agg(
        F.array_sort(F.collect_list(F.when(F.col("kept"), item))).alias("_items")
    )
    if catalog is not None:
        recs = F.transform(
            "_items",
            lambda r: F.struct(
                r["product_id"].alias("product_id"),
                r["title"].alias("title"),
                r["price"].alias("price"),
                r["score"].alias("score"),
            ),
        )
    else:
        recs = F.transform(
            "_items", lambda r: F.struct(r["product_id"].alias("product_id"), r["score"].alias("score"))
        )
    return lists.select("user_id", recs.alias("recs"), F.lit(float(updated_ms)).alias("updated_ms"))


def enrich_lists(lists: DataFrame, catalog: DataFrame, recs: str = "recs") -> DataFrame:
    """Add title and price to every entry of a list of (product_id, score),
    keeping order, rounded scores and empty lists.

    The lists are exploded with their positions, joined to the catalog and
    regrouped per input row; the regrouping is keyed by a row id, so a hot
    user's many rows spread over tasks, and each group holds one short list.
    """
    others = [c for c in lists.columns if c != recs]
    keyed = lists.withColumn("_row", F.monotonically_increasing_id())
    exploded = keyed.select("_row", *others, F.posexplode_outer(recs).alias("_pos", "_rec"))
    items = exploded.select(
        "_row",
        *others,
        "_pos",
        F.col("_rec.product_id").alias("product_id"),
        F.col("_rec.score").alias("score"),
    )
    enriched = enrich_catalog(items, catalog)
    item = F.when(
        F.col("_pos").isNotNull(),
        F.struct(
            F.col("_pos"),
            F.col("product_id"),
            F.col("title"),
            F.col("price"),
            F.col("score"),
        ),
    )
    regrouped = enriched.groupBy("_row", *others).agg(F.array_sort(F.collect_list(item)).alias("_items"))
    out_recs = F.transform(
        "_items",
        lambda r: F.struct(
            r["product_id"].alias("product_id"),
            r["title"].alias("title"),
            r["price"].alias("price"),
            r["score"].alias("score"),
        ),
    )
    return regrouped.select(*others, out_recs.alias(recs))

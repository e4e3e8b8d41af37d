"""A learned re-ranker for the hook of ``ranking.top_n_lists``.

Candidates are the (user, product) pairs whose decayed score clears the floor.
A logistic regression (Spark ML, trained in parallel) predicts whether the user
engages with the product again within a label window, from:

- the long-memory score (the list's own half-life),
- a short-memory score (one hour half-life),
- the number of the user's events on the product,
- the product's popularity: its events over the past week,
- the product's price (log, 0 when unknown).

Training uses the candidates at ``train_at`` and labels from
(train_at, train_at + window]; the model then scores the candidates at serving
time. One aggregate gives all features of a (user, product) pair, and those of a
product are joined to it: no Python and no per-user grouping.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halflife.config import MS_PER_SECOND
from halflife.functions.columns import decay_factor
from halflife.session import materialize

HOUR_S = 3600.0
WEEK_MS = 7 * 86_400_000
FEATURES = ["long_score", "short_score", "user_events", "popularity", "log_price"]


@dataclass(frozen=True)
class RerankSpec:
    half_life_s: float
    floor: float
    label_window_ms: int = 86_400_000


def candidate_features(weighted: DataFrame, catalog: DataFrame, at_ms: int, spec: RerankSpec) -> DataFrame:
    """Feature rows for every pair at or above the floor at ``at_ms``."""
    past = weighted.where(F.col("arrival_ms") <= F.lit(at_ms))
    decayed = lambda half_life_s: F.sum(F.col("weight") * decay_factor(at_ms, "arrival_ms", half_life_s * MS_PER_SECOND))
    pairs = past.groupBy("user_id", "product_id").agg(
        decayed(spec.half_life_s).alias("long_score"),
        decayed(HOUR_S).alias("short_score"),
        F.count(F.lit(1)).alias("user_events"),
    )
    popular = (
        past.where(F.col("arrival_ms") > F.lit(at_ms - WEEK_MS))
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("popularity"))
    )
    price = catalog.select("product_id", F.log1p(F.coalesce(F.col("price"), F.lit(0.0))).alias("log_price"))
    feats = (
        pairs.where(F.col("long_score") >= F.lit(spec.floor))
        .join(popular, "product_id", "left")
        .join(price, "product_id", "left")
    )
    return feats.select(
        "user_id",
        "product_id",
        F.log1p("long_score").alias("long_score"),
        F.log1p("short_score").alias("short_score"),
        F.log1p(F.col("user_events").cast("double")).alias("user_events"),
        F.log1p(F.coalesce("popularity", F.lit(0)).cast("double")).alias("popularity"),
        F.coalesce("log_price", F.lit(0.0)).alias("log_price"),
    )


def train_reranker(weighted: DataFrame, catalog: DataFrame, train_at_ms: int, spec: RerankSpec) -> PipelineModel:
    """Fit the model on candidates at ``train_at_ms`` labelled by engagement in
    the following window. The fit reads its rows several times, so they are stored first."""
    feats = candidate_features(weighted, catalog, train_at_ms, spec)
    engaged = (
        weighted.where(
            (F.col("arrival_ms") > F.lit(train_at_ms))
            & (F.col("arrival_ms") <= F.lit(train_at_ms + spec.label_window_ms))
        )
        .select("user_id", "product_id")
        .distinct()
        .withColumn("label", F.lit(1.0))
    )
    data = feats.join(engaged, ["user_id", "product_id"], "left").fillna({"label": 0.0})
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
        ]
    )
    return pipeline.fit(materialize(data, "reranker-training"))


def model_rerank(
    model: PipelineModel,
    weighted: DataFrame,
    catalog: DataFrame,
    at_ms: int,
    spec: RerankSpec,
) -> Callable[[DataFrame], DataFrame]:
    """A ``rerank`` hook: the candidates' score becomes the model's probability
    of engagement (candidates the features do not cover keep score 0)."""

    def rerank(cand: DataFrame) -> DataFrame:
        feats = candidate_features(weighted, catalog, at_ms, spec)
        scored = model.transform(feats).select(
            "user_id", "product_id", vector_to_array("probability")[1].alias("p")
        )
        return cand.join(scored, ["user_id", "product_id"], "left").select(
            "user_id", "product_id", F.coalesce("p", F.lit(0.0)).alias("score")
        )

    return rerank

"""Time-decayed affinity scores per user and product.

A score is the sum of the event weights, each halved every half-life since the
event. Scores are stored lazily as (score, anchor_ms) and aged only when read.

Plans: ``affinity_scores`` is one hash aggregate on (user, product) with
map-side partial aggregation, so a hot user or product is combined before the
shuffle. Capping is ``row_number() <= k`` per user, which Spark plans as a
partial ``WindowGroupLimit`` before the exchange: at most k rows per user and
map task are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halflife.config import MS_PER_SECOND, ScoringConfig
from halflife.functions.columns import decay_factor

STATE_COLUMNS = ["user_id", "product_id", "score", "anchor_ms"]


def rank_window(user: str = "user_id") -> Window:
    """Rank within a user: unrounded score descending, then product id ascending
    (Spark compares strings by code point)."""
    return Window.partitionBy(user).orderBy(F.col("score").desc(), F.col("product_id").asc())


def affinity_scores(weighted: DataFrame, as_of_ms: int, half_life_s: float) -> DataFrame:
    """Recency-weighted score per (user, product) at ``as_of_ms`` over events at or
    before it; no floor, no cap. Input: one row per event with user_id,
    product_id, weight and arrival_ms."""
    hl = half_life_s * MS_PER_SECOND
    return (
        weighted.where(F.col("arrival_ms") <= F.lit(as_of_ms))
        .groupBy("user_id", "product_id")
        .agg(F.sum(F.col("weight") * decay_factor(as_of_ms, "arrival_ms", hl)).alias("score"))
    )


def unique_state(state: DataFrame) -> DataFrame:
    """A snapshot with repeated rows once (rows equal on (user, product) are copies)."""
    return state.dropDuplicates(["user_id", "product_id"])


def decay_state(state: DataFrame, as_of_ms: int, half_life_s: float) -> DataFrame:
    """Age every stored score to ``as_of_ms`` and re-anchor it there. A row anchored
    later keeps its score and anchor: anchors never move back."""
    hl = half_life_s * MS_PER_SECOND
    return state.select(
        "user_id",
        "product_id",
        (F.col("score") * decay_factor(as_of_ms, "anchor_ms", hl)).alias("score"),
        F.greatest(F.col("anchor_ms"), F.lit(as_of_ms).cast("long")).alias("anchor_ms"),
    )


def prune_faded(scores: DataFrame, floor: float) -> DataFrame:
    """Keep products whose unrounded score is at least the floor."""
    return scores.where(F.col("score") >= F.lit(floor))


def cap_tracked(scores: DataFrame, max_tracked: int) -> DataFrame:
    """Keep each user's ``max_tracked`` best products (rank order above)."""
    return (
        scores.withColumn("_rank", F.row_number().over(rank_window()))
        .where(F.col("_rank") <= F.lit(max_tracked))
        .drop("_rank")
    )


def anchored(scores: DataFrame, as_of_ms: int) -> DataFrame:
    return scores.select("user_id", "product_id", "score", F.lit(as_of_ms).cast("long").alias("anchor_ms"))


def bootstrap_state(weighted: DataFrame, as_of_ms: int, cfg: ScoringConfig) -> DataFrame:
    """First snapshot from the whole history: scores at ``as_of_ms``, floor, cap,
    all anchored at ``as_of_ms``."""
    s = affinity_scores(weighted, as_of_ms, cfg.half_life_s)
    return anchored(cap_tracked(prune_faded(s, cfg.floor), cfg.max_tracked), as_of_ms)


def event_contributions(weighted: DataFrame, start_ms: int | None, end_ms: int, half_life_s: float) -> DataFrame:
    """Events with start < t <= end summed per (user, product), decayed to ``end_ms``."""
    cond = F.col("arrival_ms") <= F.lit(end_ms)
    if start_ms is not None:
        cond = cond & (F.col("arrival_ms") > F.lit(start_ms))
    return affinity_scores(weighted.where(cond), end_ms, half_life_s)


def affinity_update(
    state: DataFrame | None,
    contributions: DataFrame,
    as_of_ms: int,
    cfg: ScoringConfig,
) -> DataFrame:
    """One incremental step: decay the snapshot to ``as_of_ms``, add the new
    events' contributions (already decayed to ``as_of_ms``), prune, cap and
    re-anchor. A product pruned earlier restarts from zero."""
    parts = contributions.select("user_id", "product_id", "score")
    if state is not None:
        old = decay_state(state, as_of_ms, cfg.half_life_s).select("user_id", "product_id", "score")
        parts = old.unionByName(parts)
    # Summed by user and product first: a user with very many products is spread over
    # the tasks, and each passes on no more than the cap for the ranking by user.
    summed = parts.groupBy("user_id", "product_id").agg(F.sum("score").alias("score"))
    return anchored(cap_tracked(prune_faded(summed, cfg.floor), cfg.max_tracked), as_of_ms)


def daily_contributions(weighted: DataFrame, ends_ms: list[int], half_life_s: float) -> DataFrame:
    """All steps' contributions in one pass: each event is assigned to the first
    step end at or after it and decayed to that end; one aggregate on
    (step, user, product)."""
    hl = half_life_s * MS_PER_SECOND
    step_end: Column | None = None
    for i, end in enumerate(ends_ms):
        cond = F.col("arrival_ms") <= F.lit(end)
        if i > 0:
            cond = cond & (F.col("arrival_ms") > F.lit(ends_ms[i - 1]))
        step_end = F.when(cond, F.lit(end)) if step_end is None else step_end.when(cond, F.lit(end))
    tagged = weighted.withColumn("step_end", step_end).where(F.col("step_end").isNotNull())
    return tagged.groupBy("step_end", "user_id", "product_id").agg(
        F.sum(F.col("weight") * decay_factor("step_end", "arrival_ms", hl)).alias("score")
    )


def replay_in_steps(
    weighted: DataFrame,
    start_ms: int,
    ends_ms: list[int],
    cfg: ScoringConfig,
    materialize: Callable[[DataFrame], DataFrame] | None = None,
    every: int = 10,
) -> DataFrame:
    """Rebuild a snapshot from empty by applying ``affinity_update`` once per step
    (E(d-1), E(d)].

    All steps' contributions come from one pass over the events. The steps form
    a linear plan (each state is read once, by the next step), so nothing is
    recomputed; ``materialize`` (for example writing a table) cuts the lineage
    of the contributions and of every ``every``-th state, so long replays keep
    a short plan.
    """
    contrib = daily_contributions(weighted.where(F.col("arrival_ms") > F.lit(start_ms)), ends_ms, cfg.half_life_s)
    if materialize is not None:
        contrib = materialize(contrib)
    state = None
    for i, end in enumerate(ends_ms, start=1):
        step = contrib.where(F.col("step_end") == F.lit(end)).drop("step_end")
        state = affinity_update(state, step, end, cfg)
        if materialize is not None and i % every == 0 and i < len(ends_ms):
            state = materialize(state)
    return state

"""The list a user held right after every event: an ordered fold per user.

Floor and cap make each step depend on the whole state before it. Spark does the
distribution: events are hash-partitioned and sorted by user and time, and each task streams its
rows through ``mapInPandas`` keeping one user's state, which the cap bounds to ``max_tracked``
products. So memory is bounded whatever a user's history length.

A very busy user would still be one long task. But after 64 half-lives nothing is left of an event,
so the state at any time follows from the events of the last 64 half-lives alone. Busy users'
time is cut into slices that are folded side by side, each from a warm-up before its start.
What the warm-up arrives at is then compared with where the slice before ended. Should they
differ, which takes a score that falls on the very floor, the user is folded anew in one piece.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halflife.config import ScoringConfig
from halflife.functions.columns import round_score
from halflife.session import materialize

EVENT_COLUMNS = ["topic", "partition", "offset", "user_id", "product_id", "weight", "arrival_ms"]
WARM_UP_HALF_LIVES = 64
SLICE_WARM_UPS = 8

# ``state`` is null for an event's list; 'start' and 'end' rows hold all products that a slice
# begins and ends with, by id.
_OUT_COLUMNS = ["topic", "partition", "offset", "user_id", "updated_ms", "ids", "scores", "slice", "state"]
_OUT_SCHEMA = (
    "topic STRING, partition INT, offset BIGINT, user_id STRING, updated_ms DOUBLE, "
    "ids ARRAY<STRING>, scores ARRAY<DOUBLE>, slice BIGINT, state STRING"
)


def _best(scores: dict[str, float], k: int) -> list[tuple[str, float]]:
    return heapq.nsmallest(k, scores.items(), key=lambda kv: (-kv[1], kv[0]))


def _fold(cfg: ScoringConfig, states: bool):
    hl, floor = cfg.half_life_ms, cfg.floor

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group, warming = None, False
        scores: dict[str, float] = {}
        anchor = 0

        def held(kind: str) -> tuple:
            ids = sorted(scores)
            return (None, None, None, group[0], float(anchor), ids, [scores[i] for i in ids], group[1], kind)

        for pdf in batches:
            out = []
            for topic, part, offset, user, product, weight, t, piece, warm in pdf.itertuples(index=False, name=None):
                if (user, piece) != group:
                    if states and group is not None:
                        out += [held("start")] * warming + [held("end")]
                    group, warming, scores, anchor = (user, piece), states, {}, t
                if warming and not warm:
                    out.append(held("start"))
                    warming = False
                if scores:
                    f = 0.5 ** (max(0, t - anchor) / hl)
                    scores = {k: v * f for k, v in scores.items() if v * f >= floor}
                anchor = t
                if product is not None:
                    scores[product] = scores.get(product, 0.0) + weight
                if len(scores) > cfg.max_tracked:
                    scores = dict(_best(scores, cfg.max_tracked))
                if not warm:
                    top = _best(scores, cfg.top_n)
                    out.append((topic, part, offset, user, float(t), [k for k, _ in top], [v for _, v in top], piece, None))
            # As objects: offsets beside nulls would turn into inexact floats.
            yield pd.DataFrame(out, columns=_OUT_COLUMNS, dtype=object)
        if states and group is not None:
            yield pd.DataFrame([held("start")] * warming + [held("end")], columns=_OUT_COLUMNS, dtype=object)

    return run


def _folded(events: DataFrame, cfg: ScoringConfig, partitions: int | None, slice_ms: int | None = None) -> DataFrame:
    """Lists after each event, with each user in one piece or in slices of ``slice_ms``."""
    warm_up_ms = int(WARM_UP_HALF_LIVES * cfg.half_life_ms)
    rows = events.select(*EVENT_COLUMNS)
    if slice_ms is None:
        rows = rows.withColumns({"slice": F.lit(0).cast("long"), "warm": F.lit(False)})
    else:
        # An event near the end of its slice also warms up the next one.
        own = F.floor(F.col("arrival_ms") / slice_ms)
        last = F.floor((F.col("arrival_ms") + warm_up_ms) / slice_ms)
        rows = rows.withColumn("slice", F.explode(F.sequence(own, last))).withColumn("warm", F.col("slice") > own)
    key = ("user_id", "slice")
    dealt = rows.repartition(partitions, *key) if partitions else rows.repartition(*key)
    ordered = dealt.sortWithinPartitions("user_id", "slice", "arrival_ms", "partition", "offset")
    return ordered.mapInPandas(_fold(cfg, slice_ms is not None), _OUT_SCHEMA)


def _unsteady_users(folded: DataFrame, cfg: ScoringConfig, slice_ms: int) -> DataFrame:
    """Users with a slice that doesn't start from what the slice before it ended with."""
    start = F.col("slice") * slice_ms

    def at_start(state: Column) -> Column:
        left = F.pow(F.lit(0.5), F.greatest(F.lit(0.0), start - state["updated_ms"]) / cfg.half_life_ms)
        aged = F.transform(F.arrays_zip(state["ids"].alias("id"), state["scores"].alias("score")), lambda s: F.struct(s["id"].alias("id"), (s["score"] * left).alias("score")))
        return F.coalesce(F.filter(aged, lambda s: s["score"] >= cfg.floor), F.array().cast("array<struct<id: string, score: double>>"))

    state = lambda kind: F.max(F.when(F.col("state") == kind, F.struct("updated_ms", "ids", "scores"))).alias(kind)
    slices = folded.where("state IS NOT NULL").groupBy("user_id", "slice").agg(state("start"), state("end"))
    slices = slices.withColumn("before", F.lag("end").over(Window.partitionBy("user_id").orderBy("slice")))
    mine, theirs = at_start(F.col("start")), at_start(F.col("before"))
    close = F.zip_with(mine, theirs, lambda a, b: a["id"].eqNullSafe(b["id"]) & (F.abs(a["score"] - b["score"]) <= 1e-9 * b["score"]))
    return slices.where((F.size(mine) != F.size(theirs)) | ~F.forall(close, lambda same: F.coalesce(same, F.lit(False)))).select("user_id").distinct()


def recs_history(events: DataFrame, cfg: ScoringConfig, partitions: int | None = None, busy_events: int = 10_000, store: Callable[[DataFrame, str], DataFrame] = materialize) -> DataFrame:
    """One row per event: identity, user, updated_ms = the event's arrival ms and
    the top n (product, score rounded to 4 places) right after it.

    ``events``: one row per record with user_id, product_id (may be null),
    weight, arrival_ms, topic, partition and offset. The order within a user is
    arrival ms, then bus partition, then offset. Users with more than ``busy_events`` events
    are folded in slices of time.
    """
    ev = store(events.select(*EVENT_COLUMNS).where(F.col("user_id").isNotNull()), "history-events")
    # At most 100,000 users can have more than a hundred-thousandth of all events.
    least = max(busy_events, ev.count() // 100_000)
    busy = store(ev.groupBy("user_id").count().where(F.col("count") > least).select("user_id"), "busy-users")
    if busy.isEmpty():
        found = _folded(ev, cfg, partitions)
    else:
        theirs = ev.join(F.broadcast(busy), "user_id", "left_semi")
        slice_ms = int(SLICE_WARM_UPS * WARM_UP_HALF_LIVES * cfg.half_life_ms)
        sliced = store(_folded(theirs, cfg, partitions, slice_ms), "history-slices")
        unsteady = store(_unsteady_users(sliced, cfg, slice_ms), "unsteady-users")
        found = _folded(ev.join(F.broadcast(busy), "user_id", "left_anti"), cfg, partitions).unionByName(
            sliced.where("state IS NULL").join(F.broadcast(unsteady), "user_id", "left_anti").select(*sliced.columns)
        )
        if not unsteady.isEmpty():
            found = found.unionByName(_folded(ev.join(F.broadcast(unsteady), "user_id", "left_semi"), cfg, partitions))
    return found.select(
        "topic",
        "partition",
        "offset",
        "user_id",
        "updated_ms",
        F.transform(
            F.arrays_zip("ids", "scores"),
            lambda r: F.struct(r["ids"].alias("product_id"), round_score(r["scores"]).alias("score")),
        ).alias("recs"),
    )

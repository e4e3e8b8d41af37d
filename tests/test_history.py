"""The per-event list history against a plain Python fold over the same events."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from halflife.config import ScoringConfig
from halflife.operators import history
from halflife.operators.history import recs_history
from halflife.plans import batch
from halflife.session import materialize

CFG = ScoringConfig()


def fold(events):
    out = {}
    state, anchor, user = {}, 0, None
    for e in sorted(events, key=lambda e: (e["user_id"], e["arrival_ms"], e["partition"], e["offset"])):
        if e["user_id"] != user:
            user, state, anchor = e["user_id"], {}, e["arrival_ms"]
        f = 0.5 ** ((e["arrival_ms"] - anchor) / CFG.half_life_ms)
        state = {k: v * f for k, v in state.items() if v * f >= CFG.floor}
        anchor = e["arrival_ms"]
        if e["product_id"] is not None:
            state[e["product_id"]] = state.get(e["product_id"], 0.0) + e["weight"]
        ranked = sorted(state.items(), key=lambda kv: (-kv[1], kv[0]))
        state = dict(ranked[: CFG.max_tracked])
        out[(e["partition"], e["offset"])] = [
            (k, float(Decimal(repr(v)).quantize(Decimal("0.0001"), ROUND_HALF_UP))) for k, v in ranked[: CFG.top_n]
        ]
    return out


def test_history_equals_a_sequential_fold(spark, sf0001):
    hist = batch.recs_history_per_event(spark, sf0001)
    ev = batch.decoded(spark, sf0001).where(F.col("user_id").isNotNull()).select(
        "partition", "offset", "user_id", "product_id", F.unix_millis("arrival_ts").alias("arrival_ms"),
        F.when(F.col("event_type") == "view", 1.0).when(F.col("event_type") == "search", 1.5)
        .when(F.col("event_type") == "cart", 4.0).when(F.col("event_type") == "purchase", 8.0)
        .otherwise(1.0).alias("weight"),
    )
    expected = fold([r.asDict() for r in ev.collect()])
    got = {(r.partition, r.offset): [(x.product_id, x.score) for x in r.recs] for r in hist.collect()}
    assert got.keys() == expected.keys()
    diff = [k for k in got if [p for p, _ in got[k]] != [p for p, _ in expected[k]]
            or any(abs(a - b) > 1.0001e-4 for (_, a), (_, b) in zip(got[k], expected[k]))]
    assert not diff, diff[:3]


def busy_week(spark, n: int):
    """Made-up events of one user all week long, every few seconds, and of another now and then."""
    t = F.col("id") * (604_800_000 // n) + F.pmod(F.xxhash64("id"), F.lit(5000))
    return spark.range(n).select(
        F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"),
        F.when(F.col("id") % 97 == 0, "quiet").otherwise("busy").alias("user_id"),
        F.when(F.col("id") % 11 != 0, F.concat(F.lit("P"), F.pmod(F.xxhash64("id", F.lit(1)), F.lit(80)).cast("string"))).alias("product_id"),
        F.element_at(F.array(*map(F.lit, (1.0, 1.5, 4.0, 8.0))), (F.pmod(F.xxhash64("id", F.lit(2)), F.lit(4)) + 1).cast("int")).alias("weight"),
        t.cast("long").alias("arrival_ms"),
    )


def test_a_busy_user_is_folded_in_slices_to_the_same_lists(spark):
    events, cfg = busy_week(spark, 30_000), ScoringConfig()
    whole = {r.offset: [tuple(x) for x in r.recs] for r in recs_history(events, cfg, busy_events=10**9).collect()}
    stored = []

    def store(df, purpose):
        stored.append((purpose, materialize(df, purpose)))
        return stored[-1][1]

    sliced = recs_history(events, cfg, busy_events=5_000, store=store).collect()
    assert len(sliced) == 30_000 and {r.offset: [tuple(x) for x in r.recs] for r in sliced} == whole
    tables = dict(stored)
    assert tables["history-slices"].where("state = 'end'").count() >= 10 and tables["unsteady-users"].isEmpty()


def test_slices_that_do_not_fit_are_folded_anew(spark, monkeypatch):
    # After so short a warm-up, slices start from too little.
    monkeypatch.setattr(history, "WARM_UP_HALF_LIVES", 1)
    events, cfg = busy_week(spark, 8_000), ScoringConfig()
    whole = {r.offset: r.recs for r in recs_history(events, cfg, busy_events=10**9).collect()}
    again = recs_history(events, cfg, busy_events=1_000).collect()
    assert len(again) == 8_000 and {r.offset: r.recs for r in again} == whole

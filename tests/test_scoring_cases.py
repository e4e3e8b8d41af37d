"""Worked cases of the batch operators on small hand-built inputs."""

from __future__ import annotations

from pyspark.sql import functions as F

from halflife.config import ScoringConfig
from halflife.functions.columns import event_weight, round_score
from halflife.operators import affinity as A
from halflife.operators import ranking as R
from halflife.operators.history import recs_history

CFG = ScoringConfig()


def weighted(spark, events):
    """events: (user, product, type, seconds)."""
    df = spark.createDataFrame(
        [(u, p, t, int(s * 1000)) for u, p, t, s in events],
        "user_id string, product_id string, event_type string, arrival_ms long",
    )
    return df.withColumn("weight", event_weight("event_type"))


def catalog(spark, rows):
    return spark.createDataFrame(rows, "product_id string, title string, category string, price double")


def test_weights(spark):
    types = ["view", "search", "cart", "purchase", "wishlist", None, "VIEW", " view", ""]
    df = spark.createDataFrame([(t,) for t in types], "event_type string")
    got = [r[0] for r in df.select(event_weight("event_type")).collect()]
    assert got == [1.0, 1.5, 4.0, 8.0, 1.0, 1.0, 1.0, 1.0, 1.0]


def test_decay_then_add(spark):
    w = weighted(spark, [("u", "A", "view", 0), ("u", "A", "cart", 60)])
    (row,) = A.affinity_scores(w, 60_000, 120).collect()
    assert round(row.score, 4) == 4.7071


def test_sum_without_forgetting(spark):
    w = weighted(spark, [("u", "A", "view", 0), ("u", "A", "view", 600)])
    (row,) = A.affinity_scores(w, 600_000, 120).collect()
    assert row.score == 1.03125


def test_rounding_half_away_from_zero(spark):
    df = spark.createDataFrame([(1.03125,), (-1.03125,), (0.00005,)], "x double")
    assert [r[0] for r in df.select(round_score("x")).collect()] == [1.0313, -1.0313, 0.0001]


def test_lists_rank_ties_enrich_and_keep_unknown_products(spark):
    w = weighted(spark, [("u", "B", "view", 0), ("u", "C", "view", 0), ("u", "A", "view", 0), ("u", "Z", "view", 0)])
    cat = catalog(spark, [("A", "a", "x", 1.0), ("B", "b", "x", 2.0), ("C", None, "x", None)])
    (row,) = R.top_n_lists(A.affinity_scores(w, 0, 120), cat, 10, 0.05, 0.0).collect()
    assert [(r.product_id, r.title, r.price, r.score) for r in row.recs] == [
        ("A", "a", 1.0, 1.0),
        ("B", "b", 2.0, 1.0),
        ("C", None, None, 1.0),
        ("Z", None, None, 1.0),
    ]


def test_users_with_nothing_above_the_floor_get_empty_lists(spark):
    w = weighted(spark, [("gone", "A", "view", 0), ("here", "A", "view", 3600)])
    rows = {r.user_id: r.recs for r in R.top_n_lists(A.affinity_scores(w, 3_600_000, 120), None, 10, 0.05, 0.0).collect()}
    assert rows["gone"] == []
    assert [(x.product_id, x.score) for x in rows["here"]] == [("A", 1.0)]


def test_decay_never_moves_an_anchor_back(spark):
    st = spark.createDataFrame([("u", "A", 1.0, 100_000), ("u", "B", 1.0, 0)], "user_id string, product_id string, score double, anchor_ms long")
    got = {r.product_id: (round(r.score, 4), r.anchor_ms) for r in A.decay_state(st, 40_000, 120).collect()}
    assert got == {"A": (1.0, 100_000), "B": (0.7937, 40_000)}


def test_decay_twice_equals_decay_once(spark):
    st = spark.createDataFrame([("u", "A", 3.0, 0)], "user_id string, product_id string, score double, anchor_ms long")
    twice = A.decay_state(A.decay_state(st, 50_000, 120), 170_000, 120).first().score
    once = A.decay_state(st, 170_000, 120).first().score
    assert abs(twice - once) < 1e-12


def test_prune_keeps_exactly_the_floor(spark):
    st = spark.createDataFrame([("u", "A", 0.05), ("u", "B", 0.0499999)], "user_id string, product_id string, score double")
    assert [r.product_id for r in A.prune_faded(st, 0.05).collect()] == ["A"]


def test_cap_binds_with_a_large_catalog(spark):
    w = weighted(spark, [("u", f"P{i:03d}", "purchase", 0) for i in range(60)] + [("u", "X", "view", 1)])
    state = A.bootstrap_state(w, 1000, CFG)
    kept = {r.product_id for r in state.collect()}
    assert len(kept) == 50 and "X" not in kept and "P000" in kept and "P059" not in kept


def test_history_forgets_and_caps(spark):
    rows = [("u", "A", "view", 0), ("u", "A", "view", 600), ("v", None, "view", 0)]
    rows += [("w", f"P{i:02d}", "purchase", 0) for i in range(50)] + [("w", "X", "view", 1)]
    ev = weighted(spark, rows).withColumn("topic", F.lit("t")).withColumn("partition", F.lit(0))
    ev = ev.withColumn("offset", F.monotonically_increasing_id())
    hist = {(r.user_id, r.updated_ms): r.recs for r in recs_history(ev, CFG, partitions=2).collect()}
    assert [(x.product_id, x.score) for x in hist[("u", 600_000.0)]] == [("A", 1.0)]
    assert hist[("v", 0.0)] == []
    last_w = hist[("w", 1000.0)]
    assert len(last_w) == 10 and all(x.product_id != "X" for x in last_w)

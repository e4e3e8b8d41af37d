"""Properties of the scoring rules, with generated inputs."""

from __future__ import annotations

import math

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from halflife.config import ScoringConfig
from halflife.functions.columns import event_weight
from halflife.operators import affinity as A
from halflife.streaming.scorer import AffinityProcessor
from tests.test_scorer_processor import FakeClock, FakeHandle

HL_S = 120.0
TYPES = ["view", "search", "cart", "purchase", "other", None]

events_strategy = st.lists(
    st.tuples(
        st.sampled_from(["u1", "u2", "u3"]),
        st.sampled_from(["A", "B", "C", "D"]),
        st.sampled_from(TYPES),
        st.integers(min_value=0, max_value=3_600_000),
    ),
    min_size=1,
    max_size=40,
)


@settings(max_examples=200, deadline=None)
@given(
    score=st.floats(min_value=1e-6, max_value=1e6),
    t0=st.integers(min_value=0, max_value=10**9),
    d1=st.integers(min_value=0, max_value=10**7),
    d2=st.integers(min_value=0, max_value=10**7),
)
def test_decay_composes(score, t0, d1, d2):
    hl = HL_S * 1000
    once = score * 0.5 ** ((d1 + d2) / hl)
    twice = (score * 0.5 ** (d1 / hl)) * 0.5 ** (d2 / hl)
    assert math.isclose(once, twice, rel_tol=1e-9, abs_tol=1e-300)


@settings(max_examples=200, deadline=None)
@given(scores=st.lists(st.floats(min_value=0.0, max_value=1e6), min_size=2, max_size=10), d=st.integers(0, 10**7))
def test_decay_keeps_rank_order(scores, d):
    f = 0.5 ** (d / (HL_S * 1000))
    decayed = [s * f for s in scores]
    for a, b, x, y in zip(scores, scores[1:], decayed, decayed[1:]):
        if a > b:
            assert x >= y


def _weighted(spark, events):
    df = spark.createDataFrame(events, "user_id string, product_id string, event_type string, arrival_ms long")
    return df.withColumn("weight", event_weight("event_type"))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(events=events_strategy, cuts=st.lists(st.integers(1, 3_599_999), min_size=1, max_size=3, unique=True))
def test_incremental_steps_equal_one_sum_without_floor_or_cap(spark, events, cuts):
    cfg = ScoringConfig(half_life_s=HL_S, floor=0.0, max_tracked=10**6)
    as_of = 3_600_000
    w = _weighted(spark, events)
    whole = {(r.user_id, r.product_id): r.score for r in A.affinity_scores(w, as_of, HL_S).collect()}
    ends = sorted(cuts) + [as_of]
    steps = {(r.user_id, r.product_id): r.score for r in A.replay_in_steps(w, -1, ends, cfg).collect()}
    assert whole.keys() == steps.keys()
    for k, v in whole.items():
        assert math.isclose(v, steps[k], rel_tol=1e-9, abs_tol=1e-12)


@settings(max_examples=300, deadline=None)
@given(events=events_strategy, splits=st.lists(st.integers(0, 40), max_size=5))
def test_event_clock_state_does_not_depend_on_batches(events, splits):
    cfg = ScoringConfig(half_life_s=HL_S)
    mine = [e for e in events if e[0] == "u1"] or [("u1", "A", "view", 0)]

    def run(batches):
        p = AffinityProcessor(cfg, clock="event", sweeps=False, prune_state=False)
        h = FakeHandle()
        p.init(h)
        out = None
        for b in batches:
            pdf = pd.DataFrame(
                {
                    "user_id": ["u1"] * len(b),
                    "product_id": [e[1] for e in b],
                    "weight": [cfg.weight_of(e[2]) for e in b],
                    "arrival_ms": [e[3] for e in b],
                }
            )
            out = list(p.handleInputRows(("u1",), iter([pdf]), FakeClock()))[0].iloc[0]
        ids, scores, anchor, _ = h.values["affinity"].get()
        return out["updated_ms"], dict(zip(ids, scores))

    cut = sorted({s % (len(mine) + 1) for s in splits} | {0, len(mine)})
    batches = [mine[a:b] for a, b in zip(cut, cut[1:]) if b > a]
    t1, s1 = run([mine])
    t2, s2 = run(batches)
    assert t1 == t2 and s1.keys() == s2.keys()
    for k in s1:
        assert math.isclose(s1[k], s2[k], rel_tol=1e-9, abs_tol=1e-12)

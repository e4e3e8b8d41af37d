"""The stateful processor's callbacks, driven directly with a fake state handle
and clock: the worked cases of the scoring rules, on both clocks."""

from __future__ import annotations

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import Row

from halflife.config import ScoringConfig
from halflife.streaming.packets import to_packet
from halflife.streaming.scorer import INPUT_COLUMNS, AffinityProcessor, GroupedAffinityProcessor, combined, summed


class FakeValue:
    def __init__(self):
        self.v = None

    def exists(self):
        return self.v is not None

    def get(self):
        return self.v

    def update(self, v):
        self.v = tuple(v)

    def clear(self):
        self.v = None


class FakeHandle:
    def __init__(self):
        self.values: dict[str, FakeValue] = {}
        self.timers: set[int] = set()

    def getValueState(self, name, schema):
        return self.values.setdefault(name, FakeValue())

    def registerTimer(self, t):
        self.timers.add(int(t))

    def deleteTimer(self, t):
        self.timers.discard(int(t))


class FakeClock:
    def __init__(self):
        self.proc = 0
        self.wm = 0

    def getCurrentProcessingTimeInMs(self):
        return self.proc

    def getCurrentWatermarkInMs(self):
        return self.wm


def make(clock="processing", **kw):
    p = AffinityProcessor(ScoringConfig(), clock=clock, **kw)
    h = FakeHandle()
    p.init(h)
    return p, h, FakeClock()


def rows(*events):
    """events: (product_id, event_type, arrival_ms)."""
    cfg = ScoringConfig()
    return iter(
        [
            pd.DataFrame(
                {
                    "user_id": ["u"] * len(events),
                    "product_id": [e[0] for e in events],
                    "weight": [cfg.weight_of(e[1]) for e in events],
                    "arrival_ms": [e[2] for e in events],
                }
            )
        ]
    )


def call(p, clock, at_ms, *events):
    clock.proc = at_ms
    out = list(p.handleInputRows(("u",), rows(*events), clock))
    assert len(out) == 1
    return out[0].iloc[0]


def sweep(p, h, clock):
    t = min(h.timers)
    h.timers.discard(t)
    clock.proc = t
    clock.wm = t
    return t, list(p.handleExpiredTimer(("u",), clock, None))[0].iloc[0]


def scores(row):
    return {r["product_id"]: round(r["score"], 4) for r in row["recs"]}


def test_decay_then_add():
    p, h, c = make()
    call(p, c, 0, ("A", "view", 0))
    assert scores(call(p, c, 60_000, ("A", "cart", 60_000))) == {"A": 4.7071}


def test_recency_wins():
    p, h, c = make()
    call(p, c, 0, ("A", "purchase", 0))
    out = call(p, c, 361_000, ("B", "view", 361_000))
    assert [r["product_id"] for r in out["recs"]] == ["B", "A"]
    assert scores(out) == {"B": 1.0, "A": 0.9942}


def test_floor_and_eviction_by_sweeps():
    p, h, c = make()
    call(p, c, 0, ("A", "view", 0))
    seen = {}
    while h.timers:
        t, out = sweep(p, h, c)
        seen[t] = out
    assert scores(seen[518_000]) == {"A": 0.0502}
    last = max(seen)
    assert last == 520_000 and list(seen[last]["recs"]) == []
    assert not h.values["affinity"].exists() and not h.timers


def test_forgetting_with_sweeps_restarts_from_zero():
    p, h, c = make()
    call(p, c, 0, ("A", "view", 0))
    while h.timers:
        sweep(p, h, c)
    assert scores(call(p, c, 600_000, ("A", "view", 600_000))) == {"A": 1.0}


def test_ties_rank_by_product_id():
    p, h, c = make()
    out = call(p, c, 0, ("B", "view", 0), ("C", "view", 0), ("A", "view", 0))
    assert [r["product_id"] for r in out["recs"]] == ["A", "B", "C"]


def test_cap_drops_the_newcomer():
    p, h, c = make()
    call(p, c, 0, *[(f"P{i:02d}", "purchase", 0) for i in range(50)])
    out = call(p, c, 1_000, ("X", "view", 1_000))
    ids, _, _, _ = h.values["affinity"].get()
    assert "X" not in ids and len(ids) == 50
    assert len(out["recs"]) == 10 and "X" not in scores(out)


def test_null_product_emits_empty_lists():
    p, h, c = make()
    out = call(p, c, 0, (None, "view", 0))
    assert list(out["recs"]) == []
    assert h.timers == {2000}
    _, swept = sweep(p, h, c)
    assert list(swept["recs"]) == [] and not h.values["affinity"].exists()


def test_clock_never_moves_the_anchor_back():
    p, h, c = make()
    call(p, c, 100_000, ("A", "view", 100_000))
    call(p, c, 40_000, (None, "view", 40_000))
    assert scores(call(p, c, 160_000, (None, "view", 160_000))) == {"A": 0.7071}


def test_one_pending_timer_and_overdue_replacement():
    p, h, c = make()
    for t in (0, 500, 1900):
        call(p, c, t, ("A", "view", t))
    assert h.timers == {2000}
    call(p, c, 2500, ("A", "view", 2500))
    assert h.timers == {4500}


def test_event_clock_adds_older_events_decayed():
    p, h, c = make(clock="event", sweeps=False, prune_state=False)
    call(p, c, 0, ("A", "view", 240_000))
    out = call(p, c, 0, ("A", "view", 120_000))
    assert out["updated_ms"] == 240_000.0
    assert scores(out) == {"A": 1.5}


def test_event_clock_without_pruning_keeps_faded_products_in_state():
    p, h, c = make(clock="event", sweeps=False, prune_state=False)
    call(p, c, 0, ("A", "view", 0))
    out = call(p, c, 0, ("B", "view", 1_200_000))
    assert scores(out) == {"B": 1.0}
    ids, vals, _, _ = h.values["affinity"].get()
    assert set(ids) == {"A", "B"}


def test_unknown_clock_is_rejected():
    with pytest.raises(ValueError):
        AffinityProcessor(ScoringConfig(), clock="wall")


def test_event_clock_batches_within_one_call_fold_like_one_frame():
    cfg = ScoringConfig()
    frames = [
        pd.DataFrame({"user_id": ["u"] * 2, "product_id": ["A", "B"], "weight": [1.0, 8.0], "arrival_ms": [50_000, 10_000]}),
        pd.DataFrame({"user_id": ["u"] * 2, "product_id": ["A", None], "weight": [4.0, 1.0], "arrival_ms": [200_000, 260_000]}),
    ]
    p1 = AffinityProcessor(cfg, clock="event", sweeps=False, prune_state=False)
    h1 = FakeHandle()
    p1.init(h1)
    one = list(p1.handleInputRows(("u",), iter([pd.concat(frames, ignore_index=True)]), FakeClock()))[0].iloc[0]
    p2 = AffinityProcessor(cfg, clock="event", sweeps=False, prune_state=False)
    h2 = FakeHandle()
    p2.init(h2)
    two = list(p2.handleInputRows(("u",), iter(frames), FakeClock()))[0].iloc[0]
    assert one["updated_ms"] == two["updated_ms"] == 260_000.0
    assert scores(one) == scores(two)


def test_a_user_with_few_rows_is_added_up_without_grouping(monkeypatch):
    """Grouping a frame costs more than all else in a call, and there is a call for every user."""
    def refuse(*args, **kwargs):
        raise AssertionError("a few rows were grouped by pandas")

    monkeypatch.setattr(pd.Series, "groupby", refuse)
    p, h, c = make("event")
    out = call(p, c, 0, ("A", "view", 0), ("A", "view", 120_000), (None, "view", 120_000))
    assert scores(out) == {"A": 1.5}


def test_a_user_has_one_row_in_a_slice_of_events(spark):
    """However many products a user looks at, the scorer gets a row, not a frame of rows."""
    events = [("u", "A", 1.0, 0), ("u", "A", 1.0, 120_000), ("u", "B", 8.0, 0), ("u", None, 1.0, 60_000), ("v", None, 1.0, 5)]
    frame = spark.createDataFrame(events, "user_id string, product_id string, weight double, arrival_ms long").coalesce(1)
    rows = {r.user_id: r for r in combined(frame, 120_000.0).collect()}
    assert len(rows) == 2 == combined(frame, 120_000.0).count()
    assert rows["u"].arrival_ms == 120_000 and dict(zip(rows["u"].product_ids, rows["u"].weights)) == {"A": 1.5, "B": 4.0}
    assert rows["v"].arrival_ms == 5 and rows["v"].product_ids == []
    plain = {r.user_id: dict(zip(r.product_ids, r.weights)) for r in combined(frame, None).collect()}
    assert plain == {"u": {"A": 2.0, "B": 8.0}, "v": {}}


def lists_in(rows):
    """The lists in packets, by user."""
    return {r["user_id"]: r for row in rows for r in pa.ipc.open_stream(row.lists).read_all().to_pylist()}


def test_a_group_of_users_takes_one_call_and_keeps_each_users_sweep():
    """Forty users in one group get what each gets alone, with one timer for all of them."""
    cfg, clock, h = ScoringConfig(), FakeClock(), FakeHandle()
    schema = pa.schema(list(zip(INPUT_COLUMNS, (pa.string(), pa.string(), pa.float64(), pa.int64()))))
    group = GroupedAffinityProcessor(cfg, clock="event")
    group.init(h)
    alone = {f"u{i:02d}": make("event") for i in range(40)}

    def send(events):
        """The group's events in two packets, and each user's in one frame."""
        packets = [pa.table(list(map(list, zip(*part))), schema=schema) for part in (events[::2], events[1::2])]
        rows = [Row(users=to_packet(pa.Table.from_batches([summed(p, cfg.half_life_ms)[0]]))) for p in packets]
        got = lists_in(group.handleInputRows((0,), iter(rows), clock))
        frames = pd.DataFrame(events, columns=INPUT_COLUMNS).groupby("user_id")
        return got, {u: list(alone[u][0].handleInputRows((u,), iter([f]), clock))[0].iloc[0] for u, f in frames}

    def check(got, expected):
        assert got.keys() == expected.keys()
        for user, row in expected.items():
            assert got[user]["updated_ms"] == row["updated_ms"] and scores(got[user]) == scores(row)
        pending = [t for _, theirs, _ in alone.values() for t in theirs.timers]
        assert h.timers == ({min(pending)} if pending else set())

    check(*send([(f"u{i:02d}", p, w, 1_000 * i + at) for i in range(40) for p, w, at in (("A", 1.0, 0), ("B", 4.0, 500), ("A", 1.0, 900), (None, 1.0, 950))]))
    check(*send([("u03", "C", 8.0, 4_000), ("u05", None, 1.0, 90_000), ("u05", "A", 1.0, 3_000)]))
    for now in (20_000, 21_950, 300_000, 2_000_000):
        clock.wm, expected = now, {}
        for user, (p, theirs, _) in alone.items():
            for due in [t for t in theirs.timers if t <= now]:
                theirs.timers.discard(due)
                expected[user] = list(p.handleExpiredTimer((user,), clock, None))[0].iloc[0]
        h.timers.clear()
        check(lists_in(group.handleExpiredTimer((0,), clock, None)), expected)
        assert expected and (now < 300_000) == (len(expected) < 40)
    assert h.values["affinities"].v is None

"""The versioned serving table: crashes, cleaning up, old deletes; and the store's load."""

from __future__ import annotations

import tempfile

import numpy as np
import pytest

from halflife.operators.store_load import store_load_by_minute
from halflife.sinks import serving_table as T

SCHEMA = "user_id string, recs array<struct<product_id:string,title:string,price:double,score:double>>, updated_ms double, batch_id long"


def changes(spark, rows):
    """(user, product or None for a delete, time, batch) as changelog rows."""
    return spark.createDataFrame([(u, [(p, None, None, 1.0)] if p else [], float(t), b) for u, p, t, b in rows], SCHEMA)


def content(spark, path):
    return {(r.user_id, r.recs[0].product_id if r.recs else None, r.updated_ms) for r in T.read_with_deletes(spark, path).collect()}


def new_table() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/table"


@pytest.mark.parametrize("broken", ["switch_version", "_filesystem"])
def test_a_crash_while_merging_loses_nothing(spark, monkeypatch, broken):
    path = new_table()
    T.merge_changes(spark, changes(spark, [(f"u{i}", "A", 10, 1) for i in range(20)]), path, buckets=4)
    before = content(spark, path)
    newer = changes(spark, [(f"u{i}", "B", 20, 2) for i in range(0, 20, 2)])

    def crash(*args):
        raise RuntimeError("lost the driver")

    with monkeypatch.context() as m, pytest.raises(RuntimeError):
        m.setattr(T, broken, crash)
        T.merge_changes(spark, newer, path)
    assert content(spark, path) == before
    T.merge_changes(spark, newer, path)
    assert content(spark, path) == {(f"u{i}", "A" if i % 2 else "B", 10.0 if i % 2 else 20.0) for i in range(20)}


def test_many_merges_leave_no_stray_folders(spark):
    path = new_table()
    for i in range(12):
        T.merge_changes(spark, changes(spark, [(f"u{i % 5}", "A", i, i)]), path, buckets=4)
    assert len(content(spark, path)) == 5
    # Only what the version before still names is left.
    assert len(T.unused_folders(path)) <= 1


def test_only_touched_buckets_are_written(spark):
    path = new_table()
    T.merge_changes(spark, changes(spark, [(f"u{i}", "A", 10, 1) for i in range(40)]), path, buckets=8)
    first = T._index(path)[1]["folders"]
    T.merge_changes(spark, changes(spark, [("u3", "B", 20, 2)]), path, buckets=99)
    second = T._index(path)[1]
    assert second["buckets"] == 8 and sum(first[b] != second["folders"][b] for b in first) == 1


def test_old_deletes_go_and_replays_revive_nobody(spark):
    path = new_table()
    log = [("a", "A", 10, 1), ("a", None, 20, 2), ("b", "A", 5, 1), ("c", None, 30, 3), ("c", "C", 25, 2), ("d", None, 25, 3)]
    T.merge_changes(spark, changes(spark, log), path, buckets=4)
    T.drop_old_deletes(spark, path, 25)
    left = {("b", "A", 5.0), ("c", None, 30.0), ("d", None, 25.0)}
    assert content(spark, path) == left
    T.drop_old_deletes(spark, path, 25)
    T.merge_changes(spark, changes(spark, [r for r in log if r[2] >= 25]), path)
    assert content(spark, path) == left
    assert [r.user_id for r in T.read_serving_table(spark, path).collect()] == ["b"]
    T.drop_old_deletes(spark, path, 100)
    assert content(spark, path) == {("b", "A", 5.0)}


def test_an_absent_table_is_empty(spark):
    path = new_table()
    assert T.read_serving_table(spark, path).collect() == [] and T.unused_folders(path) == []
    T.drop_old_deletes(spark, path, 5)
    T.merge_changes(spark, changes(spark, []), path)
    assert T.read_serving_table(spark, path).collect() == []


def test_live_users_are_those_of_the_store_at_each_minute(spark):
    rng = np.random.default_rng(6)
    rows = []
    for i in range(400):
        # Times on and beside full minutes, some in an order that the batches contradict.
        at = int(rng.integers(0, 40)) * 60_000 + int(rng.choice([0, 1, 999, 59_999]))
        rows.append((f"u{rng.integers(12)}", "A" if rng.random() < 0.7 else None, at, int(rng.integers(1, 9))))
    rows = list({(r[0], r[2], r[3]): r for r in rows}.values())
    log = changes(spark, rows + rows[:50])
    for r in store_load_by_minute(log, 300).collect():
        at = int(r.minute_ts.timestamp() * 1000)
        mine = [x for x in rows if at <= x[2] < at + 60_000]
        assert r.commands == sum(5 if x[1] else 1 for x in mine)
        versions = {}
        for u, p, t, b in rows:
            if t <= at + 60_000:
                versions[u] = max(versions.get(u, (0, 0, None)), (b, t, p or ""))
        assert r.live_users == sum(bool(p) and t + 300_000 > at + 60_000 for _, t, p in versions.values())
    assert store_load_by_minute(log.limit(0), 300).collect() == []

"""The store writer, the serving table and request answering."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from halflife.operators import serving as S
from halflife.sinks.serving_table import merge_changes, read_serving_table
from halflife.sources.tables import read_table
from tests.conftest import assert_same_rows, plain, rows_of_spark

RECS = "array<struct<product_id:string,title:string,price:double,score:double>>"
SCHEMA = f"user_id string, recs {RECS}, updated_ms double, batch_id long"


def changelog(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def rec(pid, score, title="t", price=1.0):
    return (pid, title, price, score)


class RecordingClient:
    """Counts pipelines and their mode; fails the flush when told to."""

    def __init__(self, log, fail_on=None):
        self.log = log
        self.fail_on = fail_on

    def pipeline(self, transaction=False):
        client = self

        class Pipe:
            def __init__(self):
                self.cmds = []

            def delete(self, *k):
                self.cmds.append(("DEL", k))

            def zadd(self, k, m):
                self.cmds.append(("ZADD", k, dict(m)))

            def hset(self, k, mapping=None):
                self.cmds.append(("HSET", k, dict(mapping)))

            def expire(self, k, s):
                self.cmds.append(("EXPIRE", k, s))

            def execute(self):
                if client.fail_on is not None and len(client.log) == client.fail_on:
                    raise ConnectionError("store unavailable")
                client.log.append((transaction, self.cmds))

        return Pipe()


def serving_row(user, scores, meta=None):
    return {"user_id": user, "key": f"recs:{{{user}}}", "meta_key": f"recs:{{{user}}}:meta", "scores": scores, "meta": meta or {}}


def test_serving_rows_meta_text(spark):
    df = changelog(spark, [("u", [rec("A", 1.5, "Lamp | big", 12500000.0), rec("B", 0.5, None, None), rec("C", 0.2, "x", 49.9)], 1.0, 1)])
    (row,) = S.serving_rows(df).collect()
    assert row.key == "recs:{u}" and row.meta_key == "recs:{u}:meta"
    assert row.meta == {"A": "Lamp | big|12500000.0", "B": "|", "C": "x|49.9"}
    assert row.scores == {"A": 1.5, "B": 0.5, "C": 0.2}


def test_merge_is_idempotent_and_split_invariant(spark):
    rows = [
        ("a", [rec("A", 2.0)], 10.0, 1),
        ("a", [rec("B", 1.0)], 20.0, 2),
        ("b", [rec("A", 1.0)], 10.0, 1),
        ("b", [], 30.0, 3),
        ("c", [rec("C", 1.0)], 40.0, 3),
        ("c", [rec("D", 1.0)], 5.0, 2),
    ]
    whole = changelog(spark, rows)
    expected = rows_of_spark(S.merged_serving(whole))
    assert {r["user_id"] for r in expected} == {"a", "c"}
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    once, split = f"{root}/once", f"{root}/split"
    merge_changes(spark, whole, once, buckets=4)
    merge_changes(spark, whole, once, buckets=4)
    for part in ([rows[5], rows[1]], [rows[0], rows[3], rows[4]], [rows[2]]):
        merge_changes(spark, changelog(spark, part), split, buckets=4)
    assert_same_rows(rows_of_spark(read_serving_table(spark, once)), expected, ["user_id"])
    assert_same_rows(rows_of_spark(read_serving_table(spark, split)), expected, ["user_id"])


def test_snapshot_after_everything_with_endless_ttl_is_the_merge(spark, sf0001):
    updates = read_table(spark, sf0001, "rec_updates").select(*S.CHANGELOG_COLUMNS)
    snap = S.snapshot_at(updates, 1e15, 1e15)
    assert_same_rows(rows_of_spark(snap), rows_of_spark(S.merged_serving(updates)), ["user_id"])


def test_compaction_keeps_the_merge(spark, sf0001):
    updates = read_table(spark, sf0001, "rec_updates").select(*S.CHANGELOG_COLUMNS)
    compact = S.compact_per_batch(updates).select(*S.CHANGELOG_COLUMNS)
    assert_same_rows(rows_of_spark(S.merged_serving(compact)), rows_of_spark(S.merged_serving(updates)), ["user_id"])


def brute_force_serve(updates, requests, ttl_ms):
    out = []
    for q in requests:
        n = 10 if q["top_n"] is None else q["top_n"]
        if q["user_id"] is None or n <= 0:
            continue
        t = q["at_ms"]
        mine = [u for u in updates if u["user_id"] == q["user_id"] and u["updated_ms"] <= t]
        if not mine:
            continue
        last = max(mine, key=lambda u: (u["batch_id"], u["updated_ms"]))
        if not last["recs"] or last["updated_ms"] + ttl_ms <= t:
            continue
        items = sorted(last["recs"], key=lambda r: (r["score"], r["product_id"]), reverse=True)[:n]
        for i, r in enumerate(items):
            title = r["title"] if r["title"] else None
            out.append({"request_id": q["request_id"], "position": i + 1, "product_id": r["product_id"], "title": title, "price": r["price"], "score": r["score"]})
    return out


def test_serving_requests_matches_brute_force_across_chunks(spark):
    # Made-up writes and requests spread over several hours, so that the
    # answer often comes from an earlier time chunk.
    hour = 3_600_000
    writes = [
        ("u", [rec("A", 2.0, "a"), rec("B", 2.0, "b|c"), rec("C", 1.0, "")], 0.5 * hour, 1),
        ("u", [rec("D", 3.0)], 1.2 * hour, 2),
        ("u", [rec("E", 3.0)], 0.9 * hour, 3),
        ("u", [], 2.5 * hour, 4),
        ("v", [rec("A", 1.0)], 3.9 * hour, 5),
        ("v", [rec("B", 1.0)], 4.1 * hour, 5),
    ]
    req_rows = [
        (1, "u", 0.6 * hour, None), (2, "u", 1.0 * hour, 2), (3, "u", 1.3 * hour, None), (4, "u", 2.0 * hour, None),
        (5, "u", 2.6 * hour, None), (6, "v", 4.2 * hour, None), (7, "v", 4.0 * hour, 0), (8, None, 4.0 * hour, None),
        (9, "v", 4.7 * hour, 1), (10, "w", 1.0 * hour, None),
    ]
    upd = changelog(spark, writes)
    req = spark.createDataFrame(
        [(i, u, int(t), n) for i, u, t, n in req_rows], "request_id long, user_id string, at long, top_n int"
    ).select("request_id", "user_id", F.timestamp_millis("at").alias("request_ts"), "top_n")
    got = rows_of_spark(S.serve_requests(req, upd, ttl_s=1800, chunk_ms=hour), ["request_id", "position", "product_id", "title", "price", "score"])
    updates = [plain(r.asDict()) for r in upd.collect()]
    requests = [{"request_id": i, "user_id": u, "at_ms": float(int(t)), "top_n": n} for i, u, t, n in req_rows]
    expected = brute_force_serve(updates, requests, 1_800_000)
    assert_same_rows(got, expected, ["request_id", "position"])
    assert {r["request_id"] for r in expected} == {1, 2, 3, 6}

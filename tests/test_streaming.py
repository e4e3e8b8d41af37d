"""Streaming jobs on small inputs: sweeps and tombstones, the event-clock
changelog against its batch definition, restarts, landing and serving."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql import functions as F

from halflife.operators import serving as S
from halflife.plans import streams as P
from halflife.plans.reference_sql import reference_queries
from halflife.sinks.event_table import land_records, new_load_id, read_events, read_quarantine
from halflife.sources.bus import BUS_RECORD_SCHEMA, RECORD_COLUMNS
from halflife.sources.tables import read_table, stream_table
from halflife.streaming import jobs as J
from tests.conftest import assert_same_rows, duck, rows_of_duck, rows_of_spark

BASE = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def work():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def record(user, product, etype, seconds, offset, partition=0):
    """A made-up click record arriving ``seconds`` after the base time."""
    value = None
    if user is not None or product is not None:
        parts = []
        if user is not None:
            parts.append(f'"user_id":"{user}"')
        if etype is not None:
            parts.append(f'"event_type":"{etype}"')
        if product is not None:
            parts.append(f'"product_id":"{product}"')
        value = ("{" + ",".join(parts) + "}").encode()
    key = user.encode() if user else None
    return (key, value, "shop-clicks", partition, offset, BASE + dt.timedelta(seconds=seconds), 0)


def write_records(spark, folder, rows):
    spark.createDataFrame(rows, BUS_RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_sweeps_evict_and_keep(spark):
    w = work()
    src = f"{w}/bus"
    # u1 views A at 0 s, u2 at 2 s, u3 purchases; the closing record (no value) at 520 s.
    write_records(spark, src, [
        record("u1", "A", "view", 0, 0),
        record("u2", "A", "view", 2, 1),
        record("u3", "B", "purchase", 2, 2),
        record("u3", "B", "purchase", 2, 2),  # redelivered copy
        record(None, None, None, 520, 3),
    ])
    recs = stream_table(spark, src, BUS_RECORD_SCHEMA).select(*RECORD_COLUMNS)
    log = P.sweep_changelog(spark, recs, w, name="sweeps_small")
    final = {r.user_id: r for r in P.final_lists(log).collect()}
    assert final["u1"].recs == [] and final["u1"].updated_ms == BASE.timestamp() * 1000 + 520_000
    assert [(x.product_id, x.score) for x in final["u2"].recs] == [("A", 0.0502)]
    assert [(x.product_id, x.score) for x in final["u3"].recs] == [("B", round(8 * 0.5 ** (518 / 120), 4))]
    assert {r.user_id for r in P.tombstones(log).collect()} == {"u1"}


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_event_clock_changelog_matches_its_definition(spark, which, request):
    tables = request.getfixturevalue(which)
    got = P.stream_affinity_updates(spark, tables)
    expected = rows_of_duck(duck(tables), reference_queries()["stream_affinity_updates"])
    assert_same_rows(rows_of_spark(got, ["user_id", "updated_ms", "recs"]), expected, ["user_id"], 1.0001e-4)


def test_restart_continues_state(spark, sf0001):
    w = work()
    src = f"{w}/bus"
    bus = read_table(spark, sf0001, "bus_records")
    cuts = bus.select(F.percentile_approx("timestamp", [0.33, 0.66])).first()[0]
    bounds = [None, *cuts, None]
    for lo, hi in zip(bounds, bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("timestamp") >= F.lit(lo))
        if hi is not None:
            cond = cond & (F.col("timestamp") < F.lit(hi))
        bus.where(cond).coalesce(1).write.mode("append").parquet(src)
        os.utime(src)  # files keep their write order

    def recs():
        return stream_table(spark, src, BUS_RECORD_SCHEMA, max_files_per_trigger=1).select(*RECORD_COLUMNS)

    P.affinity_updates(spark, recs(), w, J.Trigger(stop_after_batches=1), name="restart_small")
    log = P.affinity_updates(spark, recs(), w, J.Trigger(), name="restart_small")
    assert log.select("batch_id").distinct().count() >= 2
    expected = rows_of_duck(duck(sf0001), reference_queries()["stream_affinity_updates"])
    got = J.last_per_user(log).select("user_id", "updated_ms", "recs")
    assert_same_rows(rows_of_spark(got), expected, ["user_id"], 1.0001e-4)


def test_batch_landing_is_idempotent_and_matches_the_stream(spark, sf0001):
    w = work()
    raw = read_table(spark, sf0001, "bus_records")
    land_records(spark, raw, f"{w}/events", f"{w}/quarantine", new_load_id())
    first = read_events(spark, f"{w}/events").count()
    land_records(spark, raw.limit(500), f"{w}/events", f"{w}/quarantine", new_load_id())
    assert read_events(spark, f"{w}/events").count() == first
    from halflife.operators.events import quarantine_records

    from halflife.operators.events import decode_events

    accepted = decode_events(raw).where(F.col("user_id").isNotNull()).distinct()
    key = ["topic", "partition", "offset"]
    assert_same_rows(rows_of_spark(read_events(spark, f"{w}/events")), rows_of_spark(accepted), key)
    quarantined = rows_of_spark(read_quarantine(spark, f"{w}/quarantine"), ["topic", "partition", "offset", "reason"])
    expected = rows_of_spark(quarantine_records(raw).dropDuplicates(["topic", "partition", "offset"]), ["topic", "partition", "offset", "reason"])
    assert_same_rows(quarantined, expected, ["topic", "partition", "offset"])
    streamed = P.land_bus_stream_to_table(spark, sf0001)
    key = ["topic", "partition", "offset"]
    assert_same_rows(rows_of_spark(streamed), rows_of_spark(read_events(spark, f"{w}/events")), key)
    assert streamed.groupBy(*key).count().where("count > 1").count() == 0


def shuffled_files(spark, tables_dir: str, folder: str, n: int = 4) -> None:
    """The bus as files in no order of time, with copies of records in other files."""
    bus = read_table(spark, tables_dir, "bus_records")
    part = F.pmod(F.xxhash64("offset"), F.lit(n))
    for i in (2, 0, 3, 1):
        copies = bus.where((part == (i + 1) % n) & (F.col("offset") % 9 == 0))
        bus.where(part == i).union(copies).coalesce(1).write.mode("append").parquet(folder)


def test_late_records_and_copies_in_other_batches_count_once(spark, sf0001):
    w = work()
    shuffled_files(spark, sf0001, f"{w}/bus")

    def recs():
        return stream_table(spark, f"{w}/bus", BUS_RECORD_SCHEMA, max_files_per_trigger=1).select(*RECORD_COLUMNS)

    got = P.final_lists(P.affinity_updates(spark, recs(), w, name="late_records"))
    expected = rows_of_duck(duck(sf0001), reference_queries()["stream_affinity_updates"])
    assert_same_rows(rows_of_spark(got), expected, ["user_id"], 1.0001e-4)
    J.run(J.affinity_sums_stream(recs(), P.WEEK_END_MS, P.ONE_DAY_S).writeStream.outputMode("complete").foreachBatch(J.per_batch_folder(f"{w}/sums")), "late_sums", f"{w}/sums-checkpoint")
    log = spark.read.parquet(f"{w}/sums")
    last = log.where(F.col("batch_id") == log.agg(F.max("batch_id")).first()[0]).drop("batch_id")
    whole = P.stream_affinity_scores(spark, sf0001)
    assert_same_rows(rows_of_spark(last), rows_of_spark(whole), ["user_id", "product_id"], 1e-9)


def test_loads_of_any_kind_never_replace_each_other(spark, sf0001):
    w = work()
    raw = read_table(spark, sf0001, "bus_records")
    tables = f"{w}/events", f"{w}/quarantine"
    bad = raw.limit(4).withColumn("value", F.lit("oops").cast("binary"))
    for i in range(2):
        land_records(spark, bad.withColumn("offset", F.col("offset") + 10**9 + 100 * i), *tables, new_load_id())
    assert read_quarantine(spark, tables[1]).count() == 2 * bad.select("topic", "partition", "offset").distinct().count()
    raw.where("offset % 3 = 0").coalesce(1).write.parquet(f"{w}/a")
    raw.where("offset % 3 = 1").coalesce(1).write.parquet(f"{w}/b")
    land_records(spark, raw.where("offset % 3 = 2"), *tables, new_load_id())
    for part in "ab":
        records = stream_table(spark, f"{w}/{part}", BUS_RECORD_SCHEMA).select(*RECORD_COLUMNS)
        J.land_stream(spark, records, *tables, f"{w}/checkpoint-{part}", name=f"land_{part}")
    want = P.land_bus_batch_merge(spark, sf0001)
    assert_same_rows(rows_of_spark(read_events(spark, tables[0])), rows_of_spark(want), ["topic", "partition", "offset"])


def test_a_set_time_limit_is_an_error(spark):
    rate = spark.readStream.format("rate").load()
    with pytest.raises(TimeoutError):
        J.run(rate.writeStream.format("noop"), "endless", f"{work()}/checkpoint", J.Trigger(available_now=False, timeout_s=3))


def test_serving_stream_equals_batch_merge(spark, sf0001):
    got = P.stream_merge_serving_table(spark, sf0001)
    expected = S.merged_serving(read_table(spark, sf0001, "rec_updates"))
    assert_same_rows(rows_of_spark(got), rows_of_spark(expected), ["user_id"])


def test_changelog_stream_issues_the_batched_commands(spark, sf0001):
    got = P.stream_changelog_to_store(spark, sf0001)
    rows = S.serving_rows(S.unique_changelog(read_table(spark, sf0001, "rec_updates").select(*S.CHANGELOG_COLUMNS)))
    plan = S.store_commands(rows, 30)
    key = ["user_id", "batch_id", "updated_ms", "seq"]
    assert_same_rows(rows_of_spark(got), rows_of_spark(plan), key)


def test_synth_stream_equals_batch(spark, sf0001):
    from halflife.plans import synth

    assert_same_rows(
        rows_of_spark(P.synth_events_stream(spark, sf0001)),
        rows_of_spark(synth.synth_events_from_ticks(spark, sf0001)),
        ["value"],
    )


def test_rate_counter_drives_synthetic_traffic(spark, sf0001):
    from halflife.sources.catalog import category_index, load_catalog
    from halflife.sources.tables import rate_counter

    cat = load_catalog(read_table(spark, sf0001, "products"))
    events = J.synth_stream(rate_counter(spark, 200, 2), cat, category_index(cat))
    w = work()
    q = events.writeStream.format("parquet").option("path", f"{w}/out").option("checkpointLocation", f"{w}/ck").start()
    try:
        q.awaitTermination(8)
    finally:
        J.stop_between_batches(q)
    got = spark.read.parquet(f"{w}/out")
    assert got.count() > 0
    assert got.where(F.col("product_id").isNull() | ~F.col("user_id").startswith("user-")).count() == 0


def test_changelog_repeats_across_batches_are_written_once(spark):
    schema = "user_id string, recs array<struct<product_id:string,title:string,price:double,score:double>>, updated_ms double, batch_id long"
    w = work()
    src = f"{w}/updates"
    first = [("u", [("A", "a", 1.0, 2.0)], 1.0e12, 1), ("v", [], 1.0e12 + 5, 1)]
    second = [("u", [("A", "a", 1.0, 2.0)], 1.0e12, 1), ("u", [("B", None, None, 1.0)], 1.0e12 + 9, 2)]
    spark.createDataFrame(first, schema).coalesce(1).write.mode("append").parquet(src)
    time.sleep(1.1)
    spark.createDataFrame(second, schema).coalesce(1).write.mode("append").parquet(src)
    updates = stream_table(spark, src, spark.createDataFrame([], schema).schema, max_files_per_trigger=1)
    J.changelog_to_store(updates, f"{w}/journal", f"{w}/checkpoint", name="repeats_once")
    got = J.read_journal(spark, f"{w}/journal")
    assert got.select("batch_id").distinct().count() == 2
    dels = {(r.user_id, r.batch_id, r.updated_ms) for r in got.where("command = 'DEL'").collect()}
    assert got.where("command = 'DEL'").count() == 3 == len(dels)


def test_no_record_is_late_for_sweeps(spark, sf0001):
    """Files in no order of time give every user the lists of the whole table, but for what fades
    between sweeps, and a record without a user still fires the sweeps."""
    w = work()
    read_table(spark, sf0001, "bus_records").coalesce(1).write.parquet(f"{w}/whole")
    shuffled_files(spark, sf0001, f"{w}/shuffled")
    last = spark.read.parquet(f"{w}/whole").agg(F.max("timestamp")).first()[0]
    end = int(last.timestamp()) + 60

    def lists(name, files_per_trigger):
        time.sleep(1.1)  # the file source reads the oldest file first
        write_records(spark, f"{w}/{name}", [record(None, None, None, end - BASE.timestamp(), 10**7)])
        recs = stream_table(spark, f"{w}/{name}", BUS_RECORD_SCHEMA, files_per_trigger).select(*RECORD_COLUMNS)
        log = P.sweep_changelog(spark, recs, f"{w}/{name}-work", name=name)
        return {r.user_id: {x.product_id: x.score for x in r.recs} for r in P.final_lists(log).collect() if r.updated_ms == end * 1000 or not r.recs}

    whole, shuffled = lists("whole", None), lists("shuffled", 1)
    assert set(whole) == set(shuffled) and any(whole.values())
    for user, scores in whole.items():
        for product in scores.keys() | shuffled[user].keys():
            a, b = scores.get(product, 0.0), shuffled[user].get(product, 0.0)
            assert abs(a - b) <= 0.0528 or max(a, b) < 0.1028, (user, product, a, b)


def test_a_late_first_record_is_scored(spark):
    w = work()
    for i, rows in enumerate([[record("u1", "A", "view", 100, 0)], [record("u2", "B", "cart", 50, 1), record("u1", "A", "view", 100, 0)], [record(None, None, None, 101, 2)]]):
        write_records(spark, f"{w}/bus", rows)
        time.sleep(1.1)  # the file source reads the oldest file first
    recs = stream_table(spark, f"{w}/bus", BUS_RECORD_SCHEMA, 1).select(*RECORD_COLUMNS)
    final = {r.user_id: [(x.product_id, x.score) for x in r.recs] for r in P.final_lists(P.sweep_changelog(spark, recs, w, name="late_first")).collect()}
    assert set(final) == {"u1", "u2"} and final["u1"] == [("A", 1.0)] and final["u2"][0][0] == "B"


def small_catalog(spark):
    return spark.createDataFrame([("A", "a", "c", 1.0), ("B", "b", "c", 2.0)], "product_id string, title string, category string, price double")


def test_a_continuous_job_lands_and_scores_until_stopped(spark):
    w = work()
    write_records(spark, f"{w}/bus", [record("u1", "A", "view", 0, 0)])
    recs = stream_table(spark, f"{w}/bus", BUS_RECORD_SCHEMA).select(*RECORD_COLUMNS)
    trigger = J.Trigger(available_now=False, interval="1 second", timeout_s=120)
    queries = P.start_recommender(spark, recs, small_catalog(spark), w, trigger=trigger, name="continuous")

    def both(user):
        try:
            landed = read_events(spark, f"{w}/events").where(F.col("user_id") == user).count()
            return landed and J.read_journal(spark, f"{w}/journal").where((F.col("user_id") == user) & (F.col("command") == "ZADD")).count()
        except AnalysisException:
            return False  # nothing is written yet

    J.supervise(queries[:], trigger, lambda: both("u1") and (write_records(spark, f"{w}/bus", [record("u2", "B", "cart", 5, 1)]) or True))
    assert not any(q.isActive for q in queries)
    again = P.start_recommender(spark, recs, small_catalog(spark), w, trigger=trigger, name="continuous")
    J.supervise(again, trigger, lambda: bool(both("u2")))
    assert read_events(spark, f"{w}/events").count() == 2


def test_a_failing_query_stops_the_job_with_its_error(spark):
    w = work()
    write_records(spark, f"{w}/bus", [record("u1", "A", "view", 0, 0)])
    recs = stream_table(spark, f"{w}/bus", BUS_RECORD_SCHEMA).select(*RECORD_COLUMNS)

    def broken(batch_id):
        raise RuntimeError("store is away")

    with pytest.raises(StreamingQueryException, match="store is away"):
        P.recommender_to_store(spark, recs, small_catalog(spark), w, trigger=J.Trigger(available_now=False, timeout_s=120), name="failing", writer_factory=broken)
    assert not [q for q in spark.streams.active if q.name.startswith("failing")]


def test_traffic_runs_until_stopped(spark):
    w = work()
    q = P.start_traffic(spark, small_catalog(spark), f"{w}/topic", f"{w}/checkpoint", rows_per_second=100, partitions=2)
    J.supervise([q], J.Trigger(available_now=False, timeout_s=60), lambda: J.batches_with_input(q) >= 1)
    assert spark.read.parquet(f"{w}/topic").where("key LIKE 'user-%'").count() > 0

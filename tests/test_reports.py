"""Batch latency against a plain computation, and the reports of a real query."""

from __future__ import annotations

import math
import tempfile

import pytest

from halflife.plans import batch, streams
from halflife.sources.tables import read_table
from halflife.streaming.reports import batch_latency, reports_of


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_latency_of_each_run(spark, which, request):
    tables = request.getfixturevalue(which)
    runs = {}
    for r in read_table(spark, tables, "progress_reports").collect():
        if r.query_name == "affinity-scorer" and (r.input_rows or 0) > 0 and r.duration_ms and r.duration_ms.trigger_execution is not None:
            runs.setdefault(r.run_id, {})[r.batch_id, r.trigger_ts] = (r.input_rows, r.duration_ms.trigger_execution)
    got = {r.run_id: r for r in streams.stream_batch_latency(spark, tables).collect()}
    assert got.keys() == runs.keys() and got
    for run, reports in runs.items():
        took = sorted(t for _, t in reports.values())
        row = got[run]
        assert (row.batches, row.input_rows) == (len(took), sum(n for n, _ in reports.values()))
        assert [row.p50_ms, row.p90_ms, row.p95_ms, row.p99_ms] == [took[math.ceil(q * len(took) / 100) - 1] for q in (50, 90, 95, 99)]
        first = min(ts for _, ts in reports).timestamp()
        last = max(ts.timestamp() + t / 1000 for (_, ts), (_, t) in reports.items())
        assert row.input_rows_per_s == (pytest.approx(row.input_rows / (last - first), rel=1e-6) if last > first else None)


def test_a_query_can_log_its_own_reports(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.range(10).write.parquet(f"{folder}/in")
    query = spark.readStream.schema("id long").parquet(f"{folder}/in").writeStream.queryName("copy").format("noop")
    query = query.option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()
    log = reports_of(spark, query, 7)
    assert log.where("input_rows = 10").count() == 1
    assert batch_latency(log, "copy").first().input_rows == 10


def test_the_crawlers_best_product(spark, sf001):
    best = batch.entry_top_recs_shared(spark, sf001).where("user_id = 'user-0' AND rank = 1").first()
    assert (best.product_id, best.score) == ("87", 7.5194)

"""Every job with reference SQL gives the same rows as the SQL, at scale 0.01."""

from __future__ import annotations

import pytest

from halflife.plans import batch, serving, streams
from halflife.plans.reference_sql import KEY_CHECKS, reference_queries
from tests.conftest import assert_same_rows, duck, rows_of_duck, rows_of_spark

# Listed scores are rounded to 4 places; Spark rounds the decimal text and
# DuckDB the binary value, so a rounding tie may differ by one unit.
ROUNDED = 1.0001e-4

BATCH_JOBS = {
    "entry_top_recs_shared": (batch.entry_top_recs_shared, ["user_id", "rank"], ROUNDED),
    "weighted_events": (batch.weighted_events, ["topic", "partition", "offset"], 0.0),
    "read_bus_records": (batch.read_bus, ["topic", "partition", "offset"], 0.0),
    "quarantine_bad_records": (batch.quarantine_bad_records, ["topic", "partition", "offset"], 0.0),
    "serving_rows": (serving.serving_rows, ["user_id", "batch_id", "updated_ms", "key"], 0.0),
    "kv_sink_batched_commands": (serving.kv_sink_batched_commands, ["user_id", "batch_id", "updated_ms", "seq"], 0.0),
    "decode_bus_events": (batch.decode_bus_events, ["topic", "partition", "offset"], 0.0),
    "encode_events": (batch.encode_events, ["topic", "partition", "offset"], 0.0),
    "scorable_events": (batch.scorable_events, ["topic", "partition", "offset"], 0.0),
    "land_bus_batch_merge": (streams.land_bus_batch_merge, ["topic", "partition", "offset"], 0.0),
    "affinity_scores": (batch.affinity_scores, ["user_id", "product_id"], 0.0),
    "bus_quality_summary": (batch.bus_quality_summary, ["outcome"], 0.0),
    "load_catalog": (batch.load_catalog_job, ["product_id"], 0.0),
    "catalog_conflicts": (batch.catalog_quarantine, ["product_id", "title", "category", "price"], 0.0),
    "category_index": (batch.category_index_job, ["category"], 0.0),
    "decay_state_to_time": (batch.decay_state_to_time, ["user_id", "product_id"], 0.0),
    "prune_faded_state": (batch.prune_faded_state, ["user_id", "product_id"], 0.0),
    "cap_tracked_products": (batch.cap_tracked_products, ["user_id", "product_id"], 0.0),
    "enrich_ranked_with_catalog": (batch.enrich_ranked_with_catalog, ["user_id", "product_id"], 0.0),
    "affinity_incremental_update": (batch.affinity_incremental_update, ["user_id", "product_id"], 0.0),
    "bootstrap_affinity_state": (batch.bootstrap_affinity_state, ["user_id", "product_id"], 0.0),
    "affinity_replay_in_batches": (batch.affinity_replay_in_batches, ["user_id", "product_id"], 0.0),
    "top_n_rec_lists": (batch.top_n_rec_lists, ["user_id"], ROUNDED),
    "batch_top_recs": (batch.batch_top_recs, ["user_id", "rank"], ROUNDED),
    "state_top_n_lists": (batch.state_top_n_lists, ["user_id"], ROUNDED),
    "merge_recs_into_serving_table": (serving.merge_recs_into_serving_table, ["user_id"], 0.0),
    "similar_products": (batch.similar_products, ["product_id", "rank"], 0.0),
    "store_load_by_minute": (serving.store_load_by_minute, ["minute_ts"], 0.0),
    "serving_table_compaction": (serving.serving_table_compaction, ["user_id"], 0.0),
    "half_life_backtest": (batch.half_life_backtest, ["half_life_s", "cut_ts"], 0.0),
    "compact_rec_updates_per_batch": (serving.compact_rec_updates_per_batch, ["user_id", "batch_id"], 0.0),
    "serving_snapshot_at": (serving.serving_snapshot_at, ["user_id"], 0.0),
    "serve_recs_for_requests": (serving.serve_recs_for_requests, ["request_id", "position"], 0.0),
}


def test_every_batch_job_with_sql_is_checked():
    assert set(BATCH_JOBS) <= set(reference_queries())


@pytest.mark.parametrize("name", sorted(BATCH_JOBS))
def test_job_matches_reference_sql(spark, sf001, name):
    job, key, tol = BATCH_JOBS[name]
    df = job(spark, sf001)
    expected = rows_of_duck(duck(sf001), reference_queries()[name])
    actual = rows_of_spark(df, list(expected[0].keys()) if expected else None)
    assert_same_rows(actual, expected, key, tol)


@pytest.mark.parametrize(
    "name,job",
    [("scorable_events", batch.scorable_events), ("quarantine_bad_records", batch.quarantine_bad_records)],
)
def test_keys_match_reference_sql(spark, sf001, name, job):
    expected = rows_of_duck(duck(sf001), KEY_CHECKS[name])
    cols = list(expected[0].keys())
    assert_same_rows(rows_of_spark(job(spark, sf001), cols), expected, ["topic", "partition", "offset"])


@pytest.mark.parametrize("name", sorted(BATCH_JOBS))
def test_odd_tables(spark, odd, name):
    """The small copy with nulls, repeated rows and repeated keys."""
    job, key, tol = BATCH_JOBS[name]
    expected = rows_of_duck(duck(odd), reference_queries()[name])
    actual = rows_of_spark(job(spark, odd), list(expected[0].keys()) if expected else None)
    assert_same_rows(actual, expected, key, tol)

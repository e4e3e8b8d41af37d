"""Jobs over the recommendation changelog and page-render requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from halflife.operators import serving as S
from halflife.operators.store_load import store_load_by_minute as store_load
from halflife.session import new_work_dir
from halflife.sinks.kv import JOURNAL_SCHEMA, StoreWriter, journal_factory
from halflife.sinks.serving_table import drop_old_deletes, merge_changes, read_serving_table, read_with_deletes
from halflife.sources.tables import read_table

SNAPSHOT_AT_MS = 1772712000000  # 2026-03-05T12:00:00Z
SNAPSHOT_TTL_S = 1800
SERVE_TTL_S = 1800
STORE_TTL_S = 30
LOAD_TTL_S = 1800
REPLAY_WINDOW_MS = 86_400_000
WEEK_END_MS = 1773014400000  # 2026-03-09T00:00:00Z

COMMAND_COLUMNS = ["user_id", "batch_id", "updated_ms", "seq", "command", "target_keys", "scores", "meta", "ttl_s"]


def changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "rec_updates").select(*S.CHANGELOG_COLUMNS)


def merge_recs_into_serving_table(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Apply the whole changelog to a serving table (empty at first) and read it back."""
    path = path or new_work_dir(spark, "serving-table")
    merge_changes(spark, changelog(spark, tables_dir), path)
    return read_serving_table(spark, path)


def compact_rec_updates_per_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.compact_per_batch(changelog(spark, tables_dir))


def serving_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.serving_rows(S.unique_changelog(changelog(spark, tables_dir)))


def serving_snapshot_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.snapshot_at(changelog(spark, tables_dir), SNAPSHOT_AT_MS, SNAPSHOT_TTL_S)


def serve_recs_for_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    requests = read_table(spark, tables_dir, "rec_requests")
    return S.serve_requests(requests, changelog(spark, tables_dir), SERVE_TTL_S)


def journalled_commands(spark: SparkSession, tables_dir: str, mode: str) -> DataFrame:
    """Write the changelog with ``StoreWriter`` to a journal of commands, and read that."""
    folder = new_work_dir(spark, f"{mode}-journal")
    writer = StoreWriter(journal_factory(folder, 0), mode=mode, ttl_s=STORE_TTL_S)
    writer.write(S.serving_rows(S.unique_changelog(changelog(spark, tables_dir))))
    return spark.read.schema(JOURNAL_SCHEMA).json(folder)


def kv_sink_batched_commands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The commands that reach the store in pipelines of up to 1,000 rows."""
    return journalled_commands(spark, tables_dir, "batched").select(*COMMAND_COLUMNS)


def kv_sink_atomic_commands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The commands that reach the store with one transaction per row."""
    return journalled_commands(spark, tables_dir, "atomic").select(*COMMAND_COLUMNS, "txn")


def store_load_by_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commands and live users of the store by the minute, with lists that live half an hour."""
    return store_load(changelog(spark, tables_dir), LOAD_TTL_S)


def serving_table_compaction(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Bring the serving table up to date, then drop its deletes from before the longest replay."""
    path = path or new_work_dir(spark, "serving-table")
    merge_changes(spark, changelog(spark, tables_dir), path)
    drop_old_deletes(spark, path, WEEK_END_MS - REPLAY_WINDOW_MS)
    return read_with_deletes(spark, path)

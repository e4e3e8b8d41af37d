"""Streaming jobs over the tables of a folder.

The bus and the changelog are read as file streams standing in for the topic
(``sources.bus.stream_bus_records`` takes Kafka options just as well). Work
folders (checkpoints, output tables, journals) go under the session's
checkpoint root. Each job runs to the end of the available input and returns
its final result as a DataFrame read back from what it wrote.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from halflife.config import CLICK_TOPIC, ScoringConfig
from halflife.operators import serving as S
from halflife.operators.events import encode_events
from halflife.session import new_work_dir
from halflife.sinks.event_table import land_records, new_load_id, read_events
from halflife.sinks.kv import StoreWriter
from halflife.sinks.serving_table import read_serving_table
from halflife.sources.bus import read_bus_records, stream_bus_records
from halflife.sources.catalog import category_index, load_catalog
from halflife.sources.tables import rate_counter, read_table, stream_table, table_path
from halflife.streaming import jobs as J
from halflife.streaming.reports import batch_latency

WEEK_END_MS = 1773014400000  # 2026-03-09T00:00:00Z
ONE_DAY_S = 86400.0
STORE_TTL_S = 30
MINUTE_SCORER = ScoringConfig()  # half-life 120 s, floor 0.05, cap 50, top 10, 2 s sweeps


def bus_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return stream_bus_records(spark, table_path(tables_dir, "bus_records"), max_files_per_trigger)


def _catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_catalog(read_table(spark, tables_dir, "products"))


# --- scorer ----------------------------------------------------------------------------

def affinity_updates(
    spark: SparkSession,
    records: DataFrame,
    work: str,
    trigger: J.Trigger = J.Trigger(),
    name: str = "stream_affinity_updates",
) -> DataFrame:
    """Event-clock scorer without sweeps or pruning inside state (the floor
    applies to what is emitted); returns the changelog written so far."""
    log = J.scored_changelog(records, MINUTE_SCORER, clock="event", sweeps=False, prune_state=False)
    J.write_changelog(log, f"{work}/changelog", f"{work}/checkpoint", name, trigger)
    return J.read_changelog(spark, f"{work}/changelog")


def stream_affinity_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = new_work_dir(spark, "affinity-updates")
    log = affinity_updates(spark, bus_stream(spark, tables_dir), work)
    return J.last_per_user(log).select("user_id", "updated_ms", "recs")


def stream_enriched_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scorer's changelog enriched with titles and prices inside each micro-batch."""
    work = new_work_dir(spark, "enriched-changelog")
    log = J.scored_changelog(
        bus_stream(spark, tables_dir), MINUTE_SCORER, clock="event", sweeps=False, prune_state=False
    )
    J.write_changelog(
        log, f"{work}/changelog", f"{work}/checkpoint", "stream_enriched_changelog",
        transform=J.enrich_batch(_catalog(spark, tables_dir)),
    )
    return J.last_per_user(J.read_changelog(spark, f"{work}/changelog")).select("user_id", "updated_ms", "recs")


def sweep_changelog(
    spark: SparkSession,
    records: DataFrame,
    work: str,
    trigger: J.Trigger = J.Trigger(),
    name: str = "stream_sweep",
) -> DataFrame:
    """Event-clock scorer with floor, cap and one sweep timer per user; the
    watermark (arrival time, no delay) drives the sweeps."""
    log = J.scored_changelog(records, MINUTE_SCORER, clock="event", sweeps=True, prune_state=True)
    J.write_changelog(log, f"{work}/changelog", f"{work}/checkpoint", name, trigger)
    return J.read_changelog(spark, f"{work}/changelog")


def final_lists(changelog: DataFrame) -> DataFrame:
    return J.last_per_user(changelog).select("user_id", "updated_ms", "recs")


def tombstones(changelog: DataFrame) -> DataFrame:
    """Users whose final emitted list is empty."""
    return final_lists(changelog).where(F.size("recs") == 0).select("user_id", "updated_ms")


def start_recommender(
    spark: SparkSession,
    records: DataFrame,
    catalog: DataFrame,
    work: str,
    clock: str = "event",
    trigger: J.Trigger = J.Trigger(),
    name: str = "clickstream_to_store",
    writer_factory: Callable[[int], StoreWriter] | None = None,
) -> list[StreamingQuery]:
    """Start the whole job: a query that scores the bus stream, with sweeps, enriches the lists
    from the catalog and writes them to the store in batches with a 30 s TTL, and one beside it
    that lands the decoded events and the quarantined records as tables. Without a
    ``writer_factory`` the store's commands go to a journal at ``work/journal``."""
    log = J.scored_changelog(records, MINUTE_SCORER, clock=clock, include_unscorable=clock == "processing")
    store = J.store_writer_batch(catalog, f"{work}/journal", f"{work}/changelog", writer_factory)
    landing = J.landing(spark, records, f"{work}/events", f"{work}/quarantine", f"{work}/landing-checkpoint")
    scoring = J.start(log.writeStream.outputMode("update").foreachBatch(store), name, f"{work}/checkpoint", trigger)
    try:
        return [scoring, J.start(landing, f"{name}_landing", f"{work}/landing-checkpoint", trigger)]
    except Exception:
        scoring.stop()
        raise


def recommender_to_store(
    spark: SparkSession,
    records: DataFrame,
    catalog: DataFrame,
    work: str,
    clock: str = "event",
    trigger: J.Trigger = J.Trigger(),
    name: str = "clickstream_to_store",
    writer_factory: Callable[[int], StoreWriter] | None = None,
) -> None:
    """Run the whole job (see ``start_recommender``): to the end of the available input, or with
    an interval until one of its queries is stopped. If one fails, both stop, with its error."""
    J.supervise(start_recommender(spark, records, catalog, work, clock, trigger, name, writer_factory), trigger)


def processing_clock_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scorer as it runs in production: processing-time clock, per-call
    decay, prune and cap, 2 s sweeps, emitting on input and on timers. Runs
    until the input is consumed and a few sweeps have fired."""
    work, trigger = new_work_dir(spark, "processing-clock"), J.Trigger(available_now=False)
    log = J.scored_changelog(bus_stream(spark, tables_dir), MINUTE_SCORER, clock="processing", include_unscorable=True)
    writer = log.writeStream.outputMode("update").foreachBatch(J.per_batch_folder(f"{work}/changelog"))
    queries = [J.start(writer, "stream_processing_clock", f"{work}/checkpoint", trigger)]
    J.supervise(queries, trigger, J.consumed(queries))
    return J.read_changelog(spark, f"{work}/changelog").select("user_id", "updated_ms", "recs", "batch_id")


def clickstream_to_store_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole job on the processing clock: landing and quarantine, stateful
    scoring with sweeps, enrichment and batched store writes. Returns the
    store's content when the run stops (live keys by the 30 s TTL)."""
    work, trigger = new_work_dir(spark, "to-store-processing"), J.Trigger(available_now=False)
    queries = start_recommender(spark, bus_stream(spark, tables_dir), _catalog(spark, tables_dir), work, "processing", trigger)
    J.supervise(queries, trigger, J.consumed(queries))
    return J.store_at(J.read_journal(spark, f"{work}/journal"), time.time() * 1000.0, STORE_TTL_S)


# --- landing -----------------------------------------------------------------------------

def land_bus_stream_to_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = new_work_dir(spark, "landing-stream")
    J.land_stream(spark, bus_stream(spark, tables_dir), f"{work}/events", f"{work}/quarantine", f"{work}/checkpoint")
    return read_events(spark, f"{work}/events")


def land_bus_batch_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch landing by merge on record identity."""
    work = new_work_dir(spark, "landing-batch")
    records = read_table(spark, tables_dir, "bus_records")
    land_records(spark, records, f"{work}/events", f"{work}/quarantine", new_load_id())
    return read_events(spark, f"{work}/events")


# --- streaming aggregate -------------------------------------------------------------------

def stream_affinity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decayed sums toward the end of the week as an update-mode streaming
    aggregate; the latest row per pair is the final result."""
    work = new_work_dir(spark, "affinity-sums")
    sums = J.affinity_sums_stream(bus_stream(spark, tables_dir), WEEK_END_MS, ONE_DAY_S)
    writer = sums.writeStream.outputMode("update").foreachBatch(J.per_batch_folder(f"{work}/changelog"))
    J.run(writer, "stream_affinity_scores", f"{work}/checkpoint")
    log = spark.read.parquet(f"{work}/changelog")
    last = log.groupBy("user_id", "product_id").agg(F.max(F.struct("batch_id", "score")).alias("_v"))
    return last.select("user_id", "product_id", F.col("_v.score").alias("score"))


# --- changelog -------------------------------------------------------------------------------

def changelog_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    schema = read_table(spark, tables_dir, "rec_updates").schema
    return stream_table(spark, table_path(tables_dir, "rec_updates"), schema, max_files_per_trigger).select(
        *S.CHANGELOG_COLUMNS
    )


def stream_merge_serving_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = new_work_dir(spark, "serving-stream")
    J.merge_serving_stream(spark, changelog_stream(spark, tables_dir), f"{work}/table", f"{work}/checkpoint")
    return read_serving_table(spark, f"{work}/table")


def stream_changelog_to_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = new_work_dir(spark, "changelog-store")
    J.changelog_to_store(changelog_stream(spark, tables_dir), f"{work}/journal", f"{work}/checkpoint")
    return J.read_journal(spark, f"{work}/journal").select(
        "user_id", "batch_id", "updated_ms", "seq", "command", "target_keys", "scores", "meta", "ttl_s"
    )


# --- synthetic traffic and publishing ----------------------------------------------------------

def ticks_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    schema = read_table(spark, tables_dir, "ticks").schema
    return stream_table(spark, table_path(tables_dir, "ticks"), schema, max_files_per_trigger)


def synth_events_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = new_work_dir(spark, "synth-stream")
    cat = _catalog(spark, tables_dir)
    events = J.synth_stream(ticks_stream(spark, tables_dir), cat, category_index(cat))
    writer = events.writeStream.format("parquet").option("path", f"{work}/events").outputMode("append")
    J.run(writer, "synth_events_stream", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/events")


def mock_traffic_to_bus(spark: SparkSession, tables_dir: str, target: str | dict | None = None) -> DataFrame:
    """The traffic producer: counter stream to keyed JSON click records on the bus.
    Without Kafka options the topic is a gzip Parquet folder that also carries the
    counter; on Kafka, where a record has no place for it, ``value`` is the offset."""
    work = new_work_dir(spark, "mock-traffic")
    cat = _catalog(spark, tables_dir)
    events = J.synth_stream(ticks_stream(spark, tables_dir), cat, category_index(cat))
    out = target or f"{work}/topic"
    J.to_bus(J.encoded_traffic(events), out, f"{work}/checkpoint", "mock_traffic_to_bus", CLICK_TOPIC)
    if isinstance(out, dict):
        return read_bus_records(spark, out).select(F.col("offset").alias("value"), F.col("key").cast("string"), F.col("value").cast("string").alias("record"))
    return spark.read.parquet(out).select(F.col("counter").alias("value"), "key", F.col("value").alias("record"))


def start_traffic(
    spark: SparkSession, catalog: DataFrame, target: str | dict[str, str], checkpoint: str, rows_per_second: int = 1000, partitions: int = 16
) -> StreamingQuery:
    """Start sending synthetic clicks to the bus (Kafka options, or a folder standing in for the
    topic) at a steady rate, until the returned query is stopped."""
    events = J.synth_stream(rate_counter(spark, rows_per_second, partitions), catalog, category_index(catalog))
    writer = J.bus_writer(J.encoded_traffic(events), target, CLICK_TOPIC)
    return J.start(writer, "synthetic_traffic", checkpoint, J.Trigger(available_now=False))


def publish_events_to_bus(spark: SparkSession, tables_dir: str, target: str | dict | None = None) -> DataFrame:
    """Re-publish decoded click events (with a user) as keyed records."""
    work = new_work_dir(spark, "publish")
    events = J.unique_events(bus_stream(spark, tables_dir)).where(F.col("user_id").isNotNull())
    out = target or f"{work}/topic"
    J.to_bus(encode_events(events).select("key", "value"), out, f"{work}/checkpoint", "publish_events_to_bus", CLICK_TOPIC)
    if isinstance(out, dict):
        return read_bus_records(spark, out).select(F.col("key").cast("string"), F.col("value").cast("string"))
    return spark.read.parquet(out).select("key", "value")


# --- monitoring ----------------------------------------------------------------------------------

def stream_batch_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long the scorer's micro-batches took, for each of its runs."""
    return batch_latency(read_table(spark, tables_dir, "progress_reports"), "affinity-scorer")

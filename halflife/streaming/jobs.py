"""Streaming jobs.

Every job is a named query with a checkpoint under its work folder, so it can
stop and resume: offsets, state and the sink's progress are restored from the
checkpoint. Sinks that are not transactional are written per micro-batch with
``foreachBatch`` into folders keyed by the batch id and overwritten on replay,
so a replayed batch replaces its own output.

``run`` drives a query to the end of the available input (``availableNow``)
and waits for it; with an interval the query runs until it is stopped. ``supervise`` does so
for several queries that make up one job. A job has no time limit unless the caller sets
one, and then reaching it is an error.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from halflife.config import ScoringConfig
from halflife.functions.columns import event_weight, round_score
from halflife.operators import events as E
from halflife.operators import serving as S
from halflife.operators import synth as Y
from halflife.operators.ranking import enrich_lists
from halflife.sinks.event_table import land_records
from halflife.sinks.kv import JOURNAL_SCHEMA, StoreWriter, journal_factory
from halflife.sinks.serving_table import merge_changes
from halflife.sources.bus import IDENTITY, sink_options
from halflife.streaming.deliveries import first_deliveries
from halflife.streaming.scorer import score_stream

@dataclass(frozen=True)
class Trigger:
    """How a job runs: to the end of available input, or on an interval until
    stopped. ``stop_after_batches`` stops a run early (for a planned restart)."""

    available_now: bool = True
    interval: str | None = None
    stop_after_batches: int | None = None
    timeout_s: float | None = None


def stop_between_batches(q: StreamingQuery, wait_s: float = 5.0) -> None:
    """Stop a query once its current trigger has finished, waiting at most
    ``wait_s``; a stop inside a batch is safe (the batch is redone on restart)."""
    deadline = time.time() + wait_s
    while q.isActive and q.status.get("isTriggerActive", False) and time.time() < deadline:
        time.sleep(0.05)
    q.stop()


def start(writer: DataStreamWriter, name: str, checkpoint: str, trigger: Trigger = Trigger()) -> StreamingQuery:
    """Start a named, checkpointed query without waiting for it."""
    w = writer.queryName(name).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if trigger.available_now else w.trigger(processingTime=trigger.interval or "1 second")).start()


def batches_with_input(q: StreamingQuery) -> int:
    return len([p for p in q.recentProgress if p.get("numInputRows", 0) > 0])


def supervise(queries: list[StreamingQuery], trigger: Trigger = Trigger(), done: Callable[[], bool] = lambda: False) -> None:
    """Wait for queries that do one job together.

    With an interval they run side by side until one is stopped or ``done`` says so; over available
    input, until all have ended. Whatever ends the wait, no query is left running. The error of
    one that fails, or of a passed time limit, is raised.
    """
    deadline = time.time() + (trigger.timeout_s if trigger.timeout_s is not None else float("inf"))
    try:
        while not done():
            running = [q for q in queries if q.isActive]
            failed = next((e for e in (q.exception() for q in queries if q not in running) if e is not None), None)
            if failed is not None:
                raise failed
            if not running or (len(running) < len(queries) and not trigger.available_now):
                return
            if time.time() > deadline:
                raise TimeoutError(f"{', '.join(q.name for q in running)} did not finish in {trigger.timeout_s} s")
            running[0].awaitTermination(0.2)
    finally:
        for q in queries:
            if q.isActive:
                stop_between_batches(q)
    for q in queries:
        if q.exception() is not None:
            raise q.exception()


def run(writer: DataStreamWriter, name: str, checkpoint: str, trigger: Trigger = Trigger()) -> StreamingQuery:
    """Start a named, checkpointed query and wait for it as ``trigger`` says."""
    q = start(writer, name, checkpoint, trigger)
    most = trigger.stop_after_batches
    supervise([q], trigger, lambda: most is not None and batches_with_input(q) >= most)
    return q


def consumed(queries: list[StreamingQuery], settle_s: float = 6.0) -> Callable[[], bool]:
    """True once all queries have read their input, and ``settle_s`` seconds more for timers to fire.
    A processing-clock query with live timers never becomes idle by itself. Lists that would
    fade later than that are left as they then are."""
    since: list[float] = []

    def done() -> bool:
        if not since and all(batches_with_input(q) and not q.status.get("isDataAvailable", True) for q in queries):
            since.append(time.time())
        return bool(since) and time.time() - since[0] >= settle_s

    return done


def per_batch_folder(path: str, fn: Callable[[DataFrame, int], DataFrame | None] | None = None):
    """A foreachBatch function that writes each batch to ``path/batch_id=<id>``,
    replacing the folder when a batch is replayed."""

    def write(batch: DataFrame, batch_id: int) -> None:
        out = fn(batch, batch_id) if fn is not None else batch
        if out is not None:
            out.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


# --- bus to events ---------------------------------------------------------------------

def unique_events(records: DataFrame, *columns: str) -> DataFrame:
    """Decoded events (or ``columns`` of them) without redelivered copies, across micro-batches
    and restarts. However late a record or its copy comes, it counts exactly once. Records are
    decoded first, so payloads are not shuffled."""
    decoded = E.decode_events(records)
    return first_deliveries(decoded.select(*IDENTITY, *columns) if columns else decoded)


def weighted_stream(
    records: DataFrame, cfg: ScoringConfig, include_unscorable: bool = False, clocked: bool = False
) -> DataFrame:
    """Unique, weighted events (user_id, product_id, weight, arrival_ms) of users, with those
    without a product if wanted.

    ``clocked`` puts a watermark on the arrival time, the clock of sweep timers. It stands
    behind the removal of copies, and nothing after it looks at the time, so it drops no record.
    """
    events = unique_events(records, "user_id", "product_id", "event_type", "arrival_ts")
    wanted = F.col("user_id").isNotNull() & (F.lit(include_unscorable) | F.col("product_id").isNotNull())
    if clocked:
        events = events.withWatermark("arrival_ts", "0 seconds")
        # A condition on the arrival time stays above the watermark: records without a user
        # move the clock too.
        wanted = F.when(F.col("arrival_ts").isNotNull(), wanted)
    return events.where(wanted).select(
        "user_id",
        "product_id",
        event_weight("event_type", cfg.weights, cfg.default_weight).alias("weight"),
        F.unix_millis("arrival_ts").alias("arrival_ms"),
    )


def rounded(changelog: DataFrame) -> DataFrame:
    return changelog.withColumn(
        "recs",
        F.transform("recs", lambda r: F.struct(r["product_id"].alias("product_id"), round_score(r["score"]).alias("score"))),
    )


# --- scorer jobs -------------------------------------------------------------------------

def scored_changelog(
    records: DataFrame,
    cfg: ScoringConfig,
    clock: str = "event",
    sweeps: bool = True,
    prune_state: bool = True,
    include_unscorable: bool = False,
) -> DataFrame:
    """Bus record stream to the scorer's changelog (rounded scores).

    On the event clock, the watermark on arrival time drives the sweep timers.
    """
    ev = weighted_stream(records, cfg, include_unscorable, clocked=clock == "event" and sweeps)
    return rounded(score_stream(ev, cfg, clock=clock, sweeps=sweeps, prune_state=prune_state))


def write_changelog(
    changelog: DataFrame,
    out_path: str,
    checkpoint: str,
    name: str,
    trigger: Trigger = Trigger(),
    transform: Callable[[DataFrame, int], DataFrame] | None = None,
) -> StreamingQuery:
    """Write the scorer's changelog per micro-batch into folders keyed by the
    batch id (read back with a ``batch_id`` column), optionally transformed."""
    writer = changelog.writeStream.outputMode("update").foreachBatch(per_batch_folder(out_path, transform))
    return run(writer, name, checkpoint, trigger)


def read_changelog(spark: SparkSession, out_path: str) -> DataFrame:
    """The written changelog with its ``batch_id``."""
    return spark.read.parquet(out_path)


def last_per_user(changelog: DataFrame) -> DataFrame:
    """Each user's last emitted row, by (batch id, updated_ms)."""
    cols = [c for c in changelog.columns if c not in ("user_id", "batch_id", "updated_ms")]
    v = F.struct(F.col("batch_id"), F.col("updated_ms"), *[F.col(c) for c in cols])
    last = changelog.groupBy("user_id").agg(F.max(v).alias("_v"))
    return last.select("user_id", F.col("_v.updated_ms").alias("updated_ms"), *[F.col(f"_v.{c}").alias(c) for c in cols])


def enrich_batch(catalog: DataFrame) -> Callable[[DataFrame, int], DataFrame]:
    """Per micro-batch enrichment of the scorer's lists; empty lists pass through."""

    def fn(batch: DataFrame, batch_id: int) -> DataFrame:
        return enrich_lists(batch.select("user_id", "updated_ms", "recs"), catalog)

    return fn


def store_writer_batch(
    catalog: DataFrame,
    journal_folder: str,
    changelog_folder: str,
    writer_factory: Callable[[int], StoreWriter] | None = None,
) -> Callable[[DataFrame, int], None]:
    """Per micro-batch: enrich the lists, keep them as a changelog, and write each
    user's rows to the store in version order."""

    def fn(batch: DataFrame, batch_id: int) -> None:
        enriched = enrich_lists(batch.select("user_id", "updated_ms", "recs"), catalog).withColumn(
            "batch_id", F.lit(batch_id).cast("long")
        )
        enriched = enriched.persist()
        try:
            enriched.write.mode("overwrite").parquet(f"{changelog_folder}/batch_id={batch_id}")
            rows = S.serving_rows(enriched.select(*S.CHANGELOG_COLUMNS))
            writer = writer_factory(batch_id) if writer_factory else StoreWriter(journal_factory(journal_folder, batch_id))
            writer.write(rows)
        finally:
            enriched.unpersist()

    return fn


def read_journal(spark: SparkSession, journal_folder: str) -> DataFrame:
    return spark.read.schema(JOURNAL_SCHEMA).json(journal_folder)


def store_at(journal: DataFrame, at_ms: float, ttl_s: float) -> DataFrame:
    """The store's content at ``at_ms`` from a command journal: each user's last
    replacement wins; a DEL-only replacement deletes; keys expire after the TTL."""
    per_row = journal.groupBy("user_id", "batch_id", "updated_ms").agg(
        F.max(F.when(F.col("command") == "ZADD", F.col("target_keys")[0])).alias("key"),
        F.first(F.col("scores"), ignorenulls=True).alias("scores"),
        F.first(F.col("meta"), ignorenulls=True).alias("meta"),
        F.max(F.when(F.col("command") == "HSET", F.col("target_keys")[0])).alias("meta_key"),
    )
    upto = per_row.where(F.col("updated_ms") <= F.lit(float(at_ms)))
    v = F.struct("batch_id", "updated_ms", "key", "meta_key", "scores", "meta")
    last = upto.groupBy("user_id").agg(F.max_by(v, F.struct("batch_id", "updated_ms")).alias("_v")).select("_v.*")
    live = last.where(F.col("key").isNotNull() & (F.col("updated_ms") + F.lit(ttl_s * 1000.0) > F.lit(float(at_ms))))
    return live.select("key", "meta_key", "scores", "meta")


# --- landing ----------------------------------------------------------------------------

def landing(spark: SparkSession, records: DataFrame, events_path: str, quarantine_path: str, checkpoint: str) -> DataStreamWriter:
    """A writer that lands the bus stream: each micro-batch is merged into the event and
    quarantine tables on record identity. Its load id joins the query's id, which a
    checkpoint keeps through restarts and shares with no other, and the batch id."""

    def fn(batch: DataFrame, batch_id: int) -> None:
        query = json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]
        land_records(spark, batch, events_path, quarantine_path, f"stream-{query}-{batch_id}", persist=True)

    return records.writeStream.foreachBatch(fn)


def land_stream(
    spark: SparkSession,
    records: DataFrame,
    events_path: str,
    quarantine_path: str,
    checkpoint: str,
    name: str = "land_bus",
    trigger: Trigger = Trigger(),
) -> StreamingQuery:
    """Run ``landing`` as a query of its own."""
    return run(landing(spark, records, events_path, quarantine_path, checkpoint), name, checkpoint, trigger)


# --- streaming aggregate ------------------------------------------------------------------

def affinity_sums_stream(records: DataFrame, as_of_ms: int, half_life_s: float) -> DataFrame:
    """Decayed sums per (user, product) toward a fixed time, as a streaming
    aggregate (partial aggregation inside each micro-batch, totals in state)."""
    ev = weighted_stream(records, ScoringConfig(half_life_s=half_life_s)).where(F.col("arrival_ms") <= F.lit(as_of_ms))
    from halflife.functions.columns import decay_factor

    hl = half_life_s * 1000.0
    return ev.groupBy("user_id", "product_id").agg(
        F.sum(F.col("weight") * decay_factor(as_of_ms, "arrival_ms", hl)).alias("score")
    )


# --- changelog to store and serving table ---------------------------------------------------

def unique_changelog_stream(updates: DataFrame) -> DataFrame:
    """Drop exact repeats of changelog rows across micro-batches and restarts.
    A digest of each row seen stays in the state store, so no row is too late."""
    digest = F.sha2(F.to_json(F.struct(*S.CHANGELOG_COLUMNS), {"ignoreNullFields": "false"}), 256)
    return updates.withColumn("_row", digest).dropDuplicates(["_row"]).drop("_row")


def changelog_to_store(
    updates: DataFrame,
    journal_folder: str,
    checkpoint: str,
    name: str = "changelog_to_store",
    trigger: Trigger = Trigger(),
    writer_factory: Callable[[int], StoreWriter] | None = None,
) -> StreamingQuery:
    """Stream changelog rows into the store with the batched writer; the
    remainder of every partition is flushed at the end of each micro-batch.
    Exact repeats are written once (see ``unique_changelog_stream``)."""

    def fn(batch: DataFrame, batch_id: int) -> None:
        rows = S.serving_rows(S.unique_changelog(batch))
        writer = writer_factory(batch_id) if writer_factory else StoreWriter(journal_factory(journal_folder, batch_id))
        writer.write(rows)

    return run(unique_changelog_stream(updates).writeStream.foreachBatch(fn), name, checkpoint, trigger)


def merge_serving_stream(
    spark: SparkSession,
    updates: DataFrame,
    table_path: str,
    checkpoint: str,
    name: str = "merge_serving",
    trigger: Trigger = Trigger(),
) -> StreamingQuery:
    """Keep the serving table current: every micro-batch is merged by version."""

    def fn(batch: DataFrame, batch_id: int) -> None:
        merge_changes(spark, batch, table_path)

    return run(updates.writeStream.foreachBatch(fn), name, checkpoint, trigger)


# --- synthetic traffic ------------------------------------------------------------------------

def synth_stream(ticks: DataFrame, catalog: DataFrame, index: DataFrame) -> DataFrame:
    """Synthetic events from a counter stream (stream-static join to the category lists)."""
    return Y.synth_events(ticks, catalog, index).drop("home")


def encoded_traffic(events: DataFrame) -> DataFrame:
    """Synthetic events as keyed JSON records (the encoding of
    ``operators.events.encode_events``), carrying the counter value."""
    return events.select(F.col("value").alias("counter"), F.col("user_id").alias("key"), E.event_json().alias("value"))


def bus_writer(records: DataFrame, target: str | dict[str, str], topic: str) -> DataStreamWriter:
    """A writer of keyed records to a bus topic, gzip-compressed. ``target`` is Kafka
    options (see ``sources.bus.kafka_options``) or a folder standing in for the
    topic (Parquet with gzip compression)."""
    if isinstance(target, dict):
        w = records.select(F.col("key").cast("string"), F.col("value").cast("string")).writeStream.format("kafka")
        w = w.options(**sink_options(target, topic))
    else:
        w = records.writeStream.format("parquet").option("path", target).option("compression", "gzip")
    return w.outputMode("append")


def to_bus(
    records: DataFrame,
    target: str | dict[str, str],
    checkpoint: str,
    name: str,
    topic: str,
    trigger: Trigger = Trigger(),
) -> StreamingQuery:
    """Publish keyed records to a bus topic (see ``bus_writer``)."""
    return run(bus_writer(records, target, topic), name, checkpoint, trigger)


__all__ = [
    "Trigger",
    "affinity_sums_stream",
    "bus_writer",
    "changelog_to_store",
    "consumed",
    "encoded_traffic",
    "land_stream",
    "landing",
    "last_per_user",
    "merge_serving_stream",
    "read_changelog",
    "read_journal",
    "run",
    "scored_changelog",
    "start",
    "store_at",
    "store_writer_batch",
    "supervise",
    "synth_stream",
    "to_bus",
    "write_changelog",
]

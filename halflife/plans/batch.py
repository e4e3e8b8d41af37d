"""Batch jobs over the bus, the catalog and saved snapshots.

Times are epoch milliseconds. The defaults describe the shop's week of traffic:
scores at the end of the week with a one-day half-life.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halflife.config import ScoringConfig
from halflife.functions.columns import event_weight
from halflife.operators import affinity as A
from halflife.operators import backtest
from halflife.operators import events as E
from halflife.operators import ranking as R
from halflife.operators import similar
from halflife.operators.shared import part_as_catalog, shared_events_as_clicks
from halflife.operators.similar import most_similar
from halflife.session import materialize
from halflife.sinks.versions import publish, table_location
from halflife.sources.bus import read_bus_records
from halflife.sources.catalog import catalog_conflicts, load_catalog
from halflife.sources.tables import read_table, table_path

WEEK_START_MS = 1772409600000  # 2026-03-02T00:00:00Z
WEEK_END_MS = 1773014400000  # 2026-03-09T00:00:00Z
DAY_MS = 86_400_000
MID_WEEK_MS = 1772755200000  # 2026-03-06T00:00:00Z
ONE_DAY_S = 86400.0

SHARED_AS_OF_MS = 1706659200000  # 2024-01-31T00:00:00Z
THREE_DAYS_S = 259200.0

DAILY = ScoringConfig(half_life_s=ONE_DAY_S)


def bus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The click topic as a batch: one row per record identity."""
    return read_bus_records(spark, table_path(tables_dir, "bus_records"))


def catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_catalog(read_table(spark, tables_dir, "products"))


def raw_bus(
    spark: SparkSession, tables_dir: str, since_ms: int | None = None, until_ms: int | None = None
) -> DataFrame:
    """The stored bus records arriving in (since, until]. The bounds are on the stored timestamp column, so Parquet
    statistics (and date partitions, where the table has them) skip the rest."""
    df = read_table(spark, tables_dir, "bus_records")
    if since_ms is not None:
        df = df.where(F.col("timestamp") > F.timestamp_millis(F.lit(since_ms)))
    if until_ms is not None:
        df = df.where(F.col("timestamp") <= F.timestamp_millis(F.lit(until_ms)))
    return df


def weighted(
    spark: SparkSession,
    tables_dir: str,
    cfg: ScoringConfig = DAILY,
    since_ms: int | None = None,
    until_ms: int | None = None,
) -> DataFrame:
    """Weighted events, one per record identity, optionally bounded in time."""
    return E.clean_weighted_events(
        raw_bus(spark, tables_dir, since_ms, until_ms), weights=cfg.weights, default_weight=cfg.default_weight
    )


def decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded records, one per identity (decode first, then de-duplicate)."""
    return E.unique_records(E.decode_events(raw_bus(spark, tables_dir)))


# --- shared tables -------------------------------------------------------------------

def entry_top_recs_shared(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's top 10 at 2024-01-31T00:00Z with a three-day half-life, over the
    shared ``events`` and ``part`` tables; one row per (user, rank)."""
    cfg = ScoringConfig(half_life_s=THREE_DAYS_S)
    ev = shared_events_as_clicks(read_table(spark, tables_dir, "events"))
    ev = ev.withColumn("weight", event_weight("event_type", cfg.weights, cfg.default_weight))
    scores = A.affinity_scores(ev, SHARED_AS_OF_MS, cfg.half_life_s)
    cat = part_as_catalog(read_table(spark, tables_dir, "part"))
    return R.top_n_long(scores, cat, cfg.top_n, cfg.floor)


# --- bus records ---------------------------------------------------------------------

def read_bus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bus(spark, tables_dir).select("key", "value", "topic", "partition", "offset", "timestamp")


def decode_bus_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decoded(spark, tables_dir)


def quarantine_bad_records(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """The records that can't be scored, written to a table of their own with the reasons."""
    bad = E.quarantine_records(raw_bus(spark, tables_dir)).dropDuplicates(["topic", "partition", "offset"])
    return publish(bad, output or table_location(spark, "quarantined_records"))


def encode_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    ev = decoded(spark, tables_dir).where(F.col("user_id").isNotNull())
    return E.encode_events(ev).select("topic", "partition", "offset", "key", "value")


def scorable_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.scorable_events(decoded(spark, tables_dir))


def weighted_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weighted(spark, tables_dir)


def bus_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.bus_quality_summary(raw_bus(spark, tables_dir))


# --- catalog -------------------------------------------------------------------------

def load_catalog_job(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """The catalog; the rows of ids that conflict are written to a table of their own."""
    catalog_quarantine(spark, tables_dir, quarantine)
    return catalog(spark, tables_dir)


def catalog_quarantine(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """The product rows that the catalog rejects because their id has others, as a table."""
    return publish(catalog_conflicts(read_table(spark, tables_dir, "products")), output or table_location(spark, "quarantined_products"))


def category_index_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from halflife.sources.catalog import category_index

    return category_index(catalog(spark, tables_dir))


# --- scores and snapshots ------------------------------------------------------------

def affinity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.affinity_scores(weighted(spark, tables_dir, until_ms=WEEK_END_MS), WEEK_END_MS, ONE_DAY_S)


def _state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.unique_state(read_table(spark, tables_dir, "affinity_state").select(*A.STATE_COLUMNS))


def decay_state_to_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.decay_state(_state(spark, tables_dir), MID_WEEK_MS, ONE_DAY_S)


def prune_faded_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.prune_faded(decay_state_to_time(spark, tables_dir), DAILY.floor)


def cap_tracked_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.cap_tracked(decay_state_to_time(spark, tables_dir), DAILY.max_tracked)


def enrich_ranked_with_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    st = _state(spark, tables_dir).select("user_id", "product_id", "score")
    return R.enrich_catalog(st, catalog(spark, tables_dir)).select(
        "user_id", "product_id", "score", "title", "price"
    )


def affinity_incremental_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decay the saved snapshot to the end of the week and add the last day's events."""
    new = weighted(spark, tables_dir, since_ms=WEEK_END_MS - DAY_MS, until_ms=WEEK_END_MS)
    contrib = A.event_contributions(new, WEEK_END_MS - DAY_MS, WEEK_END_MS, ONE_DAY_S)
    return A.affinity_update(_state(spark, tables_dir), contrib, WEEK_END_MS, DAILY)


def bootstrap_affinity_state(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """The first snapshot from the whole history, written as a table (replacing
    any earlier one) and read back."""
    snap = A.bootstrap_state(weighted(spark, tables_dir, until_ms=WEEK_END_MS), WEEK_END_MS, DAILY)
    return publish(snap, output or table_location(spark, "affinity_state"))


def affinity_replay_in_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The snapshot rebuilt day by day over the week, from an empty start. Each
    day's result is written as a table in the shared checkpoint folder, so the
    plan stays one step long."""
    ends = [WEEK_START_MS + DAY_MS * d for d in range(1, 8)]
    return A.replay_in_steps(
        weighted(spark, tables_dir, until_ms=ends[-1]),
        WEEK_START_MS,
        ends,
        DAILY,
        materialize=lambda df: materialize(df, "replay-step"),
    )


# --- lists ---------------------------------------------------------------------------

def top_n_rec_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    scores = affinity_scores(spark, tables_dir)
    return R.top_n_lists(scores, catalog(spark, tables_dir), DAILY.top_n, DAILY.floor, float(WEEK_END_MS))


def batch_top_recs(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Flagship batch job: bus records and catalog to every user's top 10, one row
    per rank, written as a table (replacing the previous one) and read back."""
    scores = affinity_scores(spark, tables_dir)
    result = R.top_n_long(scores, catalog(spark, tables_dir), DAILY.top_n, DAILY.floor)
    return publish(result, output or table_location(spark, "top_recs"))


def state_top_n_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lists a restarted job emits from the saved snapshot before new input."""
    st = A.decay_state(_state(spark, tables_dir), WEEK_END_MS, ONE_DAY_S)
    return R.top_n_lists(st, catalog(spark, tables_dir), DAILY.top_n, DAILY.floor, float(WEEK_END_MS))


def similar_products(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """"Because you viewed X": each product's ten most similar ones by shared users, with the
    partner's title and price, written as a table (replacing the previous one)."""
    top = most_similar(similar.similar_products(weighted(spark, tables_dir), most=10), 10)
    partners = catalog(spark, tables_dir).select(F.col("product_id").alias("similar_id"), "title", "price")
    result = top.join(partners, "similar_id", "left").select("product_id", F.col("rank").cast("int").alias("rank"), "similar_id", "title", "price", "shared_users", "similarity")
    return publish(result, output or table_location(spark, "similar_products"))


def half_life_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which half-life's lists, at each midnight of the week, best held what users wanted the day after."""
    midnights = [WEEK_START_MS + DAY_MS * d for d in range(1, 7)]
    return backtest.half_life_backtest(
        weighted(spark, tables_dir), [120, 3600, 86_400, 259_200], midnights, DAILY.floor, DAILY.top_n, lambda df: materialize(df, "backtest")
    )


# --- per-event replay ----------------------------------------------------------------

def recs_history_per_event(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top-10 list after every event, half-life 120 s, floor and cap at each step."""
    from halflife.operators.history import recs_history

    cfg = ScoringConfig()
    ev = decoded(spark, tables_dir).where(F.col("user_id").isNotNull()).select(
        "topic",
        "partition",
        "offset",
        "user_id",
        "product_id",
        F.unix_millis("arrival_ts").alias("arrival_ms"),
        event_weight("event_type", cfg.weights, cfg.default_weight).alias("weight"),
    )
    return recs_history(ev, cfg)


# --- learned re-ranking --------------------------------------------------------------

def model_rerank_recs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-10 lists at the end of the week re-ranked by a model trained on the
    previous day's outcomes; listed scores are the model's probabilities."""
    from halflife.operators.rerank import RerankSpec, model_rerank, train_reranker

    spec = RerankSpec(half_life_s=ONE_DAY_S, floor=DAILY.floor)
    w = weighted(spark, tables_dir).select("user_id", "product_id", "weight", "arrival_ms").cache()
    cat = catalog(spark, tables_dir)
    model = train_reranker(w, cat, WEEK_END_MS - DAY_MS, spec)
    scores = A.affinity_scores(w, WEEK_END_MS, ONE_DAY_S).where(F.col("score") >= F.lit(DAILY.floor))
    hook = model_rerank(model, w, cat, WEEK_END_MS, spec)
    # Every candidate already clears the floor; the probabilities are ranked as they are.
    return R.top_n_lists(scores, cat, DAILY.top_n, 0.0, float(WEEK_END_MS), rerank=hook)

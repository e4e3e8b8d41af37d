"""Synthetic traffic jobs over the ``ticks`` counter and the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halflife.config import ScoringConfig
from halflife.functions.columns import event_weight, hash_bucket
from halflife.operators import synth as Y
from halflife.operators.affinity import affinity_scores
from halflife.operators.ranking import top_n_lists
from halflife.sources.catalog import category_index, load_catalog
from halflife.sources.tables import read_table

SYNTH = ScoringConfig(half_life_s=120.0)


def _catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_catalog(read_table(spark, tables_dir, "products"))


def ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ticks").select("timestamp", "value")


def hash_bucket_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ticks(spark, tables_dir)
    return t.select(
        "value",
        hash_bucket("value", *Y.USER_DRAW).alias("bucket_u"),
        hash_bucket("value", *Y.TYPE_DRAW).alias("bucket_a"),
        hash_bucket("value", *Y.STAY_DRAW).alias("bucket_b"),
        hash_bucket("value", *Y.PICK_DRAW).alias("bucket_c"),
    )


def funnel_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ticks(spark, tables_dir)
    return t.select("value", Y.funnel_label(hash_bucket("value", *Y.TYPE_DRAW)).alias("event_type"))


def sticky_home_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    cats = Y.numbered_categories(_catalog(spark, tables_dir))
    rows = Y.with_home_category(Y.draws(ticks(spark, tables_dir)), cats)
    return rows.select("value", "user_id", "home", "category")


def pick_product_in_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    cat = _catalog(spark, tables_dir)
    rows = Y.with_home_category(Y.draws(ticks(spark, tables_dir)), Y.numbered_categories(cat))
    return Y.pick_in_group(rows, category_index(cat)).select("value", "category", "product_id")


def synth_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    cat = _catalog(spark, tables_dir)
    return Y.synth_events(ticks(spark, tables_dir), cat, category_index(cat))


def synth_events_from_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return synth_events(spark, tables_dir).drop("home")


def synth_mix_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Y.mix_summary(synth_events(spark, tables_dir))


def synth_traffic_top_recs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark workload: synthetic traffic through the batch scorer, as of its last event."""
    cat = _catalog(spark, tables_dir)
    last = ticks(spark, tables_dir).agg(F.unix_millis(F.max("timestamp"))).first()[0]
    as_of = 0 if last is None else last
    ev = synth_events_from_ticks(spark, tables_dir).select(
        "user_id",
        "product_id",
        F.unix_millis("event_ts").alias("arrival_ms"),
        event_weight("event_type", SYNTH.weights, SYNTH.default_weight).alias("weight"),
    ).where(F.col("product_id").isNotNull())
    scores = affinity_scores(ev, as_of, SYNTH.half_life_s)
    return top_n_lists(scores, cat, SYNTH.top_n, SYNTH.floor, float(as_of))

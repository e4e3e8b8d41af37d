"""Synthetic traffic from the counter."""

from __future__ import annotations

from pyspark.sql import functions as F

from halflife.functions.columns import hash_bucket
from halflife.plans import synth as P
from halflife.sources.catalog import load_catalog
from halflife.sources.tables import read_table


def test_hash_check_values(spark):
    df = spark.range(5).withColumnRenamed("id", "value")
    got = df.select(hash_bucket("value", "u", 10000), hash_bucket("value", "c", 1000003)).collect()
    assert [r[0] for r in got] == [3096, 6678, 7300, 6300, 1779]
    assert [r[1] for r in got] == [349715, 899831, 849525, 41797, 912990]


def test_home_is_fixed_per_user_and_products_belong_to_the_category(spark, sf001):
    ev = P.synth_events(spark, sf001)
    assert ev.groupBy("user_id").agg(F.countDistinct("home").alias("n")).where("n > 1").count() == 0
    cat = load_catalog(read_table(spark, sf001, "products"))
    bad = ev.join(cat.select("product_id", F.col("category").alias("c2")), "product_id").where("c2 != category")
    assert bad.count() == 0 and ev.where(F.col("product_id").isNull()).count() == 0


def test_mix_shares(spark, sf001):
    mix = {r.event_type: (r.events, r.away) for r in P.synth_mix_summary(spark, sf001).collect()}
    total = sum(e for e, _ in mix.values())
    assert abs(mix["view"][0] / total - 0.70) < 0.03 and abs(mix["purchase"][0] / total - 0.03) < 0.01
    away = sum(a for _, a in mix.values()) / total
    assert 0.10 < away < 0.22

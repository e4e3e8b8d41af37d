"""Jobs checked by round trips, brute force, invariants or held-out accuracy."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from halflife.operators import events as E
from halflife.operators.ranking import enrich_lists
from halflife.plans import batch, streams, synth
from halflife.sources.bus import IDENTITY
from halflife.sources.catalog import load_catalog
from halflife.sources.tables import read_table
from tests.conftest import assert_same_rows, rows_of_spark


def test_read_bus_records_is_one_row_per_identity_and_repeatable(spark, sf0001):
    raw = read_table(spark, sf0001, "bus_records")
    a = batch.read_bus(spark, sf0001)
    assert a.count() == raw.select(*IDENTITY).distinct().count()
    assert a.columns == ["key", "value", "topic", "partition", "offset", "timestamp"]
    first = {(r.topic, r.partition, r.offset): tuple(r) for r in a.collect()}
    again = {(r.topic, r.partition, r.offset): tuple(r) for r in batch.read_bus(spark, sf0001).collect()}
    assert first == again


def test_published_records_decode_to_the_events(spark, sf0001):
    topic = streams.publish_events_to_bus(spark, sf0001)
    events = batch.decoded(spark, sf0001).where(F.col("user_id").isNotNull())
    assert topic.count() == events.count()
    back = E.decode_events(
        topic.select(
            F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"),
            F.col("value").cast("binary").alias("value"), F.current_timestamp().alias("timestamp"),
        )
    )
    cols = list(E.EVENT_FIELDS)
    assert_same_rows(rows_of_spark(back, cols), rows_of_spark(events, cols), cols)
    assert topic.where(F.col("key") != F.get_json_object("value", "$.user_id")).count() == 0


def test_mock_traffic_records_decode_to_the_synthetic_events(spark, sf0001):
    recs = streams.mock_traffic_to_bus(spark, sf0001)
    ev = synth.synth_events_from_ticks(spark, sf0001)
    dec = E.decode_events(
        recs.select(
            F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.col("value").alias("offset"),
            F.col("record").cast("binary").alias("value"), F.current_timestamp().alias("timestamp"),
        )
    ).withColumnRenamed("offset", "value")
    cols = ["value", "user_id", "event_type", "category", "product_id", "event_ts"]
    assert_same_rows(rows_of_spark(dec, cols), rows_of_spark(ev, cols), ["value"])


def test_enriched_changelog_is_the_enriched_final_lists(spark, sf0001):
    got = streams.stream_enriched_changelog(spark, sf0001)
    plain = streams.stream_affinity_updates(spark, sf0001)
    cat = load_catalog(read_table(spark, sf0001, "products"))
    expected = enrich_lists(plain, cat)
    assert_same_rows(rows_of_spark(got), rows_of_spark(expected.select(*got.columns)), ["user_id"])


def test_synthetic_top_lists_by_brute_force(spark, sf0001):
    got = {r.user_id: [(x.product_id, x.score) for x in r.recs] for r in synth.synth_traffic_top_recs(spark, sf0001).collect()}
    ev = synth.synth_events_from_ticks(spark, sf0001).collect()
    as_of = max(int(e.event_ts.timestamp() * 1000) for e in ev)
    sums: dict[str, dict[str, float]] = {}
    for e in ev:
        t = int(e.event_ts.timestamp() * 1000)
        w = synth.SYNTH.weight_of(e.event_type)
        d = sums.setdefault(e.user_id, {})
        d[e.product_id] = d.get(e.product_id, 0.0) + w * 0.5 ** ((as_of - t) / 120000)
    assert got.keys() == sums.keys()
    for u, d in sums.items():
        top = sorted(((p, s) for p, s in d.items() if s >= 0.05), key=lambda kv: (-kv[1], kv[0]))[:10]
        assert [p for p, _ in got[u]] == [p for p, _ in top]


def test_processing_clock_changelog_invariants(spark, sf0001):
    log = streams.processing_clock_changelog(spark, sf0001)
    rows = log.collect()
    assert rows and {r.user_id for r in rows} == {
        r.user_id for r in batch.decoded(spark, sf0001).where(F.col("user_id").isNotNull()).select("user_id").distinct().collect()
    }
    for r in rows:
        scores = [x.score for x in r.recs]
        assert len(scores) <= 10 and all(s >= 0.05 for s in scores)
        assert scores == sorted(scores, reverse=True)


def test_reranker_beats_chance_on_the_held_out_day(spark, sf001):
    from halflife.operators.rerank import RerankSpec, candidate_features, train_reranker
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    spec = RerankSpec(half_life_s=86400.0, floor=0.05)
    w = batch.weighted(spark, sf001).cache()
    cat = batch.catalog(spark, sf001)
    day = 86_400_000
    train_at = batch.WEEK_END_MS - 2 * day
    model = train_reranker(w, cat, train_at, spec)
    test_at = batch.WEEK_END_MS - day
    feats = candidate_features(w, cat, test_at, spec)
    engaged = (
        w.where((F.col("arrival_ms") > test_at) & (F.col("arrival_ms") <= test_at + day))
        .select("user_id", "product_id").distinct().withColumn("label", F.lit(1.0))
    )
    data = feats.join(engaged, ["user_id", "product_id"], "left").fillna({"label": 0.0})
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(data))
    assert not math.isnan(auc) and auc > 0.55
    lists = batch.model_rerank_recs(spark, sf001).collect()
    for r in lists:
        scores = [x.score for x in r.recs]
        assert scores == sorted(scores, reverse=True) and len(scores) <= 10


def test_training_the_reranker_reads_each_event_a_few_times(spark):
    from halflife.operators.rerank import RerankSpec, train_reranker

    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for rows in batches:
            read.add(rows.num_rows)
            yield rows

    day = 86_400_000
    events = spark.range(4000).select(
        F.concat(F.lit("u"), F.col("id") % 50).alias("user_id"), F.concat(F.lit("p"), F.col("id") * 7 % 31).alias("product_id"),
        F.lit(1.0).alias("weight"), (F.col("id") * (2 * day // 4000)).alias("arrival_ms"),
    )
    catalog = spark.createDataFrame([("p1", 2.5)], "product_id string, price double")
    train_reranker(events.mapInArrow(counted, events.schema), catalog, day, RerankSpec(half_life_s=86400.0, floor=0.05))
    # Once each for the pairs, the popularity of products and the labels.
    assert read.value == 3 * 4000


def test_atomic_commands_share_one_transaction_per_row(spark, sf0001):
    from halflife.plans import serving

    cmds = serving.kv_sink_atomic_commands(spark, sf0001)
    per_row = cmds.groupBy("user_id", "batch_id", "updated_ms").agg(F.countDistinct("txn").alias("n"), F.min("txn").alias("t"))
    assert per_row.where("n != 1").count() == 0
    rows = serving.serving_rows(spark, sf0001)
    assert per_row.select("t").distinct().count() == rows.count()


def test_processing_clock_store_invariants(spark, sf0001):
    store = streams.clickstream_to_store_stream(spark, sf0001).collect()
    users = {r.user_id for r in batch.decoded(spark, sf0001).where(F.col("user_id").isNotNull()).select("user_id").distinct().collect()}
    for r in store:
        assert r.key.startswith("recs:{") and r.key.endswith("}") and r.key[6:-1] in users
        assert r.meta_key == r.key + ":meta"
        assert 0 < len(r.scores) <= 10 and set(r.scores) == set(r.meta)
        assert all(v >= 0.05 for v in r.scores.values())

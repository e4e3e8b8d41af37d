"""Decoding, routing and encoding bus records."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from halflife.functions.columns import iso_millis_text, parse_iso_instant, plain_double_text
from halflife.operators import events as E
from halflife.sources.bus import BUS_RECORD_SCHEMA, bootstrap_from_connection_string, kafka_options
from halflife.sources.tables import read_table
from tests.conftest import assert_same_rows, rows_of_spark

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)

# Made-up bus values, one per dirty case the decoder must handle.
VALUES = [
    '{"user_id":"user-1","event_type":"view","category":"home","product_id":"P1","event_ts":"2026-03-02T00:00:01.234Z"}',
    '{"user_id":" User-2","event_type":"VIEW","product_id":711605,"event_ts":"2026-03-02T01:00:00+01:00","extra":{"a":1}}',
    '{"user_id":"user-3","event_ts":1772414944757}',
    '{"user_id":"user-4","product_id":" p1","event_ts":"yesterday"}',
    '{"event_type":"view","product_id":"P1"}',
    "{}",
    "oops",
    "",
    None,
    "null",
    "[]",
    '{"user_id":"user-5","event_',
    "{'user_id': 'x'}",
    '{"user_id":"user-6","event_ts":"2026-03-02T00:00:01.1234567Z"}',
    '{"user_id":"user-7","event_ts":"2026-03-02 00:00:01Z"}',
]


def records(spark):
    rows = [
        (None if v is None else b"k", None if v is None else v.encode("utf-8"), "shop-clicks", 0, i, T0, 0)
        for i, v in enumerate(VALUES)
    ]
    return spark.createDataFrame(rows, BUS_RECORD_SCHEMA)


def test_decode_dirty_values(spark):
    d = {r.offset: r for r in E.decode_events(records(spark)).collect()}
    assert (d[0].user_id, d[0].event_type, d[0].category, d[0].product_id) == ("user-1", "view", "home", "P1")
    assert d[0].event_ts == dt.datetime(2026, 3, 2, 0, 0, 1, 234000)
    assert (d[1].user_id, d[1].event_type, d[1].product_id) == (" User-2", "VIEW", "711605")
    assert d[1].event_ts == dt.datetime(2026, 3, 2, 0, 0, 0)
    assert d[2].event_ts is None and d[3].event_ts is None and d[3].product_id == " p1"
    assert d[13].event_ts == dt.datetime(2026, 3, 2, 0, 0, 1, 123000)
    assert d[14].event_ts is None
    for i in (6, 7, 8, 9, 10, 11, 12):
        assert all(getattr(d[i], f) is None for f in E.EVENT_FIELDS), i
    assert len(d) == len(VALUES)


def test_quarantine_reasons_and_partition_of_records(spark):
    recs = records(spark)
    q = {r.offset: r.reason for r in E.quarantine_records(recs).collect()}
    assert q == {4: "no_user", 5: "no_user", 6: "unparseable", 7: "unparseable", 8: "unparseable",
                 9: "unparseable", 10: "unparseable", 11: "unparseable", 12: "unparseable"}
    accepted = {r.offset for r in E.accepted_events(recs).collect()}
    assert accepted.isdisjoint(q) and accepted | set(q) == set(range(len(VALUES)))


def test_raw_value_is_kept_as_text(spark):
    q = {r.offset: r.raw_value for r in E.quarantine_records(records(spark)).collect()}
    assert q[6] == "oops" and q[8] is None and q[7] == ""


def test_encode_then_decode_gives_the_event_back(spark, sf0001):
    decoded = E.unique_records(E.decode_events(read_table(spark, sf0001, "bus_records"))).where(F.col("user_id").isNotNull())
    enc = E.encode_events(decoded)
    again = enc.select("topic", "partition", "offset", F.col("value").cast("binary").alias("value"), F.lit(None).cast("timestamp").alias("timestamp"))
    back = E.decode_events(again).drop("arrival_ts")
    cols = ["topic", "partition", "offset", *E.EVENT_FIELDS]
    assert_same_rows(rows_of_spark(back, cols), rows_of_spark(decoded, cols), ["topic", "partition", "offset"])
    sample = enc.where(F.col("value").contains("event_ts")).first().value
    assert sample.index('"user_id"') < sample.index('"event_type"') < sample.index('"event_ts"')


def test_column_helpers(spark):
    df = spark.createDataFrame([(379.0,), (49.9,), (12500000.0,), (1e21,), (None,)], "p double")
    assert [r[0] for r in df.select(plain_double_text("p")).collect()] == ["379.0", "49.9", "12500000.0", "1000000000000000000000.0", None]
    ts = spark.createDataFrame([("2026-03-02T00:01:49.439123Z",)], "t string").select(parse_iso_instant("t").alias("t"))
    assert ts.select(iso_millis_text("t")).first()[0] == "2026-03-02T00:01:49.439Z"


def test_kafka_options():
    # A made-up connection string; the key is not a real secret.
    cs = "Endpoint=sb://bus.example/;SharedAccessKeyName=n;SharedAccessKey=x"
    assert bootstrap_from_connection_string(cs) == "bus.example:9093"
    o = kafka_options("shop-clicks", connection_string=cs)
    assert o["kafka.security.protocol"] == "SASL_SSL" and o["kafka.sasl.mechanism"] == "PLAIN"
    assert o["startingOffsets"] == "latest" and o["subscribe"] == "shop-clicks"
    assert 'username="$ConnectionString"' in o["kafka.sasl.jaas.config"]
    assert "org.apache.kafka.common.security.plain.PlainLoginModule" in o["kafka.sasl.jaas.config"]


def test_text_behind_the_object_and_bare_nan_are_not_json(spark):
    good = ['{"user_id":"a"}', ' {"user_id":"a","event_ts":"x"}\n']
    bad = ['{"user_id":"a"} trailing', '{"user_id":"a"}{"user_id":"b"}', '{"user_id":"a"},{"user_id":"b"}', '{"user_id":NaN}', '{"user_id":"a"}]']
    rows = [("t", 0, i, None, v) for i, v in enumerate(good + bad)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp, value string")
    from halflife.operators.events import decode_events

    got = {r.offset: r.user_id for r in decode_events(df).collect()}
    assert got == {i: "a" if i < len(good) else None for i in range(len(rows))}


def test_no_value_closes_the_list_it_is_parsed_in(spark):
    import datetime as dt

    from halflife.operators.events import decode_events
    from halflife.sources.bus import BUS_RECORD_SCHEMA

    # Made-up values; the first ones hold text behind their object.
    values = ['{"user_id":"u"}],{"x":1}', '{"user_id":"u"}],[{"x":1}', '{"user_id":"u"}]}', '{"user_id":"u","items":[{"a":1}]}', '{"user_id":"u"}']
    rows = [(None, v.encode(), "t", 0, i, dt.datetime(2026, 3, 2), 0) for i, v in enumerate(values)]
    got = decode_events(spark.createDataFrame(rows, BUS_RECORD_SCHEMA)).orderBy("offset").collect()
    assert [r.user_id for r in got] == [None, None, None, "u", "u"]


def test_records_are_decoded_by_compiled_code(spark):
    """A function over the elements of a list would be interpreted record by record."""
    value = '{"user_id":"u","product_id":"A"}'
    records = spark.createDataFrame([(v.encode(), "t", 0, i) for i, v in enumerate([value, value + " ", value + "]", f"{value},{value}"])], "value binary, topic string, partition int, offset long")
    decoded = E.decode_events(records.withColumn("timestamp", F.timestamp_millis("offset")))
    assert {r.offset: r.user_id for r in decoded.collect()} == {0: "u", 1: "u", 2: None, 3: None}
    assert "lambda" not in decoded._jdf.queryExecution().executedPlan().toString()

"""Offset ranges against a plain set, and the state that a stream of records leaves."""

from __future__ import annotations

import tempfile

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from halflife.streaming import jobs as J
from halflife.streaming.deliveries import PACKET_SCHEMA, OffsetRanges, first_deliveries, packets, unpacked


@settings(max_examples=200, deadline=None)
@given(st.lists(st.sets(st.integers(0, 40), min_size=1), max_size=8))
def test_ranges_hold_what_was_added(steps):
    ranges, plain = OffsetRanges(), set()
    for step in steps:
        ranges.add(np.array(sorted(step)))
        plain |= step
        assert ranges.hold(np.arange(42)).tolist() == [i in plain for i in range(42)]
        assert (ranges.starts[1:] > ranges.ends[:-1]).all() and len(ranges.starts) == sum(i - 1 not in plain for i in plain)


def test_a_million_records_leave_a_few_rows_of_state(spark):
    w = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = spark.range(0, 1_000_000, 1, 4).select(F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"), F.timestamp_millis(F.col("id")).alias("at"))
    rows.where("offset % 2 = 0").write.parquet(f"{w}/in")
    rows.where("offset % 2 = 1 OR offset % 1000 = 0").write.mode("append").parquet(f"{w}/in")
    stream = spark.readStream.schema(rows.schema).option("maxFilesPerTrigger", 3).parquet(f"{w}/in")
    q = J.run(first_deliveries(stream).writeStream.format("parquet").option("path", f"{w}/out"), "million", f"{w}/checkpoint")
    out = spark.read.parquet(f"{w}/out")
    assert out.count() == 1_000_000 == out.select("offset").distinct().count()
    assert out.where("unix_millis(at) != offset").count() == 0
    state = spark.read.format("statestore").option("stateVarName", "seen").load(f"{w}/checkpoint")
    held = [r.value for r in state.collect()]
    assert len(held) == 4 and all(len(v.starts) == 1 for v in held)
    assert q.exception() is None


def test_records_reach_the_stateful_step_in_a_few_packets(spark):
    text = F.when(F.col("id") % 3 > 0, F.col("id").cast("string"))
    rows = spark.range(0, 40_000, 1, 2).select(
        F.concat(F.lit("t"), F.col("id") % 2).alias("topic"), (F.col("id") % 3 - 1).cast("int").alias("partition"),
        (F.col("id") - 100).alias("offset"), text.alias("text"), text.cast("long").alias("number"),
    )
    packed = rows.mapInArrow(packets(10_000), PACKET_SCHEMA).cache()
    # Offsets below zero make a fifth block, and a block can lie in two tasks.
    assert packed.select("topic", "partition", "_block").distinct().count() == 2 * 3 * 5
    assert packed.count() <= 2 * 3 * 6
    again = packed.select("records").mapInArrow(unpacked, rows.schema)
    assert again.count() == 40_000 and again.exceptAll(rows).isEmpty()

"""Durations of micro-batches, from the reports of streaming queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

PHASES = {
    "trigger_execution": "triggerExecution", "latest_offset": "latestOffset", "query_planning": "queryPlanning",
    "wal_commit": "walCommit", "add_batch": "addBatch", "commit_offsets": "commitOffsets",
}
REPORT_SCHEMA = (
    "run_id bigint, query_name string, batch_id bigint, trigger_ts string, input_rows bigint, "
    f"duration_ms struct<{', '.join(f'{p}: bigint' for p in PHASES)}>"
)


def reports_of(spark: SparkSession, query: StreamingQuery, run_id: int) -> DataFrame:
    """The latest triggers of a query, as rows for the log of reports.

    Spark keeps as many as ``spark.sql.streaming.numRecentProgressUpdates`` says.
    """
    rows = [
        (run_id, p["name"], p["batchId"], p["timestamp"], p["numInputRows"], tuple(p["durationMs"].get(name) for name in PHASES.values()))
        for p in query.recentProgress
    ]
    return spark.createDataFrame(rows, REPORT_SCHEMA).withColumn("trigger_ts", F.to_timestamp("trigger_ts"))


def batch_latency(reports: DataFrame, query_name: str) -> DataFrame:
    """Per run of a query: batches with input, their rows and rows per second, and the
    duration that 50, 90, 95 and 99 per cent of them took at most.

    Copies of a report count once. A percentile is a duration that occurred; its
    aggregate keeps one count for each distinct duration, however long the run.
    """
    took = F.col("duration_ms.trigger_execution")
    counted = reports.where((F.col("query_name") == query_name) & (F.col("input_rows") > 0) & took.isNotNull())
    counted = counted.groupBy("run_id", "batch_id", "trigger_ts").agg(F.max("input_rows").alias("input_rows"), F.max(took).alias("took"))
    start = F.unix_micros("trigger_ts")
    seconds = (F.max(start + F.col("took") * 1000) - F.min(start)) / 1e6
    at_most = [F.expr(f"percentile_disc({q / 100}) WITHIN GROUP (ORDER BY took)").cast("long").alias(f"p{q}_ms") for q in (50, 90, 95, 99)]
    return counted.groupBy("run_id").agg(
        F.count("*").alias("batches"),
        F.sum("input_rows").alias("input_rows"),
        F.when(seconds > 0, F.sum("input_rows") / seconds).alias("input_rows_per_s"),
        *at_most,
    )

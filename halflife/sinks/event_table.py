"""Landing bus records as a decoded event table plus a quarantine table.

Insert-only merge on record identity (topic, partition, offset), for plain
Parquet:

- the table is partitioned by arrival date and load id; a load writes only its
  own partitions (dynamic partition overwrite), so re-running a load replaces
  its own output instead of adding to it. A load id must never be used by
  another load: ``new_load_id`` makes one for a batch load, and a stream joins the id
  kept in its checkpoint with the number of the micro-batch;
- identities already landed by other loads are removed with a left anti-join
  on (identity, arrival date). Redelivered copies carry the same arrival time,
  so only partitions between the load's first and last date are read;
- within a load, copies collapse with one identity-keyed aggregate.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halflife.operators.events import DECODED_COLUMNS, route_records
from halflife.sources.bus import IDENTITY

QUARANTINE_COLUMNS = ["topic", "partition", "offset", "timestamp", "reason", "raw_value"]


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def _merge_new(spark: SparkSession, rows: DataFrame, path: str, time_col: str, load_id: str, dates: tuple) -> None:
    rows = rows.dropDuplicates(IDENTITY).withColumn("arrival_date", F.to_date(time_col))
    current = _read(spark, path)
    if current is not None:
        others = current.where(F.col("arrival_date").between(*map(F.lit, dates)) & (F.col("load_id").cast("string") != F.lit(load_id)))
        seen = others.select(*IDENTITY, "arrival_date")
        rows = rows.join(seen, [*IDENTITY, "arrival_date"], "left_anti")
    (
        rows.withColumn("load_id", F.lit(load_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("arrival_date", "load_id")
        .parquet(path)
    )


def land_records(
    spark: SparkSession,
    records: DataFrame,
    events_path: str,
    quarantine_path: str,
    load_id: str,
    persist: bool = False,
) -> None:
    """Decode and route one load of bus records into the two tables.

    With ``persist`` (for bounded loads such as micro-batches) the routed rows
    are cached so the JSON is parsed once for both tables; a whole-table load
    parses twice rather than caching the table.
    """
    dates = records.agg(F.to_date(F.min("timestamp")), F.to_date(F.max("timestamp"))).first()
    if dates[0] is None:
        return
    routed = route_records(records)
    if persist:
        routed = routed.persist()
    try:
        accepted = routed.where(F.col("reason").isNull()).select(*DECODED_COLUMNS)
        rejected = routed.where(F.col("reason").isNotNull()).select(
            *IDENTITY, F.col("arrival_ts").alias("timestamp"), "reason", "raw_value"
        )
        _merge_new(spark, accepted, events_path, "arrival_ts", load_id, dates)
        _merge_new(spark, rejected, quarantine_path, "timestamp", load_id, dates)
    finally:
        if persist:
            routed.unpersist()


def new_load_id() -> str:
    """An id for one batch load, never used before."""
    return f"load-{uuid.uuid4().hex}"


def read_events(spark: SparkSession, events_path: str) -> DataFrame:
    return spark.read.parquet(events_path).select(*DECODED_COLUMNS)


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    return spark.read.parquet(quarantine_path).select(*QUARANTINE_COLUMNS)

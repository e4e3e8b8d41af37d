"""Session settings and the shared scratch location."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Settings every job here relies on: UTC rendering of instants, AQE for runtime
# re-planning (partition coalescing, skew splits, broadcast conversion) and the
# RocksDB state store, which keeps streaming state on local disk instead of the
# JVM heap, is required by the stateful processor API, and with changelog
# checkpointing commits each micro-batch faster.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER,
    # Commit each micro-batch's state as a changelog instead of a snapshot.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime settings above on a live session."""
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)


def ensure_state_store(spark: SparkSession) -> None:
    """Use the RocksDB state store, which the stateful processor API requires.
    Set before a query's first run: a checkpoint keeps its provider."""
    key = "spark.sql.streaming.stateStore.providerClass"
    if spark.conf.get(key, "") != ROCKSDB_PROVIDER:
        spark.conf.set(key, ROCKSDB_PROVIDER)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from the session: the context's checkpoint directory, else
    ``spark.checkpoint.dir``. When neither is set, a folder under the SQL
    warehouse (shared and durable on a cluster) is used and registered as the
    checkpoint directory, so ``DataFrame.checkpoint`` works too. Jobs that
    materialise tables, streams and checkpoints put them here, so they survive
    the loss of any executor.
    """
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
        if not d:
            warehouse = spark.conf.get("spark.sql.warehouse.dir")
            d = f"{warehouse.rstrip('/')}/_checkpoints"
        spark.sparkContext.setCheckpointDir(d)
        d = spark.sparkContext.getCheckpointDir() or d
    return d.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/halflife-{purpose}-{uuid.uuid4().hex[:12]}"


def ship_package(spark: SparkSession | None = None) -> None:
    """Make this package's code runnable in Python workers that do not have it
    installed.

    Python that runs outside the driver (the stateful scorer and its schema
    check, the per-event replay, the store writer) is pickled by value instead
    of by module reference, as a notebook's own code would be. A cluster with
    the package installed on every node does not need this.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules["halflife"])


def materialize(df, purpose: str = "stage"):
    """Write ``df`` once as a Parquet table under the shared checkpoint folder and
    read it back, cutting the lineage. Unlike a reliable ``checkpoint`` of an
    unpersisted DataFrame, the input is computed only once, and the table
    survives the loss of any executor."""
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)

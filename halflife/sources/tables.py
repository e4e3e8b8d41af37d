"""Parquet tables laid out as ``<folder>/<name>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def stream_table(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a Parquet table as a file stream.

    A folder is streamed file by file. A single file is streamed by watching its
    parent folder with a file-name filter, because the file source only lists
    folders.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if path.endswith(".parquet") and not os.path.isdir(path) and "://" not in path:
        parent, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(path)


def rate_counter(spark: SparkSession, rows_per_second: int, partitions: int | None = None) -> DataFrame:
    """Spark's ``rate`` source as a counter stream (``timestamp``, ``value``),
    for driving the synthetic-traffic operators continuously."""
    reader = spark.readStream.format("rate").option("rowsPerSecond", str(rows_per_second))
    if partitions:
        reader = reader.option("numPartitions", str(partitions))
    return reader.load().select("timestamp", "value")

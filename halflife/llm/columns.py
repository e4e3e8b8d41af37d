"""Small helpers for operators that carry a caller's columns along."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unused_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until ``df`` has no column of that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def quoted(name: str) -> str:
    """A column name that may hold dots or spaces, as Spark wants it in expressions."""
    return "`" + name.replace("`", "``") + "`"


def broadcast_if_few(ids: DataFrame, most: int = 2_000_000) -> DataFrame:
    """A stored one-column table of ids, marked for broadcast where its counted rows bound
    its size to some tens of megabytes; a larger one is left to a shuffled join."""
    return F.broadcast(ids) if ids.count() <= most else ids

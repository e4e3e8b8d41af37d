"""Adapting the shared star-schema tables (``events``, ``part``) to click events
and a catalog, so the scorer can run on them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halflife.functions.columns import epoch_ms_of_ntz

# Event types of the shared table mapped onto the click funnel; all others count
# as views, whatever their name.
SHARED_TYPE_MAP = (("click", "search"), ("signup", "cart"), ("purchase", "purchase"))


def shared_events_as_clicks(events: DataFrame) -> DataFrame:
    """user_id 'user-<n>', product_id the ``k`` field of props as text, the
    funnel type, and t = ts read as UTC in epoch ms."""
    et = F.col("event_type")
    mapped = F.lit("view")
    for src, dst in reversed(SHARED_TYPE_MAP):
        mapped = F.when(et == F.lit(src), F.lit(dst)).otherwise(mapped)
    return events.select(
        F.concat(F.lit("user-"), F.col("user_id").cast("string")).alias("user_id"),
        F.get_json_object("props", "$.k").alias("product_id"),
        mapped.alias("event_type"),
        epoch_ms_of_ntz("ts").alias("arrival_ms"),
    )


def part_as_catalog(part: DataFrame) -> DataFrame:
    """The part table as a catalog keyed by the part key as text."""
    return part.select(
        F.col("p_partkey").cast("string").alias("product_id"),
        F.col("p_name").alias("title"),
        F.col("p_type").alias("category"),
        F.col("p_retailprice").alias("price"),
    )

"""What the changelog asks of the key-value store: commands and live users by the minute."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from halflife.operators.serving import unique_changelog

MINUTE_MS, SECOND_MS = 60_000, 1_000
COMMANDS_PER_LIST, COMMANDS_PER_DELETE = 5, 1


def live_user_changes(updates: DataFrame, ttl_ms: int) -> DataFrame:
    """(at, change): how many users more or fewer the store holds at full minutes.

    A user's writes between two full minutes are one row before any sorting, so even a
    user with most of the changelog has no more rows than there are minutes. A write that a
    later one by (batch_id, updated_ms) came before never shows. Each of the others opens a life
    span, which the next write or the lifetime closes.
    """
    seen_at = F.ceil(F.col("updated_ms") / MINUTE_MS) * MINUTE_MS
    version = F.struct("batch_id", "updated_ms", (F.size("recs") > 0).alias("live"))
    writes = updates.groupBy("user_id", seen_at.cast("long").alias("opens")).agg(F.max(version).alias("last"))
    by_time = Window.partitionBy("user_id").orderBy("opens")
    held = writes.select("opens", F.max("last").over(by_time).alias("last"), F.lead("opens").over(by_time).alias("next"))
    expires = (F.ceil((F.col("last.updated_ms") + ttl_ms) / MINUTE_MS) * MINUTE_MS).cast("long")
    spans = held.where("last.live").select("opens", F.least(expires, "next").alias("closes")).where("opens < closes")
    ends = F.explode(F.array(F.struct(F.col("opens").alias("at"), F.lit(1).alias("change")), F.struct(F.col("closes").alias("at"), F.lit(-1).alias("change"))))
    return spans.select(ends.alias("e")).groupBy("e.at").agg(F.sum("e.change").alias("change"))


def store_load_by_minute(updates: DataFrame, ttl_s: int) -> DataFrame:
    """A row for each minute with a write: its commands, the most of them within one second, and
    the users whose list the store holds at the minute's end. Repeated rows count once."""
    once = unique_changelog(updates)
    commands = F.when(F.size("recs") > 0, COMMANDS_PER_LIST).otherwise(COMMANDS_PER_DELETE)
    second = F.floor(F.col("updated_ms") / SECOND_MS)
    by_second = once.groupBy(second.alias("second")).agg(F.sum(commands).alias("commands"))
    minute = (F.floor(F.col("second") * SECOND_MS / MINUTE_MS) * MINUTE_MS).cast("long")
    load = by_second.groupBy(minute.alias("minute")).agg(F.sum("commands").alias("commands"), F.max("commands").alias("peak_per_s"))

    # One small row per minute from here on, so a single running sum is no bottleneck.
    changes = live_user_changes(updates, ttl_s * SECOND_MS).select("at", "change", F.lit(None).cast("long").alias("commands"), F.lit(None).cast("long").alias("peak_per_s"))
    asked = load.select((F.col("minute") + MINUTE_MS).alias("at"), F.lit(0).cast("long").alias("change"), "commands", "peak_per_s")
    so_far = Window.orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    live = changes.unionByName(asked).withColumn("live_users", F.sum("change").over(so_far)).where("commands IS NOT NULL")
    return live.select(F.timestamp_millis(F.col("at") - MINUTE_MS).alias("minute_ts"), "commands", "peak_per_s", "live_users")

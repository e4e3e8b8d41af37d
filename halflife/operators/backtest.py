"""How well lists would have served users, for several half-lives and times at once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from halflife.config import MS_PER_SECOND
from halflife.functions.columns import decay_factor

WANTED_TYPES = ("cart", "purchase")
DAY_MS = 86_400_000


def half_life_backtest(
    events: DataFrame,
    half_lives_s: list[int],
    cuts_ms: list[int],
    floor: float,
    top_n: int,
    store: Callable[[DataFrame], DataFrame] = lambda df: df,
    horizon_ms: int = DAY_MS,
) -> DataFrame:
    """For each half-life and cut time, how often users' top lists at the cut held the products
    that they wanted (put in the cart or bought) within ``horizon_ms`` after it.

    ``events`` are weighted events with their type. One aggregate over them gives every score
    and want of a user and product; ``store`` keeps its result for the two steps behind it. Returns
    half_life_s, cut_ts, users, hit_users, wants, hits and mrr, the mean over users with
    a want of 1 / the best rank of a wanted product (0 without one).
    """
    t = F.col("arrival_ms")
    scores = [
        F.sum(F.when(t <= cut, F.col("weight") * decay_factor(cut, "arrival_ms", s * MS_PER_SECOND))).alias(f"s{i}_{k}")
        for i, s in enumerate(half_lives_s)
        for k, cut in enumerate(cuts_ms)
    ]
    wants = [F.max((t > cut) & (t <= cut + horizon_ms) & F.coalesce(F.col("event_type").isin(*WANTED_TYPES), F.lit(False))).alias(f"w{k}") for k, cut in enumerate(cuts_ms)]
    pairs = store(events.groupBy("user_id", "product_id").agg(*scores, *wants))

    cut = F.explode(F.array(*[F.struct(F.lit(k).alias("cut"), F.col(f"w{k}").alias("wanted")) for k in range(len(cuts_ms))]))
    wanted = pairs.select("user_id", cut.alias("c")).where("c.wanted").groupBy(F.col("c.cut").alias("cut"), "user_id").count()
    wanted = wanted.groupBy("cut").agg(F.count("*").alias("users"), F.sum("count").alias("wants"))

    cells = [
        F.struct(F.lit(i).alias("half_life"), F.lit(k).alias("cut"), F.col(f"s{i}_{k}").alias("score"), F.col(f"w{k}").alias("wanted"))
        for i in range(len(half_lives_s))
        for k in range(len(cuts_ms))
    ]
    scored = pairs.select("user_id", "product_id", F.explode(F.array(*cells)).alias("c")).select("user_id", "product_id", "c.*")
    order = Window.partitionBy("half_life", "cut", "user_id").orderBy(F.desc("score"), "product_id")
    listed = scored.where(F.col("score") >= floor).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_n)
    hits = listed.where("wanted").groupBy("half_life", "cut", "user_id").agg(F.count("*").alias("n"), F.min("rank").alias("best"))
    hits = hits.groupBy("half_life", "cut").agg(F.count("*").alias("hit_users"), F.sum("n").alias("hits"), F.sum(1 / F.col("best")).alias("reciprocal"))

    settings = events.sparkSession.createDataFrame(
        [(i, k, s, c) for i, s in enumerate(half_lives_s) for k, c in enumerate(cuts_ms)], "half_life int, cut int, half_life_s int, cut_ms long"
    )
    none = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
    found = settings.join(wanted, "cut", "left").join(hits, ["half_life", "cut"], "left")
    return found.select(
        "half_life_s", F.timestamp_millis("cut_ms").alias("cut_ts"), none("users"), none("hit_users"), none("wants"), none("hits"),
        F.when(F.col("users") > 0, F.coalesce("reciprocal", F.lit(0.0)) / F.col("users")).alias("mrr"),
    )

"""The recommendation changelog and the key-value store that serves it.

A changelog row is (user_id, recs, updated_ms, batch_id). A user's writes are
ordered by (batch_id, updated_ms); the last one wins whole and an empty list
deletes. Every "latest write" below is a ``max`` over the struct
(batch_id, updated_ms, recs), a declarative aggregate that Spark combines
map-side, so a user with a third of all rows is reduced before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halflife.config import STORE_KEY_PREFIX
from halflife.functions.columns import plain_double_text

CHANGELOG_COLUMNS = ["user_id", "recs", "updated_ms", "batch_id"]
DEFAULT_STORE_TTL_S = 30
DEFAULT_SERVE_N = 10
HOUR_MS = 3_600_000


def _version() -> Column:
    return F.struct(F.col("batch_id"), F.col("updated_ms"), F.col("recs"))


def unique_changelog(updates: DataFrame) -> DataFrame:
    """Rows equal in every column once."""
    return updates.select(*CHANGELOG_COLUMNS).distinct()


def latest_per_user(updates: DataFrame) -> DataFrame:
    """Each user's last write by (batch_id, updated_ms), empty lists included.
    Two different rows tied on both may be taken either way."""
    return (
        updates.groupBy("user_id")
        .agg(F.max(_version()).alias("_v"))
        .select(
            "user_id",
            F.col("_v.recs").alias("recs"),
            F.col("_v.updated_ms").alias("updated_ms"),
            F.col("_v.batch_id").alias("batch_id"),
        )
    )


def compact_per_batch(updates: DataFrame) -> DataFrame:
    """Each user's last list in each micro-batch; replaying the result gives the
    same store as replaying the whole changelog."""
    return (
        updates.groupBy("user_id", "batch_id")
        .agg(F.max(F.struct(F.col("updated_ms"), F.col("recs"))).alias("_v"))
        .select("user_id", "batch_id", F.col("_v.recs").alias("recs"), F.col("_v.updated_ms").alias("updated_ms"))
    )


def merged_serving(updates: DataFrame) -> DataFrame:
    """The serving table after applying the changelog to an empty table: users
    whose last write is non-empty, with that write's list and time."""
    return latest_per_user(updates).where(F.size("recs") > 0).select("user_id", "recs", "updated_ms")


def snapshot_at(updates: DataFrame, at_ms: int | float, ttl_s: float) -> DataFrame:
    """What the store holds at ``at_ms``: writes up to then, the last per user
    wins whole, empty lists delete, and keys expire ``ttl_s`` after a write."""
    upto = updates.where(F.col("updated_ms") <= F.lit(float(at_ms)))
    last = latest_per_user(upto)
    return last.where(
        (F.size("recs") > 0) & (F.col("updated_ms") + F.lit(ttl_s * 1000.0) > F.lit(float(at_ms)))
    ).select("user_id", "recs", "updated_ms")


# --- store layout ---------------------------------------------------------------------

def store_key(user_id: Column | str) -> Column:
    """``recs:{<user>}``: braces make the user id the cluster hash tag."""
    u = F.col(user_id) if isinstance(user_id, str) else user_id
    return F.concat(F.lit(STORE_KEY_PREFIX + ":{"), u, F.lit("}"))


def meta_text(title: Column, price: Column) -> Column:
    """``title|price``, with a null title or price written as empty text."""
    return F.concat(F.coalesce(title, F.lit("")), F.lit("|"), F.coalesce(plain_double_text(price), F.lit("")))


def scores_map(recs: Column) -> Column:
    return F.map_from_entries(F.transform(recs, lambda r: F.struct(r["product_id"], r["score"])))


def meta_map(recs: Column) -> Column:
    return F.map_from_entries(
        F.transform(recs, lambda r: F.struct(r["product_id"], meta_text(r["title"], r["price"])))
    )


def serving_rows(updates: DataFrame) -> DataFrame:
    """Both store keys of every changelog row, with the ranking map (product to
    score) and the metadata map (product to title and price text)."""
    key = store_key("user_id")
    return updates.select(
        "user_id",
        "batch_id",
        "updated_ms",
        key.alias("key"),
        F.concat(key, F.lit(":meta")).alias("meta_key"),
        scores_map(F.col("recs")).alias("scores"),
        meta_map(F.col("recs")).alias("meta"),
    )


def split_meta(text: Column) -> tuple[Column, Column]:
    """Title and price back from meta text: split at the last pipe, empty text
    gives null, the price text read as a double."""
    pattern = r"(?s)^(.*)\|([^|]*)$"
    title = F.nullif(F.regexp_extract(text, pattern, 1), F.lit(""))
    price = F.nullif(F.regexp_extract(text, pattern, 2), F.lit("")).try_cast("double")
    return title, price


def store_commands(rows: DataFrame, ttl_s: int = DEFAULT_STORE_TTL_S, with_txn: bool = False) -> DataFrame:
    """The commands a writer sends for each serving row, in order: DEL of both
    keys, then for a non-empty list ZADD, HSET and EXPIRE of each key.

    Input: the output of ``serving_rows``. With ``with_txn`` every row's commands
    share one transaction id that differs between rows.
    """
    keys = F.array(F.col("key"), F.col("meta_key"))
    empty = F.size(F.col("scores")) == 0
    null_scores = F.lit(None).cast("map<string,double>")
    null_meta = F.lit(None).cast("map<string,string>")
    null_ttl = F.lit(None).cast("int")

    def cmd(seq: int, name: str, target: Column, scores: Column, meta: Column, ttl: Column) -> Column:
        return F.struct(
            F.lit(seq).alias("seq"),
            F.lit(name).alias("command"),
            target.alias("target_keys"),
            scores.alias("scores"),
            meta.alias("meta"),
            ttl.alias("ttl_s"),
        )

    all_cmds = F.array(
        cmd(1, "DEL", keys, null_scores, null_meta, null_ttl),
        cmd(2, "ZADD", F.array(F.col("key")), F.col("scores"), null_meta, null_ttl),
        cmd(3, "HSET", F.array(F.col("meta_key")), null_scores, F.col("meta"), null_ttl),
        cmd(4, "EXPIRE", F.array(F.col("key")), null_scores, null_meta, F.lit(ttl_s)),
        cmd(5, "EXPIRE", F.array(F.col("meta_key")), null_scores, null_meta, F.lit(ttl_s)),
    )
    cmds = F.when(empty, F.slice(all_cmds, 1, 1)).otherwise(all_cmds)
    base = rows
    extra = []
    if with_txn:
        base = rows.withColumn("txn", F.monotonically_increasing_id())
        extra = ["txn"]
    out = base.select("user_id", "batch_id", "updated_ms", *extra, F.explode(cmds).alias("c"))
    return out.select(
        "user_id",
        "batch_id",
        "updated_ms",
        F.col("c.seq").cast("int").alias("seq"),
        F.col("c.command").alias("command"),
        F.col("c.target_keys").alias("target_keys"),
        F.col("c.scores").alias("scores"),
        F.col("c.meta").alias("meta"),
        F.col("c.ttl_s").cast("int").alias("ttl_s"),
        *extra,
    )


# --- answering requests against the store's history -----------------------------------

def latest_write_as_of(
    requests: DataFrame,
    updates: DataFrame,
    chunk_ms: int = HOUR_MS,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """For each request (request_id, user_id, at_ms, plus the ``carry``
    columns), the user's last write among writes with updated_ms <= at_ms, as
    struct ``latest`` (batch_id, updated_ms, recs), null when there is none.

    A per-user running maximum computed as a parallel prefix scan, so no user's
    whole history lands in one group:

    1. each (user, time chunk) reduces its writes to one maximum (partial
       aggregation, so hot chunks combine map-side);
    2. a window over those per-chunk maxima carries the maximum of all earlier
       chunks into each chunk (one row per active chunk, not per event);
    3. inside a chunk a running maximum over writes and requests ordered by time
       finishes the job, and the carry is merged in.
    """
    w = updates.select(
        "user_id",
        F.col("updated_ms").alias("_t"),
        F.floor(F.col("updated_ms") / F.lit(chunk_ms)).alias("_chunk"),
        _version().alias("_v"),
    )
    q = requests.where(F.col("user_id").isNotNull()).select(
        "request_id",
        "user_id",
        F.col("at_ms").alias("_t"),
        F.floor(F.col("at_ms") / F.lit(chunk_ms)).alias("_chunk"),
        *carry,
    )
    carried_nulls = [F.lit(None).cast(q.schema[c].dataType).alias(c) for c in carry]
    per_chunk = (
        w.select("user_id", "_chunk", "_v")
        .unionByName(q.select("user_id", "_chunk", F.lit(None).cast(w.schema["_v"].dataType).alias("_v")))
        .groupBy("user_id", "_chunk")
        .agg(F.max("_v").alias("_v"))
    )
    before = Window.partitionBy("user_id").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried_in = per_chunk.select("user_id", "_chunk", F.max("_v").over(before).alias("_carry"))

    merged = w.select(
        F.lit(None).cast("long").alias("request_id"), "user_id", "_t", "_chunk", F.lit(0).alias("_kind"), "_v",
        *carried_nulls,
    ).unionByName(
        q.select("request_id", "user_id", "_t", "_chunk", F.lit(1).alias("_kind"),
                 F.lit(None).cast(w.schema["_v"].dataType).alias("_v"), *carry)
    )
    upto = (
        Window.partitionBy("user_id", "_chunk")
        .orderBy("_t", "_kind")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running = merged.withColumn("_run", F.max("_v").over(upto)).where(F.col("_kind") == 1)
    joined = running.join(carried_in, ["user_id", "_chunk"], "left")
    return joined.select(
        "request_id",
        "user_id",
        F.col("_t").alias("at_ms"),
        *carry,
        F.greatest(F.col("_run"), F.col("_carry")).alias("latest"),
    )


def serve_requests(
    requests: DataFrame,
    updates: DataFrame,
    ttl_s: float,
    default_n: int = DEFAULT_SERVE_N,
    chunk_ms: int = HOUR_MS,
) -> DataFrame:
    """Answer page renders: for each request, the user's live list at the
    request time, in the store's served order (score descending, ties by
    product id descending), cut to the request's n, with title and price read
    back from the metadata text. Null users, n <= 0 and absent lists give no rows.

    ``requests``: request_id, user_id, request_ts, top_n.
    """
    req = requests.select(
        "request_id",
        "user_id",
        F.unix_millis("request_ts").cast("double").alias("at_ms"),
        F.coalesce(F.col("top_n"), F.lit(default_n)).alias("n"),
    ).where(F.col("n") > 0)
    found = latest_write_as_of(req, updates, chunk_ms, carry=("n",))
    live = found.where(
        F.col("latest").isNotNull()
        & (F.size("latest.recs") > 0)
        & (F.col("latest.updated_ms") + F.lit(ttl_s * 1000.0) > F.col("at_ms"))
    )

    def served_order(l, r):
        return (
            F.when(l["score"] > r["score"], F.lit(-1))
            .when(l["score"] < r["score"], F.lit(1))
            .when(l["product_id"] > r["product_id"], F.lit(-1))
            .when(l["product_id"] < r["product_id"], F.lit(1))
            .otherwise(F.lit(0))
        )

    ordered = F.slice(F.array_sort(F.col("latest.recs"), served_order), 1, F.col("n"))
    stored = F.transform(
        ordered,
        lambda r: F.struct(
            r["product_id"].alias("product_id"),
            r["score"].alias("score"),
            meta_text(r["title"], r["price"]).alias("meta"),
        ),
    )
    exploded = live.select("request_id", "user_id", F.posexplode(stored).alias("_pos", "_e"))
    title, price = split_meta(F.col("_e.meta"))
    return exploded.select(
        "request_id",
        "user_id",
        (F.col("_pos") + 1).cast("int").alias("position"),
        F.col("_e.product_id").alias("product_id"),
        title.alias("title"),
        price.alias("price"),
        F.col("_e.score").alias("score"),
    )

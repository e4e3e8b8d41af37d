"""Decoding bus records into click events, routing bad records, and encoding
events back into keyed records.

Decoding is one ``from_json`` projection per record: no shuffle, no Python.
Column pruning keeps the shuffles that follow narrow, so decode before any
de-duplication, never after.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from halflife.config import DEFAULT_WEIGHTS
from halflife.functions.columns import event_weight, iso_millis_text, parse_iso_instant
from halflife.sources.bus import IDENTITY

EVENT_FIELDS = ["user_id", "event_type", "category", "product_id", "event_ts"]

# Every field is read as text: a JSON number becomes its decimal text. A value is
# parsed as the one element of a list: text behind its closing brace then breaks the list
# or adds to it, where the parser would overlook it behind a plain object.
_PARSE_SCHEMA = T.ArrayType(T.StructType([T.StructField(f, T.StringType()) for f in EVENT_FIELDS]))
# Strict JSON: single quotes, a bare NaN and other lenient forms count as not JSON.
_PARSE_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

DECODED_COLUMNS = [
    "topic", "partition", "offset", "arrival_ts",
    "user_id", "event_type", "category", "product_id", "event_ts",
]

UNPARSEABLE = "unparseable"
NO_USER = "no_user"
NO_PRODUCT = "no_product"
SCORABLE = "scorable"


def _leaves_list_open(text: Column) -> Column:
    """Whether a value can't end the list it is put in. Where a bracket follows a brace, the value
    is tried as the field of an object: there, a bracket too many is an error."""
    inside = F.from_json(F.concat(F.lit('{"value":'), text, F.lit("}")), "value STRUCT<user_id: STRING>", _PARSE_OPTIONS)
    return ~text.contains("]") | ~text.rlike(r"\}\s*\]") | inside["value"].isNotNull()


def _parsed(value: Column) -> Column:
    """The objects found in a value as ``_found``: a list of one for a JSON object."""
    text = value.cast("string")
    # Plain comparisons settle nearly all records before a pattern is tried.
    ends = text.endswith("}") | text.rlike(r"\}\s*$")
    closed = F.when(ends & _leaves_list_open(text), F.concat(F.lit("["), text, F.lit("]")))
    return F.array(F.struct(F.from_json(closed, _PARSE_SCHEMA, _PARSE_OPTIONS).alias("_found")))


def _parse(records: DataFrame, keep: list[str], value: str = "value") -> DataFrame:
    """``keep`` columns plus the parsed fields and ``_object``: whether the value
    was a JSON object (null, blank, cut-off text, arrays, scalars and the
    literal null are not).

    The JSON text is parsed exactly once per record: the parsed list is
    expanded by a generator, and filters on its fields stay above the
    generator instead of being pushed below it (which would re-parse the text
    once per predicate).
    """
    expanded = records.select(*keep, F.inline(_parsed(F.col(value))))
    one = F.get("_found", F.lit(0))
    alone = F.coalesce((F.size("_found") == 1) & one.isNotNull(), F.lit(False))
    return expanded.select(*keep, *[F.when(alone, one[f]).alias(f) for f in EVENT_FIELDS], alone.alias("_object"))


def decode_events(records: DataFrame, value: str = "value", timestamp: str = "timestamp") -> DataFrame:
    """One row per input row: the record identity, its arrival time and the five
    event fields. Undecodable values give nulls in every event field, and the row
    stays. ``event_ts`` is the ISO-8601 instant truncated to milliseconds, else null."""
    p = _parse(records.withColumnRenamed(timestamp, "arrival_ts"), ["topic", "partition", "offset", "arrival_ts"], value)
    ok = F.col("_object")
    fields = [F.when(ok, F.col(f)).alias(f) for f in EVENT_FIELDS[:-1]]
    return p.select(
        "topic",
        "partition",
        "offset",
        "arrival_ts",
        *fields,
        F.when(ok, parse_iso_instant(F.col("event_ts"))).alias("event_ts"),
    )


def _outcome() -> Column:
    return (
        F.when(~F.col("_object"), F.lit(UNPARSEABLE))
        .when(F.col("user_id").isNull(), F.lit(NO_USER))
        .when(F.col("product_id").isNull(), F.lit(NO_PRODUCT))
        .otherwise(F.lit(SCORABLE))
    )


def quarantine_records(records: DataFrame) -> DataFrame:
    """Records the scorer can never use, with a reason: 'unparseable' when the
    value is not a JSON object, else 'no_user' when it names no user. Records
    with a user but no product pass."""
    p = _parse(records.withColumn("raw_value", F.col("value").cast("string")), [*IDENTITY, "timestamp", "raw_value"])
    return p.select(*IDENTITY, "timestamp", _outcome().alias("reason"), "raw_value").where(
        F.col("reason").isin(UNPARSEABLE, NO_USER)
    )


def route_records(records: DataFrame) -> DataFrame:
    """Decode and validate in one parse: the decoded columns, plus ``reason``
    ('unparseable' or 'no_user', null for accepted records) and ``raw_value``
    (the value as text, kept only for rejected records)."""
    p = _parse(
        records.withColumnRenamed("timestamp", "arrival_ts"),
        ["topic", "partition", "offset", "arrival_ts", "value"],
    )
    ok = F.col("_object")
    reason = F.when(~ok, F.lit(UNPARSEABLE)).when(F.col("user_id").isNull(), F.lit(NO_USER))
    fields = [F.when(ok, F.col(f)).alias(f) for f in EVENT_FIELDS[:-1]]
    return p.select(
        "topic",
        "partition",
        "offset",
        "arrival_ts",
        *fields,
        F.when(ok, parse_iso_instant(F.col("event_ts"))).alias("event_ts"),
        reason.alias("reason"),
        F.when(reason.isNotNull(), F.col("value").cast("string")).alias("raw_value"),
    )


def accepted_events(records: DataFrame) -> DataFrame:
    """Decoded events of the records that are not quarantined."""
    return decode_events(records).where(F.col("user_id").isNotNull())


def unique_records(df: DataFrame) -> DataFrame:
    """One row per record identity.

    Redelivered copies are exact copies, and every column here is a function of
    the record, so copies are whole-row duplicates: a hash aggregate on all
    columns removes them, combining copies map-side. Apply after decoding and
    projecting, so the shuffle carries narrow rows keyed by identity, which is
    never skewed.
    """
    return df.distinct()


def scorable_events(decoded: DataFrame) -> DataFrame:
    """Decoded events that name a product (an empty or unknown id still counts)."""
    return decoded.where(F.col("product_id").isNotNull())


def weighted_events(
    decoded: DataFrame,
    weights: tuple[tuple[str, float], ...] = DEFAULT_WEIGHTS,
    default_weight: float = 1.0,
) -> DataFrame:
    """Scorable events with a user, their intent weight and arrival epoch ms."""
    return decoded.where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull()).select(
        "topic",
        "partition",
        "offset",
        "user_id",
        "product_id",
        "event_type",
        F.unix_millis("arrival_ts").alias("arrival_ms"),
        event_weight("event_type", weights, default_weight).alias("weight"),
    )


def clean_weighted_events(records: DataFrame, **kw) -> DataFrame:
    """Raw bus records to weighted events, one per record identity.

    Decode and filter first (map-side), then de-duplicate the narrow rows: the
    only shuffle is keyed by record identity, which is never skewed.
    """
    return unique_records(weighted_events(decode_events(records), **kw))


def event_json() -> Column:
    """The five event fields as a JSON object in order; null fields are left out
    and event_ts is UTC ISO-8601 with three fraction digits and Z."""
    return F.to_json(
        F.struct(
            F.col("user_id"),
            F.col("event_type"),
            F.col("category"),
            F.col("product_id"),
            iso_millis_text("event_ts").alias("event_ts"),
        )
    )


def encode_events(events: DataFrame) -> DataFrame:
    """Keyed bus records: key = user id, value = ``event_json()``. The record
    identity columns are carried along when present."""
    carried = [c for c in ("topic", "partition", "offset") if c in events.columns]
    return events.select(*carried, F.col("user_id").alias("key"), event_json().alias("value"))


def bus_quality_summary(records: DataFrame) -> DataFrame:
    """Records and deliveries per validation outcome.

    The first aggregate collapses copies per identity (partial aggregation
    combines them map-side); the second is over at most four outcomes.
    """
    tagged = _parse(records, IDENTITY).select(*IDENTITY, _outcome().alias("outcome"))
    per_record = tagged.groupBy(*IDENTITY, "outcome").agg(F.count(F.lit(1)).alias("copies"))
    return per_record.groupBy("outcome").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("copies").cast("long").alias("deliveries"),
    )

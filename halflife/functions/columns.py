"""Scalar column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from halflife.config import DEFAULT_WEIGHTS

# ISO-8601 date and time with seconds, an optional fraction, and Z or an offset.
ISO_INSTANT_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?"
    r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)\z"
)

SCORE_DECIMALS = 4


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_weight(
    event_type: Column | str,
    weights: tuple[tuple[str, float], ...] = DEFAULT_WEIGHTS,
    default: float = 1.0,
) -> Column:
    """Intent weight of an event type, matched exactly; others and null get the default."""
    et = _col(event_type)
    expr = None
    for name, w in weights:
        cond = et == F.lit(name)
        expr = F.when(cond, F.lit(float(w))) if expr is None else expr.when(cond, F.lit(float(w)))
    if expr is None:
        return F.lit(float(default))
    return expr.otherwise(F.lit(float(default)))


def decay_factor(now_ms: Column | str | int, then_ms: Column | str, half_life_ms: float) -> Column:
    """0.5 ** (max(0, now - then) / half_life): how much of a score at `then` is left at `now`.

    The exponent is relative to `now`, never absolute, so it cannot overflow.
    """
    now = F.lit(now_ms) if isinstance(now_ms, int) else _col(now_ms)
    elapsed = F.greatest(F.lit(0).cast("double"), (now - _col(then_ms)).cast("double"))
    return F.pow(F.lit(0.5), elapsed / F.lit(float(half_life_ms)))


def round_score(score: Column | str) -> Column:
    """Round a score to 4 decimal places, halves away from zero."""
    return F.round(_col(score), SCORE_DECIMALS)


def parse_iso_instant(text: Column | str) -> Column:
    """Instant written as ISO-8601 date-time with seconds and a zone, truncated to
    milliseconds; anything else (epoch numbers, junk, no zone) gives null."""
    t = _col(text)
    value = F.when(t.rlike(ISO_INSTANT_PATTERN), t.try_cast("timestamp"))
    return F.timestamp_millis(F.unix_millis(value))


def iso_millis_text(ts: Column | str) -> Column:
    """A timestamp as UTC ISO-8601 text with exactly three fraction digits and Z,
    whatever the session time zone."""
    utc_wall = F.to_utc_timestamp(_col(ts), F.current_timezone())
    return F.date_format(utc_wall, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")


def epoch_ms_of_ntz(ts: Column | str) -> Column:
    """Epoch milliseconds of a TIMESTAMP_NTZ read as UTC wall-clock time,
    independent of the session time zone."""
    c = _col(ts)
    day_ms = F.unix_date(F.to_date(c)).cast("long") * F.lit(86_400_000)
    sec = F.date_part(F.lit("SECOND"), c)
    return (
        day_ms
        + F.hour(c).cast("long") * 3_600_000
        + F.minute(c).cast("long") * 60_000
        + F.floor(sec * 1000).cast("long")
    )


def plain_double_text(x: Column | str) -> Column:
    """Shortest decimal text that reads back as the same double, in plain notation
    with at least one fraction digit (379.0, 49.9, 12500000.0); null stays null.

    Spark writes the shortest text already; only magnitudes it puts in E
    notation are rewritten: from 1e20 up as an integer, below as a decimal with
    up to 18 fraction digits. Beyond 1e38 the E text is kept.
    """
    c = _col(x)
    s = c.cast("string")
    small = F.regexp_replace(
        F.regexp_replace(c.try_cast("decimal(38,18)").cast("string"), r"0+$", ""), r"\.$", ".0"
    )
    big = F.concat(c.try_cast("decimal(38,0)").cast("string"), F.lit(".0"))
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when(~s.contains("E"), s)
        .when(F.abs(c) >= F.lit(1e20), F.coalesce(big, s))
        .otherwise(F.coalesce(small, s))
    )


def hash_bucket(key: Column | str, salt: str, n: int) -> Column:
    """Repeatable bucket in [0, n): pmod of Spark's 32-bit Murmur3 hash (seed 42) of
    the key followed by the salt text. Different salts give independent draws."""
    return F.pmod(F.hash(_col(key), F.lit(salt)), F.lit(n))

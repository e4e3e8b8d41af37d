"""Column expressions used by the operators. All are built-in Spark functions,
so they stay inside whole-stage code generation."""

from halflife.functions.columns import (
    decay_factor,
    epoch_ms_of_ntz,
    event_weight,
    hash_bucket,
    iso_millis_text,
    parse_iso_instant,
    plain_double_text,
    round_score,
)

__all__ = [
    "decay_factor",
    "epoch_ms_of_ntz",
    "event_weight",
    "hash_bucket",
    "iso_millis_text",
    "parse_iso_instant",
    "plain_double_text",
    "round_score",
]

"""Scoring parameters shared by the batch, incremental and streaming paths."""

from __future__ import annotations

from dataclasses import dataclass

# Intent weight of each event type; any other type, or none, weighs 1.0.
DEFAULT_WEIGHTS: tuple[tuple[str, float], ...] = (
    ("view", 1.0),
    ("search", 1.5),
    ("cart", 4.0),
    ("purchase", 8.0),
)

# Topic that carries the click events on the bus.
CLICK_TOPIC = "shop-clicks"

# Prefix of the store keys; the user id is wrapped in braces as a cluster hash
# tag so that a user's ranking key and metadata key live in one slot.
STORE_KEY_PREFIX = "recs"

MS_PER_SECOND = 1000


@dataclass(frozen=True)
class ScoringConfig:
    """How events turn into scores and lists.

    weights: event type to weight; matched exactly (case and spaces matter).
    default_weight: weight of any other type, empty or null.
    half_life_s: seconds after which an event's contribution halves.
    floor: scores below it are forgotten.
    max_tracked: products kept per user in state (the cap).
    top_n: length of a served list.
    sweep_ms: delay of the per-user sweep timer after activity.
    """

    weights: tuple[tuple[str, float], ...] = DEFAULT_WEIGHTS
    default_weight: float = 1.0
    half_life_s: float = 120.0
    floor: float = 0.05
    max_tracked: int = 50
    top_n: int = 10
    sweep_ms: int = 2000

    @property
    def half_life_ms(self) -> float:
        return self.half_life_s * MS_PER_SECOND

    def weight_of(self, event_type: str | None) -> float:
        return dict(self.weights).get(event_type, self.default_weight)

    def with_half_life(self, half_life_s: float) -> "ScoringConfig":
        return ScoringConfig(
            weights=self.weights,
            default_weight=self.default_weight,
            half_life_s=half_life_s,
            floor=self.floor,
            max_tracked=self.max_tracked,
            top_n=self.top_n,
            sweep_ms=self.sweep_ms,
        )

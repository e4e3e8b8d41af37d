"""The stateful per-user scorer.

``transformWithState`` with these rules for each user:

- state: the user's tracked products, their scores, the common anchor time (scores
  are stored lazily and aged on read) and the time of the one pending sweep; a
  future sweep is left alone and only an overdue one is replaced;
- input call: age the stored scores to the user's clock, add the new events,
  prune below the floor, keep the best ``max_tracked``, store, make sure a sweep
  is pending and emit the current top n;
- timer call: age, prune and cap again; with survivors store them and re-arm,
  without any clear the state and emit an empty list as a tombstone.

With sweeps, users are kept in groups by hash: a call, a state value and a timer for each
group, not for each user, so the number of calls does not grow with the users. Without
sweeps, the user is the key.

Clocks:

- ``event``: a user's clock is the latest arrival time seen; an older event adds
  its weight already decayed to the clock, so no buffering is needed. Sweeps use
  the watermark as "now" and need a watermark on the input.
- ``processing``: all rows of a call share the processing time; the anchor never
  moves back.

State is bounded by the floor and the cap (unless pruning inside state is turned
off), and lives in the RocksDB state store, on disk and checkpointed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from halflife.config import ScoringConfig
from halflife.session import ensure_state_store
from halflife.streaming.packets import SLICE_ROWS, slices, to_packet, unpacked

STATE_SCHEMA = "product_ids ARRAY<STRING>, scores ARRAY<DOUBLE>, anchor_ms BIGINT, timer_ms BIGINT"
OUTPUT_SCHEMA = "user_id STRING, updated_ms DOUBLE, recs ARRAY<STRUCT<product_id: STRING, score: DOUBLE>>"
INPUT_COLUMNS = ["user_id", "product_id", "weight", "arrival_ms"]

CLOCKS = ("event", "processing")
GROUPS = 1 << 10


def rank_items(scores: dict[str, float], k: int) -> list[tuple[str, float]]:
    """The k best (product, score): score descending, then product id ascending."""
    items = sorted(scores.items(), key=lambda kv: (-kv[1], kv[0]))
    return items[:k]


@dataclass(frozen=True)
class Affinities:
    """A user's scores as they stand at ``at_ms``, and when they are next looked over."""

    scores: dict[str, float]
    at_ms: int
    sweep_ms: int | None = None

    def later(self, now_ms: int, half_life_ms: float) -> Affinities:
        """The same affinities at ``now_ms``; time never runs back."""
        if now_ms <= self.at_ms:
            return self
        left = 0.5 ** ((now_ms - self.at_ms) / half_life_ms)
        return replace(self, scores={p: s * left for p, s in self.scores.items()}, at_ms=now_ms)

    def plus(self, gains: dict[str, float]) -> Affinities:
        return replace(self, scores=self.scores | {p: self.scores.get(p, 0.0) + g for p, g in gains.items()})

    def best(self, floor: float, k: int) -> dict[str, float]:
        """The k best products of those that have not faded."""
        return dict(rank_items({p: s for p, s in self.scores.items() if s >= floor}, k))


def settle(user: Affinities, cfg: ScoringConfig, swept: bool, prune: bool = True, sweeps: bool = True) -> Affinities | None:
    """What to keep of a user after new events, or after a sweep when ``swept``.

    None when a sweep finds nothing left. A sweep that still lies ahead stays; otherwise
    the next one is due an interval from now.
    """
    scores = user.best(cfg.floor, cfg.max_tracked) if prune or swept else user.scores
    if swept and not scores:
        return None
    ahead = not swept and user.sweep_ms is not None and user.sweep_ms > user.at_ms
    due = user.sweep_ms if ahead or not sweeps else int(user.at_ms + cfg.sweep_ms)
    return Affinities(scores, user.at_ms, due)


class AffinityProcessor(StatefulProcessor):
    """Carries a user's affinities between Spark's state and timers and ``settle``."""

    def __init__(self, cfg: ScoringConfig, clock: str = "event", sweeps: bool = True, prune_state: bool = True):
        if clock not in CLOCKS:
            raise ValueError(f"unknown clock {clock!r}; expected one of {CLOCKS}")
        self.cfg = cfg
        self.clock = clock
        self.sweeps = sweeps
        self.prune_state = prune_state

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getValueState("affinity", STATE_SCHEMA)

    def handleInputRows(self, key, rows: Iterator, timerValues) -> Iterator:
        """Add the user's events a slice at a time, so memory is bounded by one slice and the
        tracked products, however many events a hot user sends."""
        known = user = self._stored()
        for events in self._slices(rows):
            user = self._plus(user, timerValues, *events)
        if user is not None:
            yield self._store(key[0], known.sweep_ms if known else None, user, settle(user, self.cfg, False, self.prune_state, self.sweeps))

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator:
        user = (self._stored() or Affinities({}, 0)).later(self._sweep_time(timerValues), self.cfg.half_life_ms)
        yield self._store(key[0], None, user, settle(user, self.cfg, True))

    def close(self) -> None:
        pass

    def _sweep_time(self, timerValues) -> int:
        return int(timerValues.getCurrentProcessingTimeInMs() if self.clock == "processing" else timerValues.getCurrentWatermarkInMs())

    def _plus(self, user: Affinities | None, timerValues, latest: int, products: list, weights: list, arrivals: Iterable[int]) -> Affinities:
        """The user after a slice of events."""
        now = int(timerValues.getCurrentProcessingTimeInMs() if self.clock == "processing" else latest)
        user = (user or Affinities({}, now)).later(now, self.cfg.half_life_ms)
        gains: dict[str, float] = {}
        # Most users send a few events, for which a loop takes a fraction of pandas' fixed costs.
        for product, weight, arrival in zip(products, weights, arrivals):
            if isinstance(product, str):
                left = 0.5 ** ((user.at_ms - arrival) / self.cfg.half_life_ms) if self.clock == "event" else 1.0
                gains[product] = gains.get(product, 0.0) + weight * left
        return user.plus(gains)

    def _best(self, user: Affinities, kept: Affinities | None) -> dict[str, float]:
        """The list that a user gets."""
        return (kept or replace(user, scores={})).best(self.cfg.floor, self.cfg.top_n)

    def _slices(self, rows: Iterator[pd.DataFrame]) -> Iterator[tuple[int, list, list, list]]:
        """The latest arrival time, and products, weights and arrival times of the events in each frame."""
        for events in rows:
            if not events.empty:
                yield events["arrival_ms"].max(), events["product_id"].tolist(), events["weight"].tolist(), events["arrival_ms"].tolist()

    def _row(self, name: str, updated_ms: float, recs: list[dict]) -> pd.DataFrame:
        return pd.DataFrame({"user_id": [name], "updated_ms": [updated_ms], "recs": [recs]})

    def _stored(self) -> Affinities | None:
        row = self.state.get()
        if row is None:
            return None
        products, scores, at_ms, sweep_ms = row
        return Affinities(dict(zip(products, map(float, scores), strict=True)), int(at_ms), None if sweep_ms is None else int(sweep_ms))

    def _store(self, name: str, armed_ms: int | None, user: Affinities, kept: Affinities | None):
        """Make state and timer match what is kept, and give the user's list."""
        due = kept.sweep_ms if kept else None
        if due != armed_ms:
            if armed_ms is not None:
                self.handle.deleteTimer(armed_ms)
            if due is not None:
                self.handle.registerTimer(due)
        if kept is None:
            self.state.clear()
        else:
            self.state.update((list(kept.scores), list(kept.scores.values()), kept.at_ms, due))
        recs = [{"product_id": p, "score": s} for p, s in self._best(user, kept).items()]
        return self._row(name, float(user.at_ms), recs)


class SlicedAffinityProcessor(AffinityProcessor):
    """The same for the rows of ``combined``. A frame for each user, in and out, would take most
    of the time: there is a call for every user."""

    def _slices(self, rows: Iterator[Row]) -> Iterator[tuple[int, list, list, list]]:
        for row in rows:
            yield row.arrival_ms, row.product_ids, row.weights, [row.arrival_ms] * len(row.product_ids)

    def _row(self, name: str, updated_ms: float, recs: list[dict]) -> Row:
        return Row(user_id=name, updated_ms=updated_ms, recs=recs)


class GroupedAffinityProcessor(AffinityProcessor):
    """The same for groups of users, with one call, one state value and one timer for each group.

    Every user keeps scores and a pending sweep of its own. Spark's timer stands at the
    first of these; when it fires, the users that are due are swept and the others left alone.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getValueState("affinities", "users BINARY")

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        users = self._users()
        armed_ms, fresh = first_sweep(users), set()
        half_life_ms = None if self.clock == "processing" else self.cfg.half_life_ms
        for sums in slices((b for row in rows for b in pa.ipc.open_stream(row.users)), SLICE_ROWS):
            for name, latest, products, weights in zip(*summed(separate(sums), half_life_ms)[0].to_pydict().values()):
                users[name] = self._plus(users.get(name), timerValues, latest, products, weights, repeat(latest))
                fresh.add(name)
        yield self._keep(users, armed_ms, {name: settle(users[name], self.cfg, False, self.prune_state) for name in fresh})

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        users, now = self._users(), self._sweep_time(timerValues)
        due = {name: user.later(now, self.cfg.half_life_ms) for name, user in users.items() if user.sweep_ms <= now}
        yield self._keep(users | due, None, {name: settle(user, self.cfg, True) for name, user in due.items()})

    def _users(self) -> dict[str, Affinities]:
        stored = self.state.get()
        if stored is None:
            return {}
        names, *columns = pa.ipc.open_stream(stored[0]).read_all().to_pydict().values()
        return {name: Affinities(dict(zip(products, scores)), at_ms, sweep_ms) for name, at_ms, sweep_ms, products, scores in zip(names, *columns)}

    def _keep(self, users: dict[str, Affinities], armed_ms: int | None, settled: dict[str, Affinities | None]) -> Row:
        """Make state and timer match what is kept, and give the lists of the ``settled`` users."""
        products, scores = score_lists([self._best(users[name], kept) for name, kept in settled.items()])
        recs = pa.ListArray.from_arrays(products.offsets, pa.StructArray.from_arrays([products.values, scores.values], ["product_id", "score"]))
        times = pa.array([float(users[name].at_ms) for name in settled], pa.float64())
        lists = pa.table([pa.array(settled, pa.string()), times, recs], ["user_id", "updated_ms", "recs"])
        left = {name: user for name, user in (users | settled).items() if user is not None}
        due = first_sweep(left)
        if due != armed_ms:
            if armed_ms is not None:
                self.handle.deleteTimer(armed_ms)
            if due is not None:
                self.handle.registerTimer(due)
        if left:
            clocks = (pa.array([getattr(user, c) for user in left.values()], pa.int64()) for c in ("at_ms", "sweep_ms"))
            columns = [pa.array(left, pa.string()), *clocks, *score_lists([user.scores for user in left.values()])]
            self.state.update((to_packet(pa.table(columns, ["user_id", "at_ms", "sweep_ms", "product_ids", "scores"])),))
        else:
            self.state.clear()
        return Row(lists=to_packet(lists))


def first_sweep(users: dict[str, Affinities]) -> int | None:
    return min((user.sweep_ms for user in users.values()), default=None)


def score_lists(scores: list[dict[str, float]]) -> tuple[pa.ListArray, pa.ListArray]:
    """The products of each entry, and their scores."""
    ends = pa.array(np.cumsum([0, *map(len, scores)]), pa.int32())
    products, values = pa.array([p for s in scores for p in s], pa.string()), pa.array([v for s in scores for v in s.values()], pa.float64())
    return pa.ListArray.from_arrays(ends, products), pa.ListArray.from_arrays(ends, values)


def summed(events: pa.Table, half_life_ms: float | None) -> tuple[pa.RecordBatch, np.ndarray]:
    """A row for each user, as in ``combined``, and each event's row."""
    users, products = (events[c].combine_chunks().dictionary_encode() for c in ("user_id", "product_id"))
    user, product = (x.indices.fill_null(-1).to_numpy().astype(np.int64) for x in (users, products))
    arrivals, weights = events["arrival_ms"].to_numpy(), events["weight"].to_numpy()
    latest = np.full(len(users.dictionary), np.iinfo(np.int64).min)
    np.maximum.at(latest, user, arrivals)
    if half_life_ms is not None:
        weights = weights * 0.5 ** ((latest[user] - arrivals) / half_life_ms)
    named, n = product >= 0, max(1, len(products.dictionary))
    pairs, pair = np.unique(user[named] * n + product[named], return_inverse=True)
    ends = pa.array(np.searchsorted(pairs, np.arange(len(latest) + 1) * n), pa.int32())
    lists = [products.dictionary.take(pa.array(pairs % n)), pa.array(np.bincount(pair, weights[named], len(pairs)).astype(np.float64))]
    columns = [users.dictionary, pa.array(latest), *(pa.ListArray.from_arrays(ends, x) for x in lists)]
    return pa.RecordBatch.from_arrays(columns, ["user_id", "arrival_ms", "product_ids", "weights"]), user


def separate(sums: pa.Table) -> pa.Table:
    """Sums of users as events again: one for each product, and one without a product for each user."""
    sums = sums.combine_chunks()
    products, weights = (sums[c].combine_chunks() for c in ("product_ids", "weights"))
    owner = pa.concat_arrays([products.value_parent_indices().cast(pa.int64()), pa.array(np.arange(len(sums)))])
    none = len(sums)
    return pa.table({
        "user_id": sums["user_id"].take(owner),
        "product_id": pa.concat_arrays([products.flatten(), pa.nulls(none, pa.string())]),
        "weight": pa.concat_arrays([weights.flatten(), pa.array(np.zeros(none))]),
        "arrival_ms": sums["arrival_ms"].take(owner),
    })


def combined(events: DataFrame, half_life_ms: float | None, groups: int | None = None) -> DataFrame:
    """Fewer rows with the same effect on scores: one for each user in a slice of a task's events,
    with the products and the sums of their weights as they stand at the user's latest event.
    Without a half-life, on the processing clock, weights just add up. With ``groups``, users are
    dealt into so many by hash, and the rows of a group are one packet.

    So a hot user's events are added where they are read, in as many tasks as hold them, and
    the one task that keeps the user's state gets little more than a row for each of these.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, SLICE_ROWS):
            yield summed(rows, half_life_ms)[0]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, SLICE_ROWS):
            sums, user = summed(rows, half_life_ms)
            group = np.zeros(len(sums), np.int32)
            group[user] = rows["_group"].to_numpy()
            order = np.argsort(group, kind="stable")
            sums, group = pa.table(sums).take(pa.array(order)), group[order]
            starts = np.flatnonzero(np.append(True, np.diff(group) != 0))
            packed = [to_packet(sums.slice(a, b - a)) for a, b in zip(starts, np.append(starts[1:], len(group)))]
            yield pa.RecordBatch.from_arrays([pa.array(group[starts]), pa.array(packed, pa.binary())], ["_group", "users"])

    if groups is None:
        return events.select(*INPUT_COLUMNS).mapInArrow(add, "user_id string, arrival_ms long, product_ids array<string>, weights array<double>")
    group = F.pmod(F.xxhash64("user_id"), F.lit(groups)).cast("int").alias("_group")
    return events.select(*INPUT_COLUMNS, group).mapInArrow(pack, "_group int, users binary")


def score_stream(
    events: DataFrame,
    cfg: ScoringConfig,
    clock: str = "event",
    sweeps: bool = True,
    prune_state: bool = True,
    groups: int = GROUPS,
) -> DataFrame:
    """Apply the scorer to a stream of weighted events (user_id, product_id,
    weight, arrival_ms). Event-clock sweeps need a watermark on the input.

    With sweeps, users are kept in ``groups``: each user is looked over every few seconds, and
    calls and timers for single users would take most of the time. Without, a user's state is
    touched only by the user's own events, so each has a key. A checkpoint keeps its number of groups.

    Output: an update-mode changelog (user_id, updated_ms, recs) with unrounded
    scores; one row per user with input in a micro-batch and one per sweep.
    """
    if clock == "processing":
        time_mode = "processingTime"
    elif sweeps:
        time_mode = "eventTime"
    else:
        time_mode = "none"
    ensure_state_store(events.sparkSession)
    half_life_ms = None if clock == "processing" else cfg.half_life_ms
    if sweeps:
        grouped = combined(events, half_life_ms, groups).groupBy("_group")
        processor = GroupedAffinityProcessor(cfg, clock=clock, prune_state=prune_state)
        return grouped.transformWithState(processor, "lists binary", "Update", time_mode).mapInArrow(unpacked, OUTPUT_SCHEMA)
    processor = SlicedAffinityProcessor(cfg, clock=clock, sweeps=False, prune_state=prune_state)
    return combined(events, half_life_ms).groupBy("user_id").transformWithState(processor, OUTPUT_SCHEMA, "Update", time_mode)

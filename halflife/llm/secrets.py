"""Secrets in texts: fixed patterns, and a sequence model for what they miss.

A linear-chain conditional random field tags each token as the begin of a secret, its
inside, or outside. It learns from the secrets that the patterns find, but sees shapes,
neighbouring words and features of the whole text, so it also knows them elsewhere.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halflife.llm.columns import quoted
from halflife.llm.quality import minimise
from halflife.llm.text_hashing import WordHasher, text_slices

ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
KINDS = ("assign", "access", "hex", "tagged")
_HEX_DIGIT = bytes(int(chr(b) in "0123456789abcdef") for b in range(256))

OUTSIDE, BEGIN, INSIDE = range(3)
CONTEXT_BITS = 12
# A token's kind of byte: white space, part of a word or value, or other marks.
_KIND = np.ones(256, dtype=np.uint8)
_KIND[[b for b in range(128) if not chr(b).isalnum() and chr(b) not in "+/_.-"]] = 2
_KIND[[0x20, *range(0x09, 0x0E)]] = 0
_KIND_OF = _KIND.tobytes()
_DIGIT, _LOWER, _UPPER = (bytes(int(a <= chr(b) <= z) for b in range(256)) for a, z in ("09", "az", "AZ"))
FEATURES = 256 + 3 * (1 << CONTEXT_BITS)


def known_secrets(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of every match of the patterns that is long enough, in order."""
    found = []
    if "=" in text or ":" in text:
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    if b"\1" * 24 in text.encode("utf-8", "replace").translate(_HEX_DIGIT):
        found += [(m.start(), 2, m.end()) for m in HEX.finditer(text) if len(m[0]) >= 24]
    return sorted(found)


def token_features(hasher: WordHasher, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Begin and end byte of each token, its text's first token, and its feature numbers."""
    raw = data.tobytes()
    kind = np.frombuffer(raw.translate(_KIND_OF), dtype=np.uint8)
    edge = np.zeros(len(kind) + 1, dtype=bool)
    edge[starts] = edge[-1] = True
    edge[1:-1] |= kind[1:] != kind[:-1]
    cuts = np.flatnonzero(edge)
    solid = kind[cuts[:-1]] > 0 if len(kind) else np.zeros(0, dtype=bool)
    begin, end = cuts[:-1][solid], cuts[1:][solid]
    first = np.searchsorted(begin, starts)
    if not len(begin):
        return begin, end, first, np.zeros((0, 8), dtype=np.int64)
    hasher.words(data, starts)
    words = (hasher.ranges(begin, end) >> np.uint64(64 - CONTEXT_BITS)).astype(np.int64)
    length = end - begin

    def share(table: bytes) -> tuple[np.ndarray, np.ndarray]:
        total = np.concatenate(([0], np.cumsum(np.frombuffer(raw.translate(table), dtype=np.uint8), dtype=np.int64)))
        own = total[end] - total[begin]
        return own, total[starts[1:]] - total[starts[:-1]]

    (digits, of_text), (lower, _), (upper, _) = share(_DIGIT), share(_LOWER), share(_UPPER)
    text = np.searchsorted(first, np.arange(len(begin)), side="right") - 1
    size = np.searchsorted([3, 6, 10, 16, 20, 24, 40], length, side="right")
    quarter = lambda part: (3 * part + length - 1) // length
    shape = quarter(digits) * 16 + quarter(lower) * 4 + quarter(upper)
    per_text = np.maximum(1, np.diff(starts))
    file = np.searchsorted([0.0005, 0.005, 0.05], of_text / per_text)[text] * 4 + np.searchsorted([300, 3000, 30000], per_text)[text]

    def beside(values: np.ndarray, by: int, none: int) -> np.ndarray:
        at = np.arange(len(values)) + by
        inside = (at >= first[text]) & (at < first[text + 1])
        return np.where(inside, values[np.clip(at, 0, len(values) - 1)], none)

    context = 1 << CONTEXT_BITS
    long = (length >= 10) & (digits > 0)
    columns = [
        shape, 64 + size, 80 + file, 96 + beside(size, 1, 8), 112 + 2 * long + (kind[begin] == 2), 128 + shape * (length >= 10),
        256 + beside(words, -1, 0), 256 + context + beside(words, -2, 0), 256 + 2 * context + beside(words, 1, 0),
    ]
    return begin, end, first, np.stack(columns, axis=1)


@dataclass(frozen=True)
class SecretTagger:
    """Weights of each tag for each feature, and of each step from tag to tag."""

    weights: np.ndarray
    steps: np.ndarray

    def tags(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The best tags of all tokens.

        Where a token's features speak so clearly for the outside that no neighbours could
        outweigh them, every best path is outside there; the path in between such tokens
        is then found on its own.
        """
        scores = self.weights[features].sum(axis=1)
        tags = np.zeros(len(scores), dtype=np.int8)
        s = self.steps
        sway = max(s[p, y] + s[y, n] - s[p, OUTSIDE] - s[OUTSIDE, n] for p in range(3) for n in range(3) for y in (BEGIN, INSIDE))
        open_ = scores[:, OUTSIDE] - scores[:, 1:].max(axis=1) <= sway + 1e-6
        if not open_.any():
            return tags
        at = np.flatnonzero(open_)
        new = np.concatenate(([True], (np.diff(at) > 1) | np.isin(at[1:], first)))
        begin = at[new]
        length = np.diff(np.append(np.flatnonzero(new), len(at)))
        for n in np.unique(length):
            where = begin[length == n][:, None] + np.arange(n)
            best, back = s[OUTSIDE] + scores[where[:, 0]], []
            for k in range(1, n):
                ways = best[:, :, None] + s
                back.append(ways.argmax(axis=1))
                best = ways.max(axis=1) + scores[where[:, k]]
            tag = (best + s[:, OUTSIDE]).argmax(axis=1)
            tags[where[:, n - 1]] = tag
            for k in range(n - 2, -1, -1):
                tag = back[k][np.arange(len(tag)), tag]
                tags[where[:, k]] = tag
        return tags


def fit_tagger(features: np.ndarray, tags: np.ndarray, penalty: float = 1e-4, rounds: int = 60) -> SecretTagger:
    """Fit on windows of tokens, all of one length: ``features`` is (window, token, feature)."""
    n, length, _ = features.shape
    known, compact = np.unique(features, return_inverse=True)
    compact = compact.reshape(features.shape)
    size = 3 * len(known)
    flat = compact.reshape(n * length, -1)
    gold = np.eye(3)[tags]
    gold_steps = np.einsum("wta,wtb->ab", gold[:, :-1], gold[:, 1:])
    log_sum = lambda x, axis: np.logaddexp.reduce(x, axis=axis)

    def loss(x: np.ndarray) -> tuple[float, np.ndarray]:
        weights, steps = x[:size].reshape(-1, 3), x[size:].reshape(3, 3)
        scores = weights[flat].sum(axis=1).reshape(n, length, 3)
        ahead, behind = [scores[:, 0]], [np.zeros((n, 3))]
        for t in range(1, length):
            ahead.append(log_sum(ahead[-1][:, :, None] + steps, 1) + scores[:, t])
            behind.append(log_sum(steps + (scores[:, length - t] + behind[-1])[:, None, :], 2))
        behind.reverse()
        total = log_sum(ahead[-1], 1)
        chance = np.exp(np.stack(ahead, 1) + np.stack(behind, 1) - total[:, None, None])
        moved = sum(np.exp(ahead[t][:, :, None] + steps + (scores[:, t + 1] + behind[t + 1])[:, None, :] - total[:, None, None]).sum(0) for t in range(length - 1))
        value = (total.sum() - (scores * gold).sum() - (steps * gold_steps).sum()) / n + penalty / 2 * (x @ x)
        wrong = (chance - gold).reshape(-1, 3) / n
        slope = np.stack([np.bincount(flat.ravel(), np.repeat(wrong[:, y], flat.shape[1]), minlength=len(known)) for y in range(3)], axis=1)
        return value, np.concatenate((slope.ravel(), ((moved - gold_steps) / n).ravel())) + penalty * x

    best = minimise(loss, np.zeros(size + 9), rounds)
    weights = np.zeros((FEATURES, 3), dtype=np.float32)
    # A feature that was never seen speaks for the outside as little as for a secret.
    weights[known] = best[:size].reshape(-1, 3)
    return SecretTagger(weights, best[size:].reshape(3, 3))


def _characters(data: np.ndarray) -> np.ndarray:
    """How many characters begin before each byte."""
    return np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))


def _windows(batches: Iterator[pa.RecordBatch], length: int, plain: int) -> Iterator[pa.RecordBatch]:
    """Windows around known secrets and a few others of each text, with their tags."""
    hasher = WordHasher()
    for batch in batches:
        features_out, tags_out = [], []
        for at, last, data, starts in text_slices(batch.column("text")):
            begin, end, first, features = token_features(hasher, data, starts)
            for i in range(last - at):
                own = slice(first[i], first[i + 1])
                if own.stop - own.start < length:
                    continue
                raw = data[starts[i] : starts[i + 1]]
                characters = _characters(raw)
                starts_at, ends_at = characters[begin[own] - starts[i]], characters[end[own] - starts[i]]
                tags, centres = np.zeros(own.stop - own.start, dtype=np.int64), []
                text = raw.tobytes().decode()
                for start, kind, stop in known_secrets(text):
                    start = ASSIGN.match(text, start).start(2) if kind == 0 else start
                    inside = np.flatnonzero((starts_at >= start) & (ends_at <= stop))
                    if len(inside) and not tags[inside].any():
                        tags[inside] = INSIDE
                        tags[inside[0]] = BEGIN
                        centres.append(inside[0])
                rng = np.random.default_rng(len(text))
                if len(centres) > MOST_WINDOWS:
                    centres = rng.choice(centres, MOST_WINDOWS, replace=False)
                spread = rng.integers(0, len(tags), plain)
                for centre in (*centres, *spread):
                    low = min(max(0, centre - length // 2), len(tags) - length)
                    features_out.append(features[own][low : low + length].ravel().astype(np.int32))
                    tags_out.append(tags[low : low + length].astype(np.int8))
        if tags_out:
            yield pa.record_batch({"features": pa.array(features_out, pa.list_(pa.int32())), "tags": pa.array(tags_out, pa.list_(pa.int8()))})


#: No single text fills the sample that a model is fitted on.
MOST_WINDOWS = 50


def fit_on_known_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", most_texts: int = 1000, window: int = 20) -> SecretTagger | None:
    """Fit on at most ``most_texts`` texts with known secrets and as many without.

    They are chosen by a hash of their ids. Of one text, at most ``MOST_WINDOWS`` secrets are
    learned from. Without any known secret there is no model.
    """
    texts = docs.select(F.xxhash64(quoted(id_column)).alias("order"), F.col(quoted(text_column)).cast("string").alias("text")).where("text IS NOT NULL")
    likely = F.col("text").rlike(r"(?i:password|passwd|secret|token|api_?key)[\"']? *[:=]|AKIA[A-Z0-9]{16}|[0-9a-f]{24}")
    # Only hashes are sorted in one task; the chosen texts are fetched after that.
    texts, key = texts.withColumn("content", F.xxhash64("text")), ["order", "content"]
    chosen = [texts.where(c).select(key).distinct().orderBy(key).limit(most_texts) for c in (likely, ~likely)]
    sample = texts.join(F.broadcast(chosen[0].union(chosen[1])), key, "left_semi").dropDuplicates(key)
    rows = sample.select("text").mapInArrow(lambda b: _windows(b, window, 2), "features array<int>, tags array<byte>").toArrow()
    tags = rows["tags"].combine_chunks().flatten().to_numpy().reshape(-1, window)
    if not tags.any():
        return None
    features = rows["features"].combine_chunks().flatten().to_numpy().reshape(len(tags), window, -1)
    order = np.lexsort(features.reshape(len(tags), -1).T[:8])
    return fit_tagger(features[order], tags[order])


def _found(texts: pa.Array, tagger: SecretTagger | None) -> list[list[tuple[str, int, int]]]:
    hasher, out = WordHasher(), []
    for at, last, data, starts in text_slices(texts):
        known = [known_secrets(data[a:b].tobytes().decode()) for a, b in zip(starts[:-1], starts[1:], strict=True)]
        if tagger is not None:
            begin, end, first, features = token_features(hasher, data, starts)
            tags = tagger.tags(features, first)
            heads = np.flatnonzero((tags == BEGIN) | (tags == INSIDE) & np.concatenate(([True], tags[:-1] == OUTSIDE))) if len(tags) else tags
            for head in heads:
                text = int(np.searchsorted(first, head, side="right")) - 1
                tail = head
                while tail + 1 < first[text + 1] and tags[tail + 1] == INSIDE:
                    tail += 1
                characters = _characters(data[starts[text] : end[tail]])
                start, stop = int(characters[begin[head] - starts[text]]), int(characters[-1])
                if all(stop <= a or start >= b for a, _, b in known[text]):
                    known[text].append((start, 3, stop))
        out += [[(KINDS[k], a, b) for a, k, b in sorted(spans)] for spans in known]
    return out


def find_secrets(docs: DataFrame, tagger: SecretTagger | None, text_column: str = "text", spans_column: str = "secrets") -> DataFrame:
    """``docs`` with an array of the secrets in each text: kind, start and end in characters.

    ``assign``, ``access`` and ``hex`` are what the patterns match; ``tagged`` are further
    ones by the model, clear of these. They are ordered by start, then kind. A null or empty
    text has none. A column of the result's name is replaced; others stay.
    """

    @F.arrow_udf("array<struct<kind: string, start: long, end: long>>")
    def found(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        return pa.array([[dict(zip(("kind", "start", "end"), s, strict=True)) for s in spans] for spans in _found(texts, tagger)], kind)

    return docs.withColumn(spans_column, found(F.col(quoted(text_column)).cast("string")))

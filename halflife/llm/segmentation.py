"""Sampled SentencePiece segmentations of whole texts, without replacement.

All ways to cut a text into pieces form a lattice with a probability for each path. The
Gumbel-max trick adds noise to every path's log-probability: the k largest sums are a
sample of k different paths. A best-first search finds them without listing paths. Its
queue holds regions, sets of paths that agree up to some piece and differ there, with the
largest sum in each; the best region gives the next path and splits around it.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halflife.llm.columns import quoted
from halflife.llm.text_hashing import mix
from halflife.llm.worker import kept

SPACE = "▁"
_CHUNK = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
_STEP = np.uint64(0x9E3779B97F4A7C15)
BATCH_CHARACTERS = 500_000
# Stands for the character U+2581 of a text, which else means a space. No text holds it.
QUOTED_MARK = "\ud800"
MARK_BITS = 18


def _draw(state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The next number in (0, 1) of each random stream, and the streams' new states."""
    state = state + _STEP
    return ((mix(state) >> np.uint64(11)).astype(np.float64) + 0.5) / 2**53, state


class Vocabulary:
    """Pieces by length, with log-probabilities.

    A unigram model has these. A BPE model ranks its pieces; rank r then counts as
    1 / r, as word frequencies do. Characters without a piece become byte pieces.
    """

    def __init__(self, path: str) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        m = self.model
        plain = [i for i in range(m.get_piece_size()) if not (m.is_control(i) or m.is_unknown(i) or m.is_byte(i) or m.is_unused(i))]
        scores = np.array([m.get_score(i) for i in plain])
        if (scores[scores > -1e8] < -1000).any():
            scores = -np.log(np.clip(1 - scores, 1, len(scores))) - np.log(np.log(len(scores)) + 1)
        self.unknown = float(scores.min()) - 1
        pieces = [m.id_to_piece(i) for i in plain]
        if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in pieces):
            raise ValueError("pieces that reach over a space are not supported")
        self.bytes = [m.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.size = m.get_piece_size()
        self.by_length, self.marks, self.most_alike = {}, {}, {}
        # Substrings that no longer piece begins with are given up; marks tell these, too.
        self.longer = {n: np.zeros(1 << MARK_BITS, dtype=bool) for n in range(1, max(map(len, pieces)) + 1)}
        for n in sorted({len(p) for p in pieces}):
            own = [(p, i, s) for p, i, s in zip(pieces, plain, scores, strict=True) if len(p) == n]
            keys = np.zeros(len(own), dtype=np.uint64)
            for length, column in enumerate(np.frombuffer("".join(p for p, _, _ in own).encode("utf-32-le"), dtype=np.uint32).reshape(-1, n).T):
                if length:
                    self.longer[length][keys >> np.uint64(64 - MARK_BITS)] = True
                keys = self.longer_keys(keys, column)
            order = np.argsort(keys)
            # Most substrings are no piece: a small table tells that soonest. For the first bits of a
            # key it has the place behind the last piece with these bits, or 0.
            bits = keys[order] >> np.uint64(64 - MARK_BITS)
            self.marks[n] = np.zeros(1 << MARK_BITS, dtype=np.int32)
            self.marks[n][bits] = np.searchsorted(bits, bits, side="right")
            self.by_length[n] = (keys[order], np.array([i for _, i, _ in own])[order], np.array([s for _, _, s in own])[order])
            self.most_alike[n] = int(np.unique(bits, return_counts=True)[1].max())

    @staticmethod
    def longer_keys(keys: np.ndarray, letters: np.ndarray) -> np.ndarray:
        """64-bit keys of strings that are one letter longer than those of ``keys``."""
        keys = (keys + letters + np.uint64(1)) * _STEP
        return keys ^ (keys >> np.uint64(29))


class Lattice:
    """The lattices of many chunks of text side by side.

    A node is a place between characters. Its ways are the pieces that end there; each has
    the probability that a random path through the node comes by it.
    """

    def __init__(self, vocabulary: Vocabulary, chunks: list[str]) -> None:
        letters = np.frombuffer("".join(chunks).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        lengths = np.fromiter(map(len, chunks), dtype=np.int64, count=len(chunks))
        ends = np.cumsum(lengths)
        left = np.repeat(ends, lengths) - np.arange(len(letters))
        # One node before each chunk's first character and one behind each character.
        node = np.arange(len(letters)) + np.repeat(np.arange(len(chunks)), lengths)
        self.last = ends + np.arange(len(chunks))
        starts, stops, ids, weights = [], [], [], []
        single = np.zeros(len(letters), dtype=bool)
        open_at, open_keys = np.arange(len(letters)), np.zeros(len(letters), dtype=np.uint64)
        for n in range(1, max(vocabulary.by_length) + 1):
            if n > 1:
                longer = np.flatnonzero(vocabulary.longer[n - 1][open_keys >> np.uint64(64 - MARK_BITS)] & (left[open_at] >= n))
                open_at, open_keys = open_at[longer], open_keys[longer]
            open_keys = vocabulary.longer_keys(open_keys, letters[open_at + (n - 1)])
            if len(open_at) and n in vocabulary.by_length:
                keys, piece, score = vocabulary.by_length[n]
                place = vocabulary.marks[n][open_keys >> np.uint64(64 - MARK_BITS)]
                likely = np.flatnonzero(place)
                at, wanted, place = open_at[likely], open_keys[likely], place[likely] - 1
                for _ in range(vocabulary.most_alike[n] - 1):
                    place = np.where(keys[place] > wanted, np.maximum(place - 1, 0), place)
                hit = keys[place] == wanted
                at, place = at[hit], place[hit]
                single[at] |= n == 1
                starts.append(node[at]), stops.append(node[at] + n), ids.append(piece[place]), weights.append(score[place])
        alone = np.flatnonzero(~single)
        starts.append(node[alone]), stops.append(node[alone] + 1), ids.append(self._spelt(vocabulary, letters[alone].astype(np.int64))), weights.append(np.full(len(alone), vocabulary.unknown))
        start, stop, piece, weight = (np.concatenate(x) for x in (starts, stops, ids, weights))
        order = np.argsort(stop, kind="stable")
        self.start, self.stop, self.piece, weight = start[order], stop[order], piece[order], weight[order]
        start, stop = self.start, self.stop
        first = self.last - lengths
        total = np.full(len(letters) + len(chunks), -np.inf)
        total[first] = 0
        self.first_way = np.concatenate(([0], np.cumsum(np.bincount(stop, minlength=len(total)))))
        # Short numbers sort faster.
        depth = (stop - np.repeat(first, lengths + 1)[stop]).astype(np.min_scalar_type(int(lengths.max())))
        order = np.argsort(depth, kind="stable")
        step = np.cumsum(np.bincount(depth))
        ends_at, begin, gain = stop[order], start[order], weight[order]
        for a, b in zip(step[:-1], step[1:], strict=True):
            here = ends_at[a:b]
            group = np.flatnonzero(np.diff(here, prepend=-1))
            total[here[group]] = np.logaddexp.reduceat(total[begin[a:b]] + gain[a:b], group)
        self.log_p = np.minimum(0, total[start] + weight - total[stop])
        # Rising over all ways: a node's number plus the probability up to each way.
        running = np.cumsum(np.exp(self.log_p))
        before = np.concatenate(([0], running))[self.first_way[stop]]
        self.rising = stop + np.minimum(running - before, 1 - 1e-7)
        ended = np.flatnonzero(np.diff(self.first_way))
        self.rising[self.first_way[ended + 1] - 1] = ended + 1 - 1e-7

    @staticmethod
    def _spelt(vocabulary: Vocabulary, letters: np.ndarray) -> np.ndarray:
        """The byte piece of each letter below 128; others wait as numbers beyond all pieces."""
        return np.where(letters < 128, np.array(vocabulary.bytes)[letters % 128], vocabulary.size + letters)

    def options(self, way: int) -> int:
        """How many ways end where this one does."""
        return int(self.first_way[self.stop[way] + 1] - self.first_way[self.stop[way]])

    def walk(self, chunk: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A random path for each chunk number: all ways, last piece first, and how many."""
        # Equal chunks side by side, so that lookups stay near one another in memory.
        who, count = np.argsort(chunk, kind="stable"), np.zeros(len(chunk), dtype=np.int64)
        node, state = self.last[chunk[who]], state[who]
        taken, of = [], []
        while len(who):
            u, state = _draw(state)
            way = np.searchsorted(self.rising, node + u * (1 - 2e-7))
            taken.append(way), of.append(who)
            count[who] += 1
            node = self.start[way]
            on = self.first_way[node + 1] > self.first_way[node]
            who, node, state = who[on], node[on], state[on]
        if not taken:
            return np.zeros(0, dtype=np.int64), count
        out, begin = np.empty(count.sum(), dtype=np.int64), np.cumsum(count) - count
        for step, (way, w) in enumerate(zip(taken, of, strict=True)):
            out[begin[w] + step] = way
        return out, count


def _below(log_mass: np.ndarray, limit: float, u: np.ndarray) -> np.ndarray:
    """The largest of the noisy sums in regions of the given masses, known to be below ``limit``."""
    with np.errstate(over="ignore", divide="ignore", invalid="ignore"):
        return np.where(np.isfinite(log_mass), log_mass - np.log(np.exp(log_mass - limit) - np.log(u)), -np.inf)


def best_paths(lattice: Lattice, draws: list[tuple[np.ndarray, np.ndarray]], rng: np.random.Generator) -> tuple[list[tuple[np.ndarray, np.ndarray, float]], float]:
    """Up to ``len(draws)`` different paths of one text in falling order of noisy sums.

    ``draws`` are independent random paths of the whole text, as ways and numbers of ways
    of each chunk; each new path takes its free part from the next of them. Returns each
    path's ways, numbers of ways and log-probability, and the sum that the next would have.
    """
    found: list[tuple[np.ndarray, np.ndarray, float]] = []
    queue: list[tuple[float, int, int, int, tuple[int, ...]]] = []
    sum_, ways, counts, branch, barred = float(rng.gumbel()), *draws[0], 0, ()
    while True:
        log_p = lattice.log_p[ways]
        before = np.concatenate(([0.0], np.cumsum(log_p)))
        found.append((ways, counts, float(before[-1])))
        # Regions that leave this path at each of its pieces from the branch on.
        with np.errstate(divide="ignore"):
            other = np.log(-np.expm1(log_p[branch:]))
            if barred:
                other[0] = np.log(max(0.0, -np.expm1(log_p[branch]) - np.exp(lattice.log_p[list(barred)]).sum()))
                if lattice.options(int(ways[branch])) == 1 + len(barred):
                    other[0] = -np.inf  # no way is left to differ by
        sums = _below(before[branch:-1] + other, sum_, rng.random(len(other)))
        most = np.argpartition(-sums, len(draws))[: len(draws)] if len(sums) > len(draws) else range(len(sums))
        for i in most:
            if sums[i] > -np.inf:
                heapq.heappush(queue, (-float(sums[i]), len(found) - 1, branch + int(i), int(ways[branch + i]), barred if i == 0 else ()))
        if not queue or len(found) == len(draws):
            return found, -queue[0][0] if queue else -np.inf
        sum_, parent, branch, way, barred = heapq.heappop(queue)
        sum_, barred = -sum_, (*barred, way)
        old, old_counts, _ = found[parent]
        chunk = int(np.searchsorted(np.cumsum(old_counts), branch, side="right"))
        begin = int(old_counts[:chunk].sum())
        stop, own = int(lattice.stop[way]), []
        while lattice.first_way[stop + 1] > lattice.first_way[stop]:
            options = np.arange(lattice.first_way[stop], lattice.first_way[stop + 1])
            options = options if own else options[(options[:, None] != barred).all(axis=1)]
            chance = np.exp(lattice.log_p[options] - lattice.log_p[options].max())
            own.append(int(options[min(len(options) - 1, np.searchsorted(np.cumsum(chance), rng.random() * chance.sum()))]))
            stop = int(lattice.start[own[-1]])
        fresh, fresh_counts = draws[len(found)]
        tail = int(fresh_counts[: chunk + 1].sum())
        ways = np.concatenate((old[:branch], own, fresh[tail:])).astype(np.int64)
        counts = np.concatenate((old_counts[:chunk], [branch - begin + len(own)], fresh_counts[chunk + 1 :]))


def _letter_bytes(letter: str) -> bytes:
    return (SPACE if letter == QUOTED_MARK else letter).encode("utf-8", "replace")


def _ids(vocabulary: Vocabulary, lattice: Lattice, ways: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A path's piece ids in reading order; characters without a piece as bytes."""
    ends = np.cumsum(counts)
    order = np.repeat(ends + ends - counts - 1, counts) - np.arange(len(ways))
    pieces = lattice.piece[ways[order]]
    if (pieces >= vocabulary.size).any():
        spelt = [[p] if p < vocabulary.size else [vocabulary.bytes[b] for b in _letter_bytes(chr(p - vocabulary.size))] for p in pieces.tolist()]
        pieces = np.array([p for s in spelt for p in s])
    return pieces.astype(np.int32)


def _sampled(batches: Iterator[pa.RecordBatch], model_path: str, k: int, seed: int, with_check: bool = False) -> Iterator[pa.RecordBatch]:
    vocabulary = kept(("vocabulary", model_path), lambda: Vocabulary(model_path))

    def part(ids: list[int | None], texts: list[str]) -> pa.RecordBatch:
        chunks = [_CHUNK.findall(SPACE + t.replace(SPACE, QUOTED_MARK).replace(" ", SPACE)) if t else [] for t in texts]
        ends = np.cumsum([0, *map(len, chunks)])
        distinct = dict.fromkeys(chain.from_iterable(chunks))
        numbers = dict(zip(distinct, range(len(distinct)), strict=True))
        chunk = np.fromiter(map(numbers.__getitem__, chain.from_iterable(chunks)), dtype=np.int64, count=ends[-1])
        lattice = Lattice(vocabulary, list(numbers)) if numbers else None
        key = mix(np.array([(i or 0) % 2**64 for i in ids], dtype=np.uint64) * _STEP + np.uint64(seed))
        place = np.arange(len(chunk)) - np.repeat(ends[:-1], np.diff(ends))
        streams = mix(np.repeat(key, np.diff(ends)) + place.astype(np.uint64) * np.uint64(0xD1342543DE82EF95))
        draws = []
        for sample in range(k if lattice else 0):
            ways, counts = lattice.walk(chunk, mix(streams + np.uint64(sample)))
            draws.append((ways, counts, np.concatenate(([0], np.cumsum(counts)))[ends]))
        columns: list[list] = [[], [], [], [], []]
        for i, name in enumerate(ids):
            if not chunks[i]:
                for c, v in zip(columns, (name, 1, np.zeros(0, np.int32), 0.0, 1.0), strict=True):
                    c.append(v)
                continue
            own = [(w[at[i] : at[i + 1]], c[ends[i] : ends[i + 1]]) for w, c, at in draws]
            paths, following = best_paths(lattice, own, np.random.default_rng(int(key[i])))
            for rank, (ways, counts, log_p) in enumerate(paths, 1):
                included = -np.expm1(-np.exp(min(50.0, log_p - following)))
                for c, v in zip(columns, (name, rank, _ids(vocabulary, lattice, ways, counts), log_p, included), strict=True):
                    c.append(v)
        types = (pa.int64(), pa.int32(), pa.list_(pa.int32()), pa.float64(), pa.float64())
        out = pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["id", "sample", "pieces", "log_probability", "inclusion"])
        if with_check:
            row = np.cumsum(np.array(columns[1]) == 1) - 1
            restored = [vocabulary.model.decode(p.tolist()) == texts[r] for p, r in zip(columns[2], row, strict=True)]
            out = out.append_column("restored", pa.array(restored, pa.bool_()))
        return out

    for batch in batches:
        ids, texts = batch.column(0).to_pylist(), batch.column(1).fill_null("").to_pylist()
        size = np.cumsum([len(t) for t in texts]) // BATCH_CHARACTERS
        for _, own in zip(*np.unique(size, return_index=True), strict=True) if len(texts) else ():
            last = int(np.searchsorted(size, size[own], side="right"))
            yield part(ids[own:last], texts[own:last])


def sample_segmentations(docs: DataFrame, model_path: str, k: int = 2, seed: int = 0, id_column: str = "doc_id", text_column: str = "text", with_check: bool = False) -> DataFrame:
    """``k`` different segmentations of each text, drawn by probability without replacement.

    Returns ``id_column``, ``sample`` (from 1, in the order of the draw), ``pieces`` (ids that
    decode to exactly the text), ``log_probability`` and ``inclusion``, the chance of such a
    path to be among the k given the noise of the next one: dividing by it makes sums over
    the sample unbiased. A text with fewer ways to cut it has that many rows, each with
    inclusion 1; an empty or null text has one without pieces. ``with_check`` also decodes
    each row's pieces and adds ``restored``, whether they give exactly the text (empty for null).

    The draw depends on ``seed``, the id and the text alone, so repeated rows get the same
    and a lost task repeats it. A null id counts as 0. Other columns are not looked at.
    """
    texts = docs.select(F.col(quoted(id_column)).cast("long").alias("id"), F.col(quoted(text_column)).cast("string").alias("text"))
    schema = "id long, sample int, pieces array<int>, log_probability double, inclusion double"
    schema += ", restored boolean" * with_check
    return texts.mapInArrow(lambda b: _sampled(b, model_path, k, seed, with_check), schema).withColumnRenamed("id", id_column)


def decode_pieces(rows: DataFrame, model_path: str, pieces_column: str = "pieces", text_column: str = "text") -> DataFrame:
    """``rows`` with the text that each array of piece ids stands for; null for null."""

    @F.arrow_udf("string")
    def decoded(pieces: pa.Array) -> pa.Array:
        model = kept(("pieces", model_path), lambda: sentencepiece.SentencePieceProcessor(model_file=model_path))
        return pa.array([None if p is None else model.decode(p) for p in pieces.to_pylist()], pa.string())

    return rows.withColumn(text_column, decoded(F.col(quoted(pieces_column))))

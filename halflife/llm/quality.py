"""Expected grade of a text, by cumulative-link regression on hashed text features.

One weight vector scores every text; ordered thresholds turn the score into the
probability of each grade. Documents are selected by the probability of a good one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halflife.llm.columns import quoted, unused_name
from halflife.llm.text_hashing import WordHasher, text_slices

FEATURE_BITS = 20


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def text_features(hasher: WordHasher, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of every word, a row each, and each text's first row.

    A word counts by itself, its first four and five bytes, its last three, and whether it
    repeats the word before it.
    """
    hashes, begin, end, first = hasher.words(data, starts)
    parts = [hashes, hasher.ranges(begin, np.minimum(begin + 4, end)), hasher.ranges(begin, np.minimum(begin + 5, end)), hasher.ranges(np.maximum(end - 3, begin), end)]
    again = np.concatenate((np.zeros(1, dtype=bool), hashes[1:] == hashes[:-1]))[: len(hashes)]
    numbers = [(p >> np.uint64(64 - FEATURE_BITS + 3)).astype(np.int64) + (i << (FEATURE_BITS - 3)) for i, p in enumerate(parts)]
    numbers.append(again + (len(parts) << (FEATURE_BITS - 3)))
    return np.stack(numbers, axis=1), first


@dataclass(frozen=True)
class GradeModel:
    """Feature weights and the rising thresholds between grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def at_least(self, scores: np.ndarray) -> np.ndarray:
        """The probabilities of each grade above the lowest, or a better one; a row for each score."""
        return _sigmoid(scores[:, None] - self.thresholds[None, :])


def minimise(loss: Callable[[np.ndarray], tuple[float, np.ndarray]], start: np.ndarray, steps: int, memory: int = 8) -> np.ndarray:
    """A minimum of a smooth convex function, by L-BFGS; ``loss`` gives value and slope."""
    x, (value, slope) = start, loss(start)
    past: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(steps):
        way, back = -slope, []
        for moved, turned in reversed(past):
            back.append(moved @ way / (moved @ turned))
            way = way - back[-1] * turned
        if past:
            way = way * (past[-1][0] @ past[-1][1] / (past[-1][1] @ past[-1][1]))
        for (moved, turned), b in zip(past, reversed(back), strict=True):
            way = way + (b - turned @ way / (moved @ turned)) * moved
        size = 1.0
        while (found := loss(x + size * way))[0] > value + 1e-4 * size * (slope @ way) and size > 1e-8:
            size /= 2
        if size <= 1e-8:
            break
        moved, turned = size * way, found[1] - slope
        if moved @ turned > 1e-12:
            past = [*past, (moved, turned)][-memory:]
        done = value - found[0] < 1e-7 * max(1.0, abs(value))
        x, value, slope = x + moved, *found
        if done:
            break
    return x


def fit_grades(rows: list[tuple[np.ndarray, np.ndarray]], grades: np.ndarray, least_texts: int = 8, penalty: float = 1e-4, steps: int = 100) -> GradeModel:
    """Fit on each text's feature numbers and how much of it they make up.

    The loss is the negative log-likelihood of the grades: a text has a grade if its score plus
    logistic noise falls between two thresholds. These are fitted as the first one and the logarithms
    of the steps between them, so they are in order at every point of the fit.
    """
    columns = np.concatenate([r[0] for r in rows])
    amounts = np.concatenate([r[1] for r in rows])
    of_row = np.repeat(np.arange(len(rows)), [len(r[0]) for r in rows])
    # What few of the texts have says more about these texts than about their grade.
    known, columns_, texts_with = np.unique(columns, return_inverse=True, return_counts=True)
    common = (texts_with >= least_texts)[columns_]
    known, columns = known[texts_with >= least_texts], (np.cumsum(texts_with >= least_texts) - 1)[columns_[common]]
    amounts, of_row = amounts[common], of_row[common]
    n_cuts = int(grades.max(initial=1))
    # A feature counts by how much more often texts of the best grade have it than others.
    best_grade = grades == n_cuts
    in_best = np.bincount(columns[best_grade[of_row]], minlength=len(known))
    in_others = np.bincount(columns[~best_grade[of_row]], minlength=len(known))
    ratio = np.log((in_best + 1) / (best_grade.sum() + 2) * ((~best_grade).sum() + 2) / (in_others + 1))
    told = np.abs(ratio) * ratio
    amounts = amounts * told[columns]
    low, high = grades > 0, grades < n_cuts
    between = low & high

    def ordered(x: np.ndarray) -> np.ndarray:
        return np.cumsum(np.concatenate((x[:1], np.exp(x[1:]))))

    def loss(x: np.ndarray) -> tuple[float, np.ndarray]:
        weights, cuts = x[:-n_cuts], ordered(x[-n_cuts:])
        score = np.bincount(of_row, amounts * weights[columns], minlength=len(rows))
        over, under = score[low] - cuts[grades[low] - 1], cuts[grades[high]] - score[high]
        step = np.maximum(cuts[grades[between]] - cuts[grades[between] - 1], 1e-12)
        value = (np.logaddexp(0, -over).sum() + np.logaddexp(0, -under).sum() - np.log(-np.expm1(-step)).sum()) / len(rows)
        up, down, wider = _sigmoid(-over) / len(rows), _sigmoid(-under) / len(rows), 1 / np.expm1(step) / len(rows)
        pull = np.zeros(len(rows))
        pull[low] -= up
        pull[high] += down
        by_weight = np.bincount(columns, amounts * pull[of_row], minlength=len(weights))
        by_cut = np.bincount(grades[low] - 1, up, n_cuts) - np.bincount(grades[high], down, n_cuts)
        by_cut += np.bincount(grades[between] - 1, wider, n_cuts) - np.bincount(grades[between], wider, n_cuts)
        # A step moves all thresholds behind it.
        by_step = np.cumsum(by_cut[::-1])[::-1] * np.concatenate(([1.0], np.exp(x[-n_cuts:][1:])))
        return value + penalty / 2 * (weights @ weights), np.concatenate((by_weight + penalty * weights, by_step))

    best = minimise(loss, np.zeros(len(known) + n_cuts), steps)
    weights = np.zeros(1 << FEATURE_BITS, dtype=np.float32)
    weights[known] = told * best[:-n_cuts]
    return GradeModel(weights, ordered(best[-n_cuts:]))


def _amounts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's feature numbers, and their counts over the root of its length."""
    hasher = WordHasher()
    for batch in batches:
        for first, last, data, starts in text_slices(batch.column("text")):
            numbers, row = text_features(hasher, data, starts)
            found = [np.unique(numbers[a:b], return_counts=True) for a, b in zip(row[:-1], row[1:], strict=True)]
            yield pa.record_batch(
                {
                    "id": batch.column("id").slice(first, last - first),
                    "grade": batch.column("grade").slice(first, last - first),
                    "numbers": pa.array([f[0].astype(np.int32) for f in found], pa.list_(pa.int32())),
                    "amounts": pa.array([f[1] / np.sqrt(max(1, f[1].sum())) for f in found], pa.list_(pa.float64())),
                }
            )


def _fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = [r for batch in batches for r in zip(batch["id"].to_pylist(), batch["grade"].to_pylist(), (x.values.to_numpy() for x in batch["numbers"]), (x.values.to_numpy() for x in batch["amounts"]), strict=True)]
    rows.sort(key=lambda r: r[:2])
    if rows:
        model = fit_grades([r[2:] for r in rows], np.array([r[1] for r in rows]))
        yield pa.record_batch({"weights": pa.array([model.weights.tobytes()], pa.binary()), "thresholds": pa.array([model.thresholds.tolist()], pa.list_(pa.float64()))})


def fit_grade_model(docs: DataFrame, ratings: DataFrame, id_column: str = "doc_id", text_column: str = "text", most_rated: int = 5000) -> GradeModel | None:
    """Fit on at most ``most_rated`` of the rated documents, chosen by a hash of their ids.

    ``ratings`` has the id column and ``grade``, whole numbers from 0, higher for better.
    Rows with a null in either are passed over. The fit is one task over the bounded
    sample; only the weights come back. Without any rated document there is no model.
    """
    rated = ratings.select(F.col(quoted(id_column)).cast("long").alias("id"), F.col("grade").cast("int").alias("grade")).where("id IS NOT NULL AND grade >= 0")
    rated = rated.distinct().orderBy(F.xxhash64("id"), "id", "grade").limit(most_rated)
    texts = docs.select(F.col(quoted(id_column)).cast("long").alias("id"), F.col(quoted(text_column)).cast("string").alias("text"))
    amounts = texts.join(F.broadcast(rated), "id").mapInArrow(_amounts, "id long, grade int, numbers array<int>, amounts array<double>")
    found = amounts.repartition(1).mapInArrow(_fitted, "weights binary, thresholds array<double>").collect()
    return GradeModel(np.frombuffer(found[0].weights, dtype=np.float32), np.array(found[0].thresholds)) if found else None


def with_grades(docs: DataFrame, model: GradeModel | None, text_column: str = "text", grade: str = "expected_grade", chance: str = "best_grade_chance") -> DataFrame:
    """``docs`` with each text's expected grade and the probability that it is of the best.

    A text without words gets 0 for both. Without a model both are null. Columns of
    these names are replaced; all others, nulls and repeated rows included, stay.
    """
    if model is None:
        return docs.withColumns({grade: F.lit(None).cast("double"), chance: F.lit(None).cast("double")})

    @F.arrow_udf("array<double>")
    def graded(texts: pa.Array) -> pa.Array:
        hasher, out = WordHasher(), []
        for _, _, data, starts in text_slices(texts):
            numbers, first = text_features(hasher, data, starts)
            total = np.concatenate((np.zeros(1), np.cumsum(model.weights[numbers].sum(axis=1, dtype=np.float64))))
            length = numbers.shape[1] * np.diff(first)
            tails = model.at_least((total[first[1:]] - total[first[:-1]]) / np.sqrt(np.maximum(length, 1)))
            out += np.where(length[:, None] > 0, np.stack((tails.sum(axis=1), tails[:, -1]), axis=1), 0.0).tolist()
        return pa.array(out, pa.list_(pa.float64()))

    both = unused_name(docs, "grades")
    graded_docs = docs.withColumn(both, graded(F.col(quoted(text_column)).cast("string")))
    return graded_docs.withColumns({grade: F.col(both)[0], chance: F.col(both)[1]}).drop(both)


def good_documents(docs: DataFrame, model: GradeModel | None, text_column: str = "text", least_chance: float = 0.5) -> DataFrame:
    """The documents that are of the best grade with a chance of ``least_chance`` or more.

    Without a model nothing speaks against a document: all are kept.
    """
    chance = unused_name(docs, "best_grade_chance")
    graded = with_grades(docs, model, text_column, unused_name(docs, "expected_grade"), chance)
    return graded.where(F.coalesce(F.col(chance), F.lit(1.0)) >= least_chance).select(*map(quoted, docs.columns))

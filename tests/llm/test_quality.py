"""The grade model on held-out documents and odd rows. Junk and insults here are made up."""

from __future__ import annotations

import random

import numpy as np

from halflife.llm.quality import fit_grade_model, fit_grades, good_documents, minimise, with_grades


def corpus(n, seed):
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(800)]
    rows = []
    for i in range(n):
        grade = rng.choice([0, 1, 2, 2, 2])
        text = [rng.choice(words) for _ in range(rng.randint(20, 200))]
        if grade == 0:
            text = [w + "***" for w in text]
        if grade == 1:
            for at in range(0, len(text), 15):
                text[at] = "zonk" + text[at]
        rows.append((i, " ".join(text), grade))
    return rows


def test_held_out_documents(spark):
    rows = corpus(1200, 1)
    docs = spark.createDataFrame(rows, "doc_id long, text string, grade int").repartition(4)
    model = fit_grade_model(docs.drop("grade"), docs.where("doc_id < 700").select("doc_id", "grade"), most_rated=600)
    out = with_grades(docs, model, grade="expected").where("doc_id >= 700").collect()
    kept = {g: np.mean([r.best_grade_chance >= 0.5 for r in out if r.grade == g]) for g in (0, 1, 2)}
    assert kept[2] > 0.97 and kept[0] < 0.03 and kept[1] < 0.1
    means = [np.mean([r.expected for r in out if r.grade == g]) for g in (0, 1, 2)]
    assert means == sorted(means)


def test_odd_rows(spark):
    rows = [(i, t, g, g) for i, t, g in corpus(60, 2)]
    odd = [(None, rows[0][1], None, 1), (100, None, 2, None), (101, "", 2, 2), (102, "wort " * 30_000, 2, 0), (3, rows[3][1], 2, 2)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, grade int, best_grade_chance int")
    ratings = docs.select("doc_id", "grade")
    model = fit_grade_model(docs, ratings)
    good = good_documents(docs, model)
    assert good.columns == docs.columns
    assert not {100, 101} & {r.doc_id for r in good.collect()}
    blank = {tuple(r) for r in with_grades(docs.drop("best_grade_chance"), model).where("trim(coalesce(text, '')) = ''").select("expected_grade", "best_grade_chance").collect()}
    assert blank == {(0.0, 0.0)}
    assert fit_grade_model(docs, ratings.limit(0)) is None
    assert good_documents(docs, None).count() == len(rows + odd)
    assert good_documents(docs.limit(0), model).collect() == []


def test_thresholds_rise_and_one_grade_is_enough():
    rng = np.random.default_rng(1)
    grades = rng.integers(0, 4, 400)
    rows = [(np.array([1, 2 + g]), np.array([0.5, 1.0])) for g in grades]
    assert (np.diff(fit_grades(rows, grades).thresholds) >= 0).all()
    assert np.isfinite(fit_grades(rows, np.full(400, 2)).thresholds).all()


def test_minimum_of_a_quadratic():
    scale = np.array([1.0, 10.0, 100.0])
    found = minimise(lambda x: (float(scale @ (x - 3) ** 2), 2 * scale * (x - 3)), np.zeros(3), 100)
    assert np.allclose(found, 3, atol=1e-2)


def test_thresholds_are_the_most_likely_ones():
    rng = np.random.default_rng(3)
    grades = rng.choice(4, 600, p=[0.4, 0.1, 0.3, 0.2])
    rows = [(np.array([7, 8 + int(rng.random() < g / 4)]), np.array([0.4, 0.9])) for g in grades]
    model = fit_grades(rows, grades)

    def unlikely(thresholds):
        scores = np.array([model.weights[n] @ a for n, a in rows])
        above = 1 / (1 + np.exp(-(scores[:, None] - thresholds)))
        chance = -np.diff(np.concatenate((np.ones((600, 1)), above, np.zeros((600, 1))), axis=1), axis=1)
        return -np.log(chance[np.arange(600), grades]).sum()

    least = unlikely(model.thresholds)
    for k in range(3):
        for by in (-0.05, 0.05):
            assert unlikely(model.thresholds + by * (np.arange(3) == k)) > least

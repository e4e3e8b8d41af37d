"""Each stage's decisions take effect in the next; documents' columns stay to the last."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_over_a_small_corpus(spark, tmp_path):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(900)]
    prose = lambda n: " ".join(rng.choice(words) + rng.choice(["", "", "", "."]) for _ in range(n))
    rows = [(i, prose(120) if i % 4 else prose(120).replace(" ", "*** "), "en", None, 1) for i in range(300)]
    passage = prose(60)
    rows += [(400, f"{prose(80)} {passage} {prose(80)} ann@example.org", "en", "a", 1), (401, f"{prose(80)} {passage} {prose(80)}", "en", "b", 1)]
    rows += [(500 + i, rows[1][1] + f" x{i}", "en", "c", None) for i in range(3)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame(rows, schema)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i % 4 > 0), 0) for i in range(300)] + [(400, None, 1)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    after = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        path = f"{tmp_path}/{name}"
        stage(spark, docs, str(tmp_path)).write.parquet(path)
        docs = spark.read.parquet(path)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        after[name] = {r.doc_id: r.text for r in docs.collect()}
    texts = {r[0]: r[1] for r in rows}
    assert sum(i % 4 == 0 for i in after["quality"] if i < 300) < 4 and len(after["quality"]) > 220
    assert set(after["quality"]) - set(after["near duplicates"]) == {500, 501, 502}
    assert after["repeated passages"][400] == texts[400]
    assert len(after["repeated passages"][401].split()) < 190
    assert "ann@example.org" not in after["personal data"][400]
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == set(after["personal data"])

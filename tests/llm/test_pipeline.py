"""The corpus pipeline over small tables. All texts are made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline


def write(spark, folder, docs, labels):
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_each_stage_decides_and_clean_documents_stay(spark, tmp_path):
    draw = random.Random(12)
    plain = ["".join(draw.choices("abcdefghijklm", k=draw.randint(3, 8))) for _ in range(400)]

    def text(extra=()):
        words = [draw.choice([*plain, *extra]) for _ in range(120)]
        return " ".join(w + ("." if i % 12 == 11 else "") for i, w in enumerate(words))

    slurs = ["vexgrak", "zulthorp", "quinzbad"] * 60  # invented words that only toxic texts have
    clean = [text() for _ in range(60)]
    toxic = [text(slurs) for _ in range(40)]
    shared = " ".join(clean[0].split()[:60])
    texts = [*clean, *toxic, clean[3], clean[3], "too short", None, "", "again and again " * 50, f"{text()} {shared}"]
    docs = [(i, t, "en", None, len(t or "")) for i, t in enumerate(texts)]
    labels = [(i, 1, 0) for i in range(0, 60, 2)] + [(i, None, 1) for i in range(60, 100, 2)]
    pieces = corpus_pipeline.run(spark, write(spark, tmp_path / "some", [*docs, docs[5]], labels)).collect()
    assert {p.doc_id for p in pieces} == {*range(60), 106}
    by_document = {i: sorted((p.start, p.length, p.doc_tokens) for p in pieces if p.doc_id == i) for i in {p.doc_id for p in pieces}}
    assert all(sum(length for _, length, _ in own) == own[0][2] for own in by_document.values())
    assert by_document[106][0][2] < 1.2 * by_document[0][0][2]  # the passage it shares with the first document is gone


def test_empty_tables_give_an_empty_result(spark, tmp_path):
    assert corpus_pipeline.run(spark, write(spark, tmp_path / "none", [], [])).count() == 0

"""Labels of held-out texts, and defined scores for odd ones."""

from __future__ import annotations

import numpy as np

from railyard.llm import quality_classifier as qc
from tests.llm.rows import documents, odd_texts, prose


def labelled(spark, first: int, n: int):
    """Made-up prose, half of it broken by marks or repeated words, with its labels."""
    rows = []
    for i in range(first, first + n):
        words = prose(i, 80).split()
        bad = " ".join(f"{w}$$$" for w in words) if i % 4 == 1 else " ".join(w for w in words[:8] for _ in range(10))
        rows.append((i, " ".join(words) if i % 2 == 0 else bad))
    return documents(spark, rows), spark.createDataFrame([(i, 1 - i % 2) for i, _ in rows], "doc_id long, quality int")


def test_tells_held_out_texts_apart(spark):
    model = qc.fit(*labelled(spark, 0, 120))
    held, labels = labelled(spark, 1000, 60)
    got = qc.predict(held, model).join(labels, "doc_id").collect()
    assert all((r.score > 0.5) == (r.quality == 1) for r in got)


def test_repeated_words_share_a_bucket_and_stretches_cover_long_texts():
    pair = lambda text: set(qc.stretch_features(text).tolist())
    assert (pair("stone stone") & pair("river river")) - pair("stone") - pair("river")
    flat = qc.Classifier(np.ones(qc.BUCKETS), 0.0)
    assert flat.score("ab " * qc.STRETCH) == flat.score("ab") > 0.7


def test_odd_rows_and_columns_stay(spark):
    docs = documents(spark, odd_texts())
    model = qc.fit(docs, spark.createDataFrame([(4, 1), (5, 0), (6, None), (None, 1)], "doc_id long, quality int"))
    got = qc.predict(docs.withColumn("score", docs.row), model)
    assert got.columns == [*docs.columns, "score"]
    assert sorted(map(str, got.drop("score").collect())) == sorted(map(str, docs.collect()))
    assert all(0 <= r.score <= 1 for r in got.collect())


def test_nothing_to_learn_from(spark):
    model = qc.fit(documents(spark, []), spark.createDataFrame([], "doc_id long, quality int"))
    assert model.score("any text") == 0.5 and qc.predict(documents(spark, []), model).count() == 0

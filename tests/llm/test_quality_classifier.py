import zlib

import numpy as np
from pyspark.sql import functions as F

from lotflow.llm import quality_classifier as qc


def test_held_out_documents_are_told_apart(spark, sf_mid):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet")
    labels = spark.read.parquet(f"{sf_mid}/labels.parquet")
    scores = {r.doc_id: r for r in qc.document_quality_scores(spark, sf_mid).collect()}
    assert len(scores) == docs.count()
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 5 == 0) for i, r in scores.items())
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in scores.values())
    held = [(scores[r.doc_id].score, r.quality) for r in labels.collect() if scores[r.doc_id].held_out]
    good, bad = ([s for s, q in held if q == k] for k in (1, 0))
    assert np.mean([g > b for g in good for b in bad]) > 0.95


def test_chunks_cover_the_whole_text(monkeypatch):
    net = qc.train([], np.array([]))
    assert net.score(b"anything") == 0.5
    net.filters[:] = 0
    net.filters[:, ord("#")] = 1.0
    net.weights[:] = 1.0
    plain = net.score(b"a" * 5000)
    for at in (0, 1700, 4095, 4999):  # wherever it stands, one byte is noticed
        assert net.score(b"a" * at + b"#" + b"a" * (4999 - at)) > plain
    whole = net.score(b"ab#c" * 5000)
    monkeypatch.setattr(qc, "SCORED_BYTES", 4096)
    assert abs(net.score(b"ab#c" * 5000) - whole) < 1e-3


def test_odd_rows(spark):
    net = qc.train([b"good text here", b"### bad"], np.array([1.0, 0.0]))
    docs = spark.createDataFrame([(1, None, 0.1), (2, "", 0.2), (None, "x" * 300_000, None)], "doc_id long, text string, score double")
    found = docs.select("doc_id", qc.quality_score(F.col("text"), net).alias("s"), qc.held_out(F.col("doc_id")).alias("h")).collect()
    assert found[0].s == found[1].s and all(0 <= r.s <= 1 for r in found) and found[2].h is False
    assert docs.limit(0).select(qc.quality_score(F.col("text"), net)).count() == 0


def test_the_training_sample_is_bounded(spark, monkeypatch):
    monkeypatch.setattr(qc, "TRAINED_TEXTS", 20)
    monkeypatch.setattr(qc, "TRAINED_BYTES", 100)
    docs = spark.createDataFrame([(i, None if i == 3 else "x" * (1 + i % 3 * 100)) for i in range(60)], "doc_id long, text string").repartition(7)
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)] + [(None, 1), (5, None)], "doc_id long, quality int")
    texts, marks = qc.training_rows(docs, labels)
    assert 0 < len(texts) == len(marks) < 20 and max(map(len, texts)) == 1
    assert (texts, list(marks)) == (lambda t, m: (t, list(m)))(*qc.training_rows(docs.repartition(3), labels))
    assert qc.training_rows(docs.limit(0), labels)[0] == []

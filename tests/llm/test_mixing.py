import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lotflow.llm import mixing
from lotflow.llm.rows import numbered


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(6)
    # Made-up vocabularies, one per domain.
    words = {"clean": ["river", "garden", "letter", "window"], "toxic": ["nastyword", "meanword"]}
    rows, labels = [], []
    for i in range(400):
        domain = "toxic" if i % 4 == 0 else "clean"
        rows.append((i, " ".join(rng.choices(words[domain] + ["the", "of"], k=rng.randint(20, 60))), "keep"))
        if i < 200:
            labels.append((i, 1, int(domain == "toxic")))
    rows += [(None, None, None), (7, "", "keep"), (7, "", "keep")]
    labels += [(None, 1, 0), (3, None, None), (9999, 0, 0)]
    return (spark.createDataFrame(rows, "doc_id long, text string, row string").coalesce(1),
            spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))


def test_rates_meet_the_targets(tables):
    docs, labels = tables
    rates = mixing.mixing_rates(numbered(docs), mixing.label_domains(labels), {"clean": 0.9, "low_quality": 0.05, "toxic": 0.1}).cache()
    totals = {d: rates.agg(F.sum(F.col("tokens") * F.col("rate") * F.col("domains")[d])).first()[0] for d in ("clean", "toxic")}
    assert totals["clean"] / totals["toxic"] == pytest.approx(9, rel=0.01)
    assert rates.count() == 403 and rates.where("rate < 0 or abs(copies - rate) > 1").count() == 0


def test_mixing_keeps_clean_documents_and_columns(tables):
    docs, labels = tables
    mixed = mixing.mix(docs, mixing.label_domains(labels))
    assert mixed.columns == docs.columns
    ids = [r.doc_id for r in mixed.select("doc_id").collect()]
    assert {i for i in range(400) if i % 4} <= set(ids)
    assert len({i for i in ids if i is not None and i % 4 == 0}) < 50


def test_without_labels_or_documents(tables):
    docs, labels = tables
    none = mixing.label_domains(labels.where("doc_id < 0"))
    assert mixing.mix(docs, none).count() == docs.count()
    assert mixing.mix(docs.limit(0), mixing.label_domains(labels)).count() == 0


def test_rare_domain_is_found_among_many_labels(spark, monkeypatch):
    monkeypatch.setattr(mixing, "LABELLED_DOCS", 40)
    # Made-up texts: 4 toxic documents among 1,000, and labels of documents that are gone.
    docs = spark.createDataFrame([(i, ("nastyword meanword " if i % 250 == 0 else "river garden ") * 10) for i in range(1000)],
                                 "doc_id long, text string").coalesce(1)
    labels = spark.createDataFrame([(i, 1, int(i % 250 == 0)) for i in range(3000)], "doc_id long, quality int, toxic int")
    rates = mixing.mixing_rates(numbered(docs), mixing.label_domains(labels)).cache()
    toxic = rates.agg(F.sum(F.col("domains")["toxic"])).first()[0]
    assert toxic == pytest.approx(4, rel=0.5)
    tokens = [rates.agg(F.sum(F.col("tokens") * F.col("rate") * F.col("domains")[d])).first()[0] for d in ("clean", "toxic")]
    assert tokens[0] / tokens[1] == pytest.approx(97 / 2, rel=0.01)


def test_rates_are_those_of_a_direct_solver(spark):
    rng = np.random.default_rng(8)
    p = rng.dirichlet([4, 0.3, 0.2], 300)
    tokens = rng.integers(1, 400, 300)
    shares, start = [0.97, 0.01, 0.02], tokens @ p
    rows = spark.createDataFrame([(int(t), x.tolist()) for t, x in zip(tokens, p)], "tokens int, p array<double>")
    rate = np.array([r[0] for r in rows.select(mixing.fit_rates(rows, shares, 0)).collect()])
    found = (tokens * rate) @ p
    wanted = mixing.ANCHOR_RATE * start[0] / shares[0] * np.array(shares)
    # A direct solver of the same problem, by coordinates: the least weighted error over nonnegative rates.
    best, sums = np.ones(300), start.copy()
    for _ in range(3000):
        for i in range(300):
            a = tokens[i] * p[i]
            new = max(0.0, best[i] - (a / start) @ (sums - wanted) / ((a / start) @ a))
            sums += a * (new - best[i])
            best[i] = new
        if np.abs(sums - wanted).max() < 1e-6:
            break
    assert ((found - wanted) ** 2 / start).sum() <= ((sums - wanted) ** 2 / start).sum() + 1e-4 * wanted.sum()
    assert rate.min() >= 0


def test_a_domain_without_tokens_leaves_the_other_targets(spark):
    rows = spark.createDataFrame([(10, [0.9, 0.1, 0.0])] * 50 + [(10, [0.1, 0.9, 0.0])] * 50, "tokens int, p array<double>")
    rate = mixing.fit_rates(rows, [0.6, 0.2, 0.2], 0)
    a, b, _ = rows.agg(*[F.sum(F.col("tokens") * rate * F.col("p")[d]) for d in range(3)]).first()
    assert a / b == pytest.approx(3, rel=0.01)


def test_mixing_does_not_depend_on_the_number_of_cores(spark, tmp_path, tables):
    docs, labels = tables
    docs.select("doc_id", "text").repartition(24).write.parquet(f"{tmp_path}/docs")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    mixed = mixing.mix(spark.read.parquet(f"{tmp_path}/docs"), mixing.label_domains(labels))
    wanted = sorted(map(repr, mixed.collect()))
    try:
        spark.conf.set("spark.sql.leafNodeDefaultParallelism", "1")
        spark.conf.set("spark.sql.files.maxPartitionBytes", "9000")
        assert sorted(map(repr, mixed.select("*").collect())) == wanted
    finally:
        spark.conf.unset("spark.sql.leafNodeDefaultParallelism")
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)

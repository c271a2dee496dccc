"""Mixes documents so that the tokens of each domain meet target shares.

Documents belong to domains softly: a classifier, fitted on a labelled table,
gives each document a probability per domain.  Every document gets a rate, how
often it is used on average, so that each domain's expected tokens (rate x tokens x
probability, summed over all documents) match its target.

The rates solve a least-squares problem with nonnegative rates by projected
gradient descent with momentum.  A step is one aggregation over all documents that
yields two numbers per domain; rates are never collected, since a document's rate
follows from its own probabilities and the steps so far.  The descent ends when every
target is met, or, if they cannot all be met, when no step brings them closer.

Tokens are words between white space.  Null and empty texts have no tokens and keep
the rate that their probabilities give.  Domains without a labelled document are
left out and the other shares grow in proportion.

The classifier sees rare domains more often than they occur, so that none is missed;
its probabilities are then corrected by how many documents of each domain are labelled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotflow.llm.rows import numbered
from lotflow.session import stage

#: Wanted share of all tokens per domain.
TARGETS = {"clean": 0.97, "low_quality": 0.01, "toxic": 0.02}
#: The domain that fixes the corpus size, and how often its documents are used on average.
ANCHOR, ANCHOR_RATE = "clean", 1.1

#: Labelled documents that the classifier is fitted on at most, shared among the domains and chosen by a hash.
LABELLED_DOCS = 8_000
FEATURES = 1 << 14

#: Largest relative deviation from a target at which the descent stops.
TOLERANCE = 1e-3
#: Without this relative improvement over so many steps, the rates are as good as they get.
LEAST_GAIN, PATIENCE = 1e-3, 20


def label_domains(labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``domain`` of labelled documents; rows that lack a label are left out."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "low_quality").otherwise("clean")
    return labels.where("doc_id is not null and toxic is not null and quality is not null").select(
        "doc_id", domain.alias("domain")).dropDuplicates(["doc_id"])


def _quotas(counts: dict[str, int]) -> dict[str, int]:
    """How many labelled documents of each domain to use: equal parts, and what rare domains leave goes to the others."""
    quotas, left = {}, LABELLED_DOCS
    for i, domain in enumerate(sorted(counts, key=counts.get)):
        quotas[domain] = min(counts[domain], max(1, left // (len(counts) - i)))
        left -= quotas[domain]
    return quotas


def posteriors(docs: DataFrame, labelled: DataFrame, domains: list[str]) -> tuple[DataFrame, list[str]]:
    """``doc_id``, ``row``, ``tokens`` and ``p`` (a probability per domain) of numbered rows, and the domains found."""
    rows = docs.select("doc.doc_id", F.coalesce("doc.text", F.lit("")).alias("text"), F.col("at").alias("row"))
    known = stage(rows.select("doc_id", "row").join(labelled.where(F.col("domain").isin(domains)), "doc_id"), "labelled")
    counts = {r.domain: r["n"] for r in known.groupBy("domain").agg(F.count("*").alias("n")).collect()}
    found = [d for d in domains if d in counts]
    if len(found) < 2:
        p, features = F.array(*[F.lit(1.0) for _ in found]), rows.withColumn("words", F.split("text", r"\s+"))
    else:
        quotas = _quotas(counts)
        chosen = reduce(DataFrame.union, [known.where(F.col("domain") == d).orderBy(F.xxhash64("doc_id"), "row").limit(quotas[d])
                                          for d in found])
        sample = stage(rows.join(F.broadcast(chosen.select("row", "domain")), "row").select("text", "domain"), "sample")
        number = F.array_position(F.array(*map(F.lit, found)), F.col("domain")) - 1
        prepare = [RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[\x20\x09-\x0D]+"),
                   HashingTF(inputCol="words", outputCol="features", numFeatures=FEATURES, binary=True)]
        model = Pipeline(stages=[*prepare, LogisticRegression(labelCol="number", maxIter=25, regParam=1e-3, family="multinomial")])
        features = model.fit(sample.withColumn("number", number.cast("double"))).transform(rows)
        likely = F.transform(vector_to_array("probability"), lambda x, d: x * F.array(
            *[F.lit(counts[f] / quotas[f]) for f in found])[d])
        p = F.transform(likely, lambda x: x / F.aggregate(likely, F.lit(0.0), lambda a, b: a + b))
    return stage(features.select("doc_id", "row", F.size(F.array_remove("words", "")).alias("tokens"), p.alias("p")), "posteriors"), found


def _rates(steps: list[tuple[float, list[float]]], momentum: float) -> tuple[Column, Column]:
    """A document's rate after the given steps, and the point from which the next one is taken.

    A step is a momentum and a change per domain.
    """
    if not steps:
        return F.lit(1.0), F.lit(1.0)
    history = F.array(*[F.array(F.lit(m), *map(F.lit, change)) for m, change in steps])

    def step(state: Column, by: Column) -> Column:
        ahead = state["rate"] + by[0] * (state["rate"] - state["last"])
        moved = ahead - sum(F.col("p")[d] * by[d + 1] for d in range(len(steps[0][1])))
        return F.struct(F.greatest(F.lit(0.0), moved).alias("rate"), state["rate"].alias("last"))

    state = F.aggregate(history, F.struct(F.lit(1.0).alias("rate"), F.lit(1.0).alias("last")), step)
    return state["rate"], state["rate"] + momentum * (state["rate"] - state["last"])


def fit_rates(rows: DataFrame, shares: list[float], anchor: int) -> Column:
    """The rate of each document of ``posteriors``, as an expression over its ``p``.

    Domains without tokens are left out, and the other shares grow in proportion.
    """
    def totals(*rates: Column) -> list[list[float]]:
        sums = rows.agg(*[F.sum(F.col("tokens") * rate * F.col("p")[d]) for rate in rates for d in range(len(shares))]).first()
        return [[s or 0.0 for s in sums[i:i + len(shares)]] for i in range(0, len(sums), len(shares))]

    start = totals(F.lit(1.0))[0]
    if not start[anchor]:
        return F.lit(1.0)
    shares = [share if n else 0.0 for share, n in zip(shares, start)]
    wanted = [ANCHOR_RATE * start[anchor] / shares[anchor] * share for share in shares]
    steps, momentum, best, since, age = [], 0.0, float("inf"), 0, 0
    now = ahead = start
    while True:
        misses = [abs(n - w) / w for n, w in zip(now, wanted) if w]
        error = sum((n - w) ** 2 / s for n, w, s in zip(now, wanted, start) if s)
        if max(misses) <= TOLERANCE or since >= PATIENCE:
            break
        age = age + 1 if error <= best else 0  # a step too far: momentum starts anew
        since = 0 if error < best * (1 - LEAST_GAIN) else since + 1
        best = min(best, error)
        # Residuals relative to the domain's tokens, which bounds the curvature by one.
        change = [(n - w) / s if s else 0.0 for n, w, s in zip(ahead, wanted, start)]
        steps.append((momentum, change))
        momentum = age / (age + 3)
        now, ahead = totals(*_rates(steps, momentum))
    return _rates(steps, 0.0)[0]


def mixing_rates(docs: DataFrame, labelled: DataFrame, targets: dict[str, float] = TARGETS, anchor: str = ANCHOR) -> DataFrame:
    """``doc_id``, ``row``, ``tokens``, ``domains`` (probability by name), ``rate`` and ``copies`` of numbered rows.

    ``copies`` are whole numbers whose expected value is the rate; a hash of the row decides.
    """
    rows, found = posteriors(docs, labelled, list(targets))
    rate = F.lit(1.0)
    if anchor in found:
        shares = [targets[d] / sum(targets[f] for f in found) for d in found]
        rate = fit_rates(rows, shares, found.index(anchor))
    named = F.map_from_arrays(F.array(*map(F.lit, found)), "p") if found else F.create_map().cast("map<string,double>")
    chance = F.pmod(F.xxhash64("row"), F.lit(1 << 20)) / float(1 << 20)
    return rows.withColumn("rate", rate).select(
        "doc_id", "row", "tokens", named.alias("domains"), "rate", F.floor(F.col("rate") + chance).cast("int").alias("copies"))


def mix(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Documents repeated or left out by their rate, with their columns unchanged."""
    rows = numbered(docs)
    copies = stage(mixing_rates(rows, labelled).select(F.col("row").alias("at"), "copies"), "copies")
    return (rows.join(copies, "at").select("doc", F.explode(F.array_repeat(F.lit(0), F.col("copies"))))
            .select("doc.*"))


def document_mixing_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How often to use every document, and the domains it belongs to."""
    docs = numbered(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
    return mixing_rates(docs, label_domains(spark.read.parquet(f"{sf_dir}/labels.parquet"))).drop("row")

"""Scores texts for quality with a small convolutional network over their bytes.

Filters read overlapping windows of ``WINDOW`` bytes, one every ``STRIDE`` bytes, over
the whole text.  Each filter's answers are max-pooled within chunks of the text, the
chunks' maxima are averaged, and a logistic unit combines them into one probability.

The network is trained with numpy where the job starts, on a bounded sample of
labelled texts; scoring runs in the tasks.  Null and empty texts are scored alike, as
one chunk of zero bytes.  Repeated rows are each scored, alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotflow.session import stage

WINDOW, STRIDE, FILTERS = 8, 4, 16
#: Windows pooled together: a chunk is CHUNK * STRIDE bytes.
CHUNK = 128

#: Labelled texts trained on, and their bytes together, at most.
TRAINED_TEXTS, TRAINED_BYTES = 3_000, 12_000_000
EPOCHS, BATCH, RATE = 8, 32, 0.02
#: Bytes scored at a time, which bounds a task's memory for any text length.
SCORED_BYTES = 1 << 20


@dataclass
class Network:
    filters: np.ndarray  # (WINDOW, 256, FILTERS): what each byte at each place adds to a filter's answer
    bias: np.ndarray
    weights: np.ndarray
    offset: float

    def pooled(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Largest answer of every filter in each chunk of a text, and the window that gave it."""
        n = max(1, -(-(len(data) - WINDOW) // STRIDE) + 1)
        padded = np.zeros((n - 1) * STRIDE + WINDOW, np.uint8)
        padded[:len(data)] = data
        answers = np.zeros((-(-n // CHUNK) * CHUNK, FILTERS), np.float32)
        answers[n:] = -np.inf
        for k in range(WINDOW):
            answers[:n] += self.filters[k][padded[k::STRIDE][:n]]
        chunks = answers.reshape(-1, CHUNK, FILTERS)
        best = chunks.argmax(axis=1)
        top = np.take_along_axis(chunks, best[:, None], axis=1)[:, 0] + self.bias
        return top, best + np.arange(len(chunks))[:, None] * CHUNK

    def score(self, text: bytes) -> float:
        total, n = np.zeros(FILTERS), 0
        for part in parts(text):
            top, _ = self.pooled(part)
            total += np.maximum(top, 0).sum(axis=0)
            n += len(top)
        return float(sigmoid(total / n @ self.weights + self.offset))


def sigmoid(x: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def parts(text: bytes) -> Iterator[np.ndarray]:
    """A text's bytes in runs that overlap by what a window needs."""
    data = np.frombuffer(text, np.uint8)
    for start in range(0, max(len(data) - WINDOW + STRIDE, 1), SCORED_BYTES):
        yield data[start:start + SCORED_BYTES + WINDOW - STRIDE]


def train(texts: list[bytes], labels: np.ndarray, seed: int = 0) -> Network:
    """Fit the network by stochastic gradient descent with per-weight step sizes.

    Without texts, every score is one half.
    """
    rng = np.random.default_rng(seed)
    net = Network(rng.normal(0, 0.1, (WINDOW, 256, FILTERS)).astype(np.float32), np.zeros(FILTERS, np.float32),
                  rng.normal(0, 0.3, FILTERS), 0.0)
    if not texts:
        net.weights[:] = 0
        return net
    data = [np.frombuffer(t, np.uint8) for t in texts]
    squares = [np.full_like(net.filters, 1e-6), np.full(FILTERS, 1e-6), np.full(FILTERS, 1e-6), 1e-6]
    for _ in range(EPOCHS):
        for batch in np.array_split(rng.permutation(len(data)), -(-len(data) // BATCH)):
            slopes = [np.zeros_like(net.filters), np.zeros(FILTERS), np.zeros(FILTERS), 0.0]
            for i in batch:
                top, windows = net.pooled(data[i])
                z = np.maximum(top, 0).mean(axis=0)
                error = float(sigmoid(z @ net.weights + net.offset)) - labels[i]
                slopes[2] += error * z
                slopes[3] += error
                back = np.where(top > 0, error * net.weights / len(top), 0)
                slopes[1] += back.sum(axis=0)
                for k in range(WINDOW):
                    at = windows * STRIDE + k
                    byte = np.where(at < len(data[i]), data[i][np.minimum(at, len(data[i]) - 1)] if len(data[i]) else 0, 0)
                    np.add.at(slopes[0][k], (byte, np.arange(FILTERS)), back)
            moved = []
            for k, slope in enumerate(slopes):
                slope = slope / len(batch)
                squares[k] = 0.95 * squares[k] + 0.05 * slope ** 2
                moved.append(RATE * slope / (squares[k] ** 0.5 + 1e-4))
            net = Network((net.filters - moved[0]).astype(np.float32), (net.bias - moved[1]).astype(np.float32),
                          net.weights - moved[2], net.offset - moved[3])
    return net


def training_rows(docs: DataFrame, labels: DataFrame) -> tuple[list[bytes], np.ndarray]:
    """A bounded sample of labelled texts, chosen by a hash of their id, with their quality.

    One job writes the sample; what fits into ``TRAINED_BYTES`` is then read from there.
    """
    chosen = (labels.where("doc_id is not null and quality is not null")
              .select("doc_id", F.xxhash64("doc_id").alias("place"), "quality").orderBy("place", "quality").limit(TRAINED_TEXTS))
    text = F.coalesce("text", F.lit("")).cast("binary").alias("text")
    sample = stage(docs.join(F.broadcast(chosen), "doc_id").select("place", text, "quality"), "training-sample")
    size, places = 0, []
    for row in sample.groupBy("place").agg(F.sum(F.octet_length("text")).alias("size")).orderBy("place").collect():
        if size + row.size <= TRAINED_BYTES:
            size += row.size
            places.append(row.place)
    rows = sorted(map(tuple, sample.where(F.col("place").isin(places)).collect()))
    return [bytes(text) for _, text, _ in rows], np.array([quality for *_, quality in rows], float)


def quality_score(text: Column, net: Network) -> Column:
    """Probability that a text is of good quality."""
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array([net.score((t.as_py() or "").encode("utf-8", "surrogatepass")) for t in texts], pa.float64())

    return F.arrow_udf(scored, "double")(text)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, by a checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality score of every document, from labels outside the held-out fifth."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out(F.col("doc_id")))
    net = train(*training_rows(docs, labels))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(F.col("text"), net).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))

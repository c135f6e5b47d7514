"""Score text quality with a small convolutional network over bytes, in numpy.

Every byte has a learned vector. Learned filters look at chunks of ``WIDTH`` bytes that start
every ``STRIDE`` bytes, so that chunks overlap and cover the whole text. Each filter keeps its
strongest answer (max-pooling), and a logistic unit combines the answers into one
probability that the text is good. Nothing but the text is an input of a score.

The network is fitted on the driver to at most ``max_rows`` labelled documents, chosen by a
hash of their ids. Fitting and scoring both read whole texts.

Defined results: NULL and empty texts are scored as a chunk of spaces; labels that are NULL or
belong to no document are ignored, and of repeated labels any one is taken; without labels of
both kinds, all scores are the share of good ones (0.5 without any); each row is scored, also
with a repeated or NULL ``doc_id``; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxflow.llm.words import texts_of

WIDTH, STRIDE, DEPTH, FILTERS = 12, 4, 8, 48
SLICE = 1 << 20  # bytes of one text looked at together


@dataclass
class ByteNetwork:
    vectors: np.ndarray  # 256 x DEPTH
    filters: np.ndarray  # WIDTH * DEPTH x FILTERS
    shifts: np.ndarray
    weights: np.ndarray
    bias: np.ndarray  # one number

    @staticmethod
    def fresh(rng: np.random.Generator) -> "ByteNetwork":
        draw = lambda scale, *shape: rng.normal(0, scale, shape).astype(np.float32)
        return ByteNetwork(draw(0.5, 256, DEPTH), draw((WIDTH * DEPTH) ** -0.5, WIDTH * DEPTH, FILTERS),
                           np.zeros(FILTERS, np.float32), draw(0.1, FILTERS), np.zeros(1, np.float32))

    def parts(self) -> list[np.ndarray]:
        return [self.vectors, self.filters, self.shifts, self.weights, self.bias]

    def _chunks(self, data: np.ndarray) -> np.ndarray:
        seen = self.vectors[data]
        count = (len(data) - WIDTH) // STRIDE + 1
        step = seen.strides[0]
        return np.lib.stride_tricks.as_strided(seen, (count, WIDTH * DEPTH), (STRIDE * step, seen.strides[1]))

    def pooled(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's strongest answer, and the chunk it came from."""
        answers = self._chunks(data) @ self.filters
        top = answers.argmax(axis=0)
        return np.maximum(answers[top, np.arange(FILTERS)] + self.shifts, 0), top

    def score(self, text: bytes) -> float:
        data = padded(text)
        strongest = np.zeros(FILTERS, np.float32)
        for start in range(0, len(data) - WIDTH + 1, SLICE):
            strongest = np.maximum(strongest, self.pooled(data[start:start + SLICE + WIDTH - STRIDE])[0])
        return float(1 / (1 + np.exp(-np.clip(strongest @ self.weights + self.bias[0], -30, 30))))


def padded(text: bytes) -> np.ndarray:
    """The bytes of a text with spaces behind, so that the last chunk is whole."""
    size = max(WIDTH, len(text) + -(len(text) - WIDTH) % STRIDE)
    return np.frombuffer(text.ljust(size), dtype=np.uint8)


def fit_network(texts: list[bytes], labels: np.ndarray, epochs: int = 12, batch: int = 16, rate: float = 0.004,
                seed: int = 7) -> ByteNetwork:
    """Fit by Adam on the logistic loss."""
    rng = np.random.default_rng(seed)
    network = ByteNetwork.fresh(rng)
    share = float(labels.mean()) if len(labels) else 0.5
    if share in (0.0, 1.0) or not len(labels):
        network.weights[:] = 0
        network.bias[:] = np.log((share + 1e-6) / (1 - share + 1e-6))
        return network
    data = [padded(text) for text in texts]
    first, second = ([np.zeros_like(part) for part in network.parts()] for _ in range(2))
    step = 0
    for epoch in range(epochs):
        order = rng.permutation(len(data))
        for at in range(0, len(order), batch):
            slopes = [np.zeros_like(part) for part in network.parts()]
            chosen = order[at:at + batch]
            for row in chosen:
                _add_slopes(network, data[row], float(labels[row]), slopes)
            step += 1
            pace = rate * (1 - epoch / epochs)
            for part, slope, mean, square in zip(network.parts(), slopes, first, second, strict=True):
                slope /= len(chosen)
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope * slope - square)
                part -= pace * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return network


def _add_slopes(network: ByteNetwork, data: np.ndarray, label: float, slopes: list[np.ndarray]) -> None:
    pooled, top = network.pooled(data)
    error = 1 / (1 + np.exp(-np.clip(pooled @ network.weights + network.bias[0], -30, 30))) - label
    back = error * network.weights * (pooled > 0)
    places = top[:, None] * STRIDE + np.arange(WIDTH)
    seen = data[places]  # FILTERS x WIDTH bytes
    slopes[1] += network.vectors[seen].reshape(FILTERS, -1).T * back
    np.add.at(slopes[0], seen, (network.filters.T * back[:, None]).reshape(FILTERS, WIDTH, DEPTH))
    slopes[2] += back
    slopes[3] += error * pooled
    slopes[4] += error


def is_held_out(doc_id: Column) -> Column:
    """A third of all documents, by their ids, never takes part in fitting."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def fit_on_labels(docs: DataFrame, labels: DataFrame, max_rows: int = 2500) -> ByteNetwork:
    """Fit to labelled documents outside the held-out third."""
    chosen = (labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~is_held_out(F.col("doc_id")))
              .select("doc_id", "quality").dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id")).limit(max_rows))
    # At most max_rows pairs of numbers are broadcast.
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .orderBy("doc_id", "text").limit(max_rows).toArrow())
    return fit_network([text for chunk in rows.column("text").chunks for text in texts_of(chunk)],
                       rows.column("quality").to_numpy().astype(float))


def score_quality(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for each document."""
    shared = docs.sparkSession.sparkContext.broadcast(network.parts())

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = ByteNetwork(*shared.value)
        for batch in batches:
            scores = [fitted.score(text) for text in texts_of(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double").select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_scores_report(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is of good quality."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return score_quality(docs, fit_on_labels(docs, spark.read.parquet(f"{folder}/labels.parquet")))

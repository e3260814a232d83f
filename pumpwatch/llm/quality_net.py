"""Text quality from a small byte-level convolutional network, trained and run in numpy.

A text is cut into overlapping chunks that cover all of it. Learned filters of
eight bytes slide over each chunk in steps of four; each filter's largest answer
in a chunk is kept, and the mean and the maximum over the chunks are combined
into one probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pumpwatch.llm.words import release_memory, text_blocks

CHUNK, STEP = 512, 480
WIDTH, FILTERS, EMBEDDING = 4, 24, 8
#: Labelled documents of each class to learn from; all of their text is used.
TRAINING_DOCS = 1500
#: Chunks that pass through the filters at once.
SLICE = 64
#: Training steps, each on as many examples of one class as of the other.
STEPS, BATCH = 1000, 32
#: Texts with a lower score count as bad.
ACCEPT = 0.3
_PAD = 256


@dataclass
class QualityNet:
    """Parameters: byte vectors, filter halves side by side, and the weights of pooled answers."""

    bytes_: np.ndarray  # (257, EMBEDDING)
    filters: np.ndarray  # (WIDTH * EMBEDDING, 2 * FILTERS)
    bias: np.ndarray  # (FILTERS,)
    weights: np.ndarray  # (2 * FILTERS,)
    offset: np.ndarray  # (1,)

    @classmethod
    def random(cls, seed: int) -> QualityNet:
        draw = np.random.default_rng(seed).standard_normal
        net = cls(draw((257, EMBEDDING)) * 0.5, draw((WIDTH * EMBEDDING, 2 * FILTERS)) * 0.2, np.zeros(FILTERS),
                  draw(2 * FILTERS) * 0.2, np.zeros(1))
        net.bytes_[_PAD] = 0
        return cls(*(x.astype(np.float32) for x in net.parts()))

    @classmethod
    def neutral(cls) -> QualityNet:
        """A net that gives every text the score 0.5."""
        return cls(*(np.zeros_like(x) for x in cls.random(0).parts()))

    def parts(self) -> list[np.ndarray]:
        return [self.bytes_, self.filters, self.bias, self.weights, self.offset]

    def strongest(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's largest answer along each chunk, at least 0, and where it stands."""
        pooled, where = [np.zeros((0, FILTERS), np.float32)], [np.zeros((0, FILTERS), np.int64)]
        for k in range(0, len(chunks), SLICE):
            blocks = self.bytes_[chunks[k:k + SLICE]].reshape(-1, CHUNK // WIDTH, WIDTH * EMBEDDING)
            halves = blocks @ self.filters
            answers = halves[:, :-1, :FILTERS] + halves[:, 1:, FILTERS:]
            where.append(answers.argmax(axis=1))
            pooled.append(np.maximum(np.take_along_axis(answers, where[-1][:, None], axis=1)[:, 0] + self.bias, 0))
        return np.concatenate(pooled), np.concatenate(where)

    def pooled(self, chunks: np.ndarray) -> np.ndarray:
        return self.strongest(chunks)[0]

    def probabilities(self, pooled: np.ndarray, first: np.ndarray) -> np.ndarray:
        """One probability per text from its chunks' pooled answers; ``first``: its first chunk."""
        counts = np.diff(np.append(first, len(pooled)))[:, None]
        both = np.hstack((np.add.reduceat(pooled, first) / counts, np.maximum.reduceat(pooled, first)))
        return 1 / (1 + np.exp(-np.clip(both @ self.weights + self.offset, -30, 30)))

    def scores(self, texts: pa.Array) -> np.ndarray:
        out = [np.zeros(0)]
        for _, data, offsets in text_blocks(texts):
            chunks, first = text_chunks(data, offsets)
            out.append(self.probabilities(self.pooled(chunks), first))
        return np.concatenate(out).astype(np.float64)


def text_chunks(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chunks of each text (one per line, padded) and the number of each text's first chunk."""
    counts = np.maximum(1, -(-(np.diff(offsets) - (CHUNK - STEP)) // STEP))
    first = np.cumsum(counts) - counts
    starts = np.repeat(offsets[:-1] - first * STEP, counts) + np.arange(counts.sum()) * STEP
    left = np.repeat(offsets[1:], counts) - starts
    padded = np.concatenate((data, np.zeros(CHUNK, dtype=np.uint8)))
    chunks = np.lib.stride_tricks.sliding_window_view(padded, CHUNK)[starts].astype(np.int16)
    short = np.flatnonzero(left < CHUNK)
    chunks[short] = np.where(np.arange(CHUNK) < left[short, None], chunks[short], _PAD)
    return chunks, first


def train(examples: list[tuple[int, np.ndarray]], steps: int = STEPS, seed: int = 7) -> QualityNet:
    """Fit a net to (label, chunks) examples by stochastic gradient descent (Adam).

    Without examples of both labels there is nothing to tell apart: the net is neutral.
    """
    if len({label for label, _ in examples}) < 2:
        return QualityNet.neutral()
    net, random = QualityNet.random(seed), np.random.default_rng(seed)
    moments = [(np.zeros_like(x), np.zeros_like(x)) for x in net.parts()]
    classes = [[c for y, c in examples if y == label] for label in (0, 1)]
    for step in range(1, steps + 1):
        chosen = [(k % 2, classes[k % 2][random.integers(len(classes[k % 2]))]) for k in range(BATCH)]
        labels = np.array([label for label, _ in chosen], dtype=np.float32)
        counts = np.array([len(c) for _, c in chosen])
        first = np.cumsum(counts) - counts
        gradients = _gradients(net, np.concatenate([c for _, c in chosen]), first, counts, labels)
        rate = 0.006 * (1 - step / (steps + 1))
        for value, gradient, (mean, square) in zip(net.parts(), gradients, moments):
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient ** 2 - square)
            value -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-6)
        net.bytes_[_PAD] = 0
    return net


def _gradients(net: QualityNet, chunks: np.ndarray, first: np.ndarray, counts: np.ndarray, labels: np.ndarray):
    pooled, where = net.strongest(chunks)
    off = ((net.probabilities(pooled, first) - labels) / len(labels)).astype(np.float32)
    texts = np.repeat(np.arange(len(labels)), counts)
    most = np.maximum.reduceat(pooled, first)
    both = np.hstack((np.add.reduceat(pooled, first) / counts[:, None], most))
    to_pooled = off[texts, None] * (net.weights[:FILTERS] / counts[texts, None] + net.weights[FILTERS:] * (pooled == most[texts]))
    to_pooled = (to_pooled * (pooled > 0)).astype(np.float32)
    # Only the place of a filter's largest answer in a chunk has a gradient.
    rows = np.arange(len(chunks))[:, None]
    seen = chunks.reshape(len(chunks), CHUNK // WIDTH, WIDTH)
    halves = [net.bytes_[seen[rows, where + k]].reshape(*where.shape, WIDTH * EMBEDDING) for k in (0, 1)]
    filters = np.hstack([np.einsum("cf,cfd->df", to_pooled, half) for half in halves])
    vectors = np.zeros_like(net.bytes_)
    for k in (0, 1):
        part = net.filters[:, k * FILTERS:(k + 1) * FILTERS].T.reshape(FILTERS, WIDTH, EMBEDDING)
        pulls = (to_pooled[:, :, None, None] * part).reshape(-1, EMBEDDING)
        codes = seen[rows, where + k].ravel()
        vectors += np.stack([np.bincount(codes, pull, minlength=len(vectors)) for pull in pulls.T], axis=1)
    decay = 1e-4
    return [vectors, filters + decay * net.filters, to_pooled.sum(axis=0), off @ both + decay * net.weights, off.sum(keepdims=True)]


def train_on_labels(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    label_col: str = "quality", per_class: int = TRAINING_DOCS, steps: int = STEPS) -> QualityNet:
    """Train on up to ``per_class`` documents of label 0 and as many of label 1.

    They are those that come first in a fixed random order of ids, so the sample
    whose texts reach the driver is bounded in number and repeatable; each text is
    learned from as a whole. Rows without an id, text or label are not used, and
    repeated rows count again. Without documents of both labels, empty tables
    included, every text gets the score 0.5 and so is accepted.
    """
    known = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(label_col).alias("label"))
    order = [F.xxhash64("id"), F.col("id"), F.col("label")]
    sample = known.where("label = 0").orderBy(*order).limit(per_class).union(
        known.where("label = 1").orderBy(*order).limit(per_class))
    rows = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
            .join(F.broadcast(sample), "id").select("id", "label", "text"))
    examples = sorted((r["label"], r["text"]) for r in rows.select("label", "text").collect())
    return train([(label, text_chunks(data, offsets)[0]) for label, text in examples
                  for _, data, offsets in text_blocks(pa.array([text], pa.string()))], steps)


def quality_score(spark: SparkSession, net: QualityNet):
    """A function from a text column to its probability of label 1, row by row.

    The whole text is read. Null texts count as empty, which have a score too;
    other columns play no part.
    """
    shared = spark.sparkContext.broadcast(net)

    def score(texts: pa.Array) -> pa.Array:
        found = pa.array(shared.value.scores(texts))
        release_memory()
        return found

    return F.arrow_udf(score, T.DoubleType())


def held_out(id_col: str = "doc_id"):
    """True for the fifth of ids whose labels are never learned from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document of ``folder`` with a net trained on the labels that are not held out."""
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    score = quality_score(spark, train_on_labels(docs, labels.where(~held_out())))
    return (docs.select("doc_id", held_out().alias("held_out"), score("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= ACCEPT).cast("int")))

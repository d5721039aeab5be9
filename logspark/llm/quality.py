"""Quality classifier: a small convolutional network over the bytes of a text.

The whole text is cut into overlapping chunks. Learned filters slide over each chunk, their
strongest response is kept (max-pooling), and the mean and the maximum over all chunks give
one probability that the text is good. The network is written in numpy, trained on a bounded
sample of labelled documents and small enough to travel with the tasks that score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logspark.llm.sampling import fold, passages, sample_rows
from logspark.session import spread

#: Bytes of a chunk, and how many it shares with the one before.
CHUNK = 1_024
OVERLAP = 64
#: A filter covers WINDOW bytes and moves by STEP.
STEP = 8
WINDOW = 2 * STEP
#: Numbers that describe a byte, and filters.
WIDTH = 8
FILTERS = 32
#: Chunks that are computed at once, which bounds memory for very long texts.
BLOCK = 256

#: Labelled documents that are learned from at most, passes over them, chunks of one in a pass.
SAMPLE_DOCUMENTS = 6_000
SAMPLE_CHARACTERS = 50_000
EPOCHS = 6
SAMPLE_CHUNKS = 4
BATCH = 32
GOOD = 0.3


@dataclass
class Network:
    """Weights: bytes to numbers, filters with bias, and the output layer with bias."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def fresh(cls, seed: int = 0) -> Network:
        rng = np.random.default_rng(seed)
        size = WINDOW * WIDTH
        weights = (
            rng.normal(0, 0.5, (256, WIDTH)),
            rng.normal(0, size**-0.5, (size, FILTERS)),
            np.zeros(FILTERS),
            rng.normal(0, 0.1, 2 * FILTERS),
            np.zeros(1),
        )
        return cls(*(w.astype(np.float32) for w in weights))

    def weights(self) -> list[np.ndarray]:
        return [self.embedding, self.filters, self.filter_bias, self.output, self.output_bias]

    def responses(self, chunks: np.ndarray) -> np.ndarray:
        """Filter responses of shape (chunks, places, filters)."""
        count, size = chunks.shape
        steps = self.embedding[chunks].reshape(count, size // STEP, STEP * WIDTH)
        first, second = self.filters.reshape(2, STEP * WIDTH, FILTERS)
        found = (steps @ first)[:, :-1] + (steps @ second)[:, 1:]
        return np.maximum(found + self.filter_bias, 0)

    def score(self, text: str | None) -> float:
        """The probability that a text is good; null counts as empty."""
        data = (text or "").encode("utf-8", "replace")
        total, most, count = np.zeros(FILTERS), np.zeros(FILTERS), 0
        width = (CHUNK - OVERLAP) * BLOCK
        for start in range(0, max(len(data) - OVERLAP, 1), width):
            pooled = self.responses(cut(data[start : start + width + OVERLAP])).max(1)
            total += pooled.sum(0)
            most = np.maximum(most, pooled.max(0))
            count += len(pooled)
        value = np.concatenate([total / count, most]) @ self.output + self.output_bias[0]
        return float(1 / (1 + np.exp(-np.clip(value, -30, 30))))


def cut(data: bytes) -> np.ndarray:
    """Overlapping chunks that cover all bytes, the last one filled up with spaces."""
    move = CHUNK - OVERLAP
    count = max(1, -(-(len(data) - OVERLAP) // move))
    padded = np.frombuffer(data.ljust(count * move + OVERLAP), np.uint8)
    return np.lib.stride_tricks.sliding_window_view(padded, CHUNK)[::move]


def train(texts: list[str], good: np.ndarray, seed: int = 0) -> Network:
    """Fits the network to labelled texts by Adam, one small batch at a time.

    Without any text there is nothing to tell good from bad: every score is then 0.5.
    """
    network, rng = Network.fresh(seed), np.random.default_rng(seed)
    good = np.asarray(good, dtype=np.float32)
    if not texts:
        network.output[:] = 0
        return network
    chunks = [cut(t.encode("utf-8", "replace")) for t in texts]
    mean = [np.zeros_like(w) for w in network.weights()]
    square = [np.zeros_like(w) for w in network.weights()]
    order, step = np.arange(len(texts)), 0
    for _ in range(max(EPOCHS, min(60, EPOCHS * 2_000 // len(texts)))):  # small samples are seen more often
        rng.shuffle(order)
        for start in range(0, len(order), BATCH):
            batch = order[start : start + BATCH]
            picked = [c if len(c) <= SAMPLE_CHUNKS else c[rng.choice(len(c), SAMPLE_CHUNKS, False)] for c in map(chunks.__getitem__, batch)]
            owner = np.repeat(np.arange(len(batch)), [len(c) for c in picked])
            step += 1
            for w, m, s, g in zip(network.weights(), mean, square, _gradients(network, np.concatenate(picked), owner, good[batch])):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                w -= 3e-3 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-7)
    return network


def _gradients(net: Network, chunks: np.ndarray, owner: np.ndarray, good: np.ndarray) -> tuple[np.ndarray, ...]:
    """Gradients of the mean log loss, in the order of the weights."""
    texts = len(good)
    responses = net.responses(chunks)
    place = responses.argmax(1)
    pooled = np.take_along_axis(responses, place[:, None], 1)[:, 0]
    count = np.bincount(owner, minlength=texts)[:, None].astype(np.float32)
    starts = np.flatnonzero(np.diff(owner, prepend=-1))
    most = np.maximum.reduceat(pooled, starts)
    features = np.concatenate([np.add.reduceat(pooled, starts) / count, most], 1)
    error = (1 / (1 + np.exp(-(features @ net.output + net.output_bias))) - good) / texts

    # only the place that won the pooling passes its share on
    back = error[:, None] * net.output
    back = (back[:, :FILTERS] / count)[owner] + back[owner, FILTERS:] * (pooled == most[owner])
    back = (back * (pooled > 0)).astype(np.float32)
    window = place[:, :, None] * STEP + np.arange(WINDOW)
    seen = chunks[np.arange(len(chunks))[:, None, None], window]
    inputs = net.embedding[seen].reshape(len(chunks), FILTERS, -1)
    to_bytes = (back[:, :, None] * net.filters.T).reshape(-1, WIDTH)
    embedding = np.stack([np.bincount(seen.ravel(), to_bytes[:, i], 256) for i in range(WIDTH)], 1)
    return embedding, np.einsum("cfi,cf->if", inputs, back), back.sum(0), features.T @ error, error.sum(keepdims=True)


def quality(text: Column, network: Network) -> Column:
    """The probability that a text is good, as a double; a null text counts as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([network.score(t) for t in texts], dtype="float64")

    return score(text)


def learn_quality(documents: DataFrame, labels: DataFrame) -> Network:
    """Trains on about :data:`SAMPLE_DOCUMENTS` documents with a label ``quality``.

    Null labels and null texts are ignored. Of longer texts than :data:`SAMPLE_CHARACTERS`
    passages are learned from, here only: scoring reads every text whole.
    """
    labels = sample_rows(labels.filter(F.col("quality").isNotNull()).select("doc_id", "quality"), "doc_id", SAMPLE_DOCUMENTS)
    rows = (
        documents.select("doc_id", "text")
        .filter(F.col("text").isNotNull())
        .join(F.broadcast(labels), "doc_id")  # a bounded sample
        .select("doc_id", passages(F.col("text"), SAMPLE_CHARACTERS).alias("text"), "quality")
        .toPandas()
        .sort_values(["doc_id", "text"])
    )
    return train(rows.text.tolist(), rows.quality.to_numpy())


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learned from four of five folds of the labels.

    One row per row of ``documents``: ``doc_id``, ``held_out`` (never learned from),
    ``score`` and ``predicted`` (1 from a score of :data:`GOOD`).
    """
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held_out = fold("doc_id", 5) == 0
    network = learn_quality(documents, labels.filter(~held_out))
    return (
        spread(documents)
        .select("doc_id", held_out.alias("held_out"), quality(F.col("text"), network).alias("score"))
        .withColumn("predicted", (F.col("score") >= GOOD).cast("int"))
    )

"""Toxicity by multiple-instance learning.

Labels mark whole documents, but it is single sentences that offend. A document is toxic
when at least one of its sentences is, so the sentence probabilities are combined by
noisy-or, and the weights of the words are trained through that from document labels alone.
The trained model then says which sentences are to blame.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logspark.llm.sampling import fold, passages, sample_rows
from logspark.session import spread

#: Labelled documents that are learned from at most, and characters of each.
SAMPLE_DOCUMENTS = 6_000
SAMPLE_CHARACTERS = 50_000
#: Documents that a word must occur in to count as evidence, and words that are kept at most.
LEAST_DOCUMENTS = 3
MOST_WORDS = 2_000
#: Standard errors by which a word must be more frequent in toxic documents.
LEAST_EVIDENCE = 5.0
ROUNDS = 150
TOXIC = 0.3

SENTENCE = re.compile(r"[^.!?\n]+[.!?]*")
WORD = re.compile(r"[^\W\d_]+")


def learn_toxicity(texts: list[str], toxic: np.ndarray) -> tuple[dict[str, float], float]:
    """Weights of telling words and the bias of a sentence that holds one of them."""
    toxic = np.asarray(toxic, dtype=bool)
    bags = [[set(WORD.findall(s.lower())) for s in SENTENCE.findall(t)] for t in texts]
    words = _telling_words([set().union(*b) for b in bags], toxic)
    index = {w: i for i, w in enumerate(words)}
    word, sentence, owner = [], [], []
    for d, bag in enumerate(bags):
        for found in ([index[w] for w in s if w in index] for s in bag):
            if found:
                word += found
                sentence += [len(owner)] * len(found)
                owner.append(d)
    if not owner:
        return {}, 0.0
    word, sentence, owner = np.array(word), np.array(sentence), np.array(owner)
    return _fit(words, word, sentence, owner, toxic)


def _telling_words(documents: list[set[str]], toxic: np.ndarray) -> list[str]:
    """Words that are more frequent in toxic documents than chance explains."""
    inside, outside = Counter(), Counter()
    for words, bad in zip(documents, toxic):
        (inside if bad else outside).update(words)
    n1, n0 = max(int(toxic.sum()), 1), max(int((~toxic).sum()), 1)
    evidence = {}
    for w, k in inside.items():
        if k + outside[w] >= LEAST_DOCUMENTS:
            share = (k + outside[w] + 1) / (n1 + n0 + 2)
            evidence[w] = (k / n1 - outside[w] / n0) / np.sqrt(share * (1 - share) * (1 / n1 + 1 / n0))
    kept = sorted((w for w, z in evidence.items() if z >= LEAST_EVIDENCE), key=lambda w: (-evidence[w], w))
    return kept[:MOST_WORDS]


def _fit(
    words: list[str], word: np.ndarray, sentence: np.ndarray, owner: np.ndarray, toxic: np.ndarray
) -> tuple[dict[str, float], float]:
    """Adam on the noisy-or likelihood; the last parameter is the bias."""
    value = np.append(np.ones(len(words)), -1.0)
    mean, square = np.zeros_like(value), np.zeros_like(value)
    for step in range(1, ROUNDS + 1):
        z = np.bincount(sentence, value[word], len(owner)) + value[-1]
        p = 1 / (1 + np.exp(-z))
        total = np.bincount(owner, np.logaddexp(0, z), len(toxic))  # -log of: no sentence offends
        pull = np.where(toxic, -1 / np.expm1(np.maximum(total, 1e-6)), 1.0)
        slope = p * pull[owner]
        gradient = np.append(np.bincount(word, slope[sentence], len(words)), slope.sum()) / len(toxic)
        gradient += 1e-4 * value
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        value -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return dict(zip(words, value[:-1].tolist())), float(value[-1])


def toxic_sentences(text: str | None, weights: dict[str, float], bias: float) -> list[tuple[str, float]]:
    """The sentences that hold telling words, each with its probability to offend."""
    if not text or weights.keys().isdisjoint(WORD.findall(text.lower())):
        return []
    found = []
    for sentence in SENTENCE.findall(text):
        known = [weights[w] for w in set(WORD.findall(sentence.lower())) if w in weights]
        if known:
            found.append((sentence.strip(), 1 / (1 + float(np.exp(-bias - sum(known))))))
    return found


def noisy_or(probabilities: Iterable[float]) -> float:
    """The probability that at least one of several independent causes acts."""
    return 1 - float(np.prod([1 - p for p in probabilities]))


def toxicity(text: Column, weights: dict[str, float], bias: float) -> Column:
    """Struct ``score double, sentences array<string>`` for a text column.

    ``sentences`` are those that offend more likely than not. A null or empty text and one
    without any telling word score 0.
    """

    @F.pandas_udf("score double, sentences array<string>")
    def score(texts: pd.Series) -> pd.DataFrame:
        found = [toxic_sentences(t, weights, bias) for t in texts]
        return pd.DataFrame(
            {"score": [noisy_or(p for _, p in f) for f in found], "sentences": [[s for s, p in f if p > 0.5] for f in found]}
        )

    return score(text)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document and its offending sentences.

    One row per row of ``documents``: ``doc_id``, ``held_out`` (never learned from),
    ``score``, ``predicted`` (1 from a score of :data:`TOXIC`) and ``sentences``. Only
    ``labels.toxic`` of the other folds is learned from; null labels are ignored, and
    without any toxic example all documents score 0.
    """
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    held_out = fold("doc_id", 4) == 2
    labels = sample_rows(labels.filter(~held_out & F.col("toxic").isNotNull()), "doc_id", SAMPLE_DOCUMENTS)
    rows = (
        documents.filter(F.col("text").isNotNull())
        .join(F.broadcast(labels), "doc_id")  # a bounded sample
        .select("doc_id", passages(F.col("text"), SAMPLE_CHARACTERS).alias("text"), "toxic")
        .toPandas()
        .sort_values(["doc_id", "text"])
        .drop_duplicates("text")  # copies are no further evidence
    )
    weights, bias = learn_toxicity(rows.text.tolist(), rows.toxic.to_numpy() == 1)
    found = F.col("found")
    return (
        spread(documents)
        .select("doc_id", held_out.alias("held_out"), toxicity(F.col("text"), weights, bias).alias("found"))
        .select("doc_id", "held_out", found.score.alias("score"), (found.score >= TOXIC).cast("int").alias("predicted"), found.sentences.alias("sentences"))
    )

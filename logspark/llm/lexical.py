"""Exact ranked search for a set of queries over all documents, in whole numbers.

Only the terms of the queries matter for a score, and the document's length. So every document is
cut down to a bag: how often it holds each of these terms, with its length factor. Documents with
the same bag form a class. Each class is scored once for every query that shares a term with it,
and only the classes that lead a query are expanded into their documents again.

The queries are a given set that fits in the memory of a worker; the documents are not bounded.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logspark.llm.arrays import list_array, number_counts, sums_before
from logspark.session import new_folder, spread

#: A document's length factor is this much, plus LENGTH_SHARE times its length in average lengths.
BASE_FACTOR = 10
LENGTH_SHARE = 90
#: Scores (classes times queries) that a task holds at a time.
SCORES_HELD = 1 << 22

#: For every byte of a text: ASCII letters in lower case, digits and all bytes beyond ASCII as they
#: are, a space for everything else.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order: its longest runs of letters, digits and non-ASCII characters.
    Only A to Z are lower-cased; a null text has none."""
    return (text or "").encode("utf-8", "replace").translate(TERM_BYTES).split()


@dataclass
class Queries:
    """Queries by number, with the queries that hold each term of their common vocabulary.

    ``holders[starts[t] : starts[t + 1]]`` are the queries that hold term ``t``.
    """

    vocabulary: dict[bytes, int]
    starts: np.ndarray
    holders: np.ndarray
    count: int

    @classmethod
    def of(cls, texts: list[list[str | None]]) -> "Queries":
        """Queries of one or several texts each, whose terms count once."""
        held: dict[bytes, list[int]] = {}
        for number, parts in enumerate(texts):
            for term in sorted({t for part in parts for t in terms(part)}):
                held.setdefault(term, []).append(number)
        starts = sums_before(np.array([*map(len, held.values())]))
        holders = np.array([q for queries in held.values() for q in queries], np.int64)
        return cls({t: i for i, t in enumerate(held)}, starts, holders, len(texts))


def bags(documents: DataFrame, key: str, text: str, vocabulary: dict[bytes, int]) -> DataFrame:
    """Every document's ``n`` (terms, with repeats) and its bag over a vocabulary: ``terms``
    (ascending numbers) and ``counts``. The document's key is in column ``doc``."""
    key_type = documents.select(key).schema[0].dataType.simpleString()
    known = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = known.value
        for batch in batches:
            sizes, found = [], []
            for value in batch.column(1):
                words = terms(value.as_py())
                sizes.append(len(words))
                found.append(sorted((number[w], n) for w, n in Counter(filter(number.__contains__, words)).items()))
            starts = sums_before(np.array([*map(len, found)]))
            pairs = np.array([p for bag in found for p in bag], np.int64).reshape(-1, 2)
            columns = [batch.column(0), pa.array(sizes, pa.int64()), list_array(starts, pairs[:, 0]), list_array(starts, pairs[:, 1])]
            yield pa.RecordBatch.from_arrays(columns, ["doc", "n", "terms", "counts"])

    return documents.select(key, text).mapInArrow(count, f"doc {key_type}, n bigint, terms array<int>, counts array<int>")


def term_weights(holding: np.ndarray, documents: int) -> np.ndarray:
    """The weight of terms that so many of the documents hold: the rarer, the higher."""
    ratios = ((2 * documents + 2) / (2 * df + 1) for df in holding.tolist())
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def leading_classes(classes: DataFrame, queries: Queries, weights: np.ndarray, k: int) -> DataFrame:
    """The ``k`` best classes of each task for every query: ``query, score``, then the columns of
    ``classes`` (``doc``, its least document, ``factor``, ``terms`` and ``counts``).

    Equal scores are in the order of the least document, so the ``k`` best documents are all in
    these classes.
    """
    shared = classes.sparkSession.sparkContext.broadcast((queries, weights))
    columns = classes.columns

    def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, weight = shared.value
        best: pa.Table | None = None
        size = max(1, SCORES_HELD // max(1, asked.count))
        for batch in batches:
            for start in range(0, len(batch), size):
                part = batch.slice(start, size)
                scores = class_scores(part, asked, weight)
                query, row = np.nonzero(scores >= np.maximum(kth_highest(scores, k), 1)[:, None])
                found = pa.table([pa.array(query), pa.array(scores[query, row])], ["query", "score"])
                for name in columns:
                    found = found.append_column(name, part.column(name).take(pa.array(row)))
                best = first_of_each(pa.concat_tables([best, found]) if best else found, k)
        if best:
            yield from best.combine_chunks().to_batches()

    schema = ", ".join(["query bigint, score bigint", *[f"{c} {t}" for c, t in classes.dtypes]])
    return classes.mapInArrow(lead, schema)


def class_scores(classes: pa.RecordBatch, queries: Queries, weights: np.ndarray) -> np.ndarray:
    """The score of every class (column) for every query (row)."""
    lists = classes.column("terms")
    row = np.repeat(np.arange(len(classes)), np.diff(lists.offsets.to_numpy()))
    term, count = lists.flatten().to_numpy(), classes.column("counts").flatten().to_numpy().astype(np.int64)
    factor = classes.column("factor").to_numpy()[row]
    share = weights[term] * ((1_000_000_000 * count) // (1000 * count + 8 * factor))
    order = np.argsort(term, kind="stable")
    ends = np.flatnonzero(np.diff(term[order], append=-1)) + 1
    scores, start = np.zeros((queries.count, len(classes)), np.int64), 0
    for end in ends.tolist():  # one step for each term that occurs
        same = order[start:end]
        t, start = term[same[0]], end
        holders = queries.holders[queries.starts[t] : queries.starts[t + 1]]
        scores[holders[:, None], row[same]] += share[same]
    return scores


def kth_highest(scores: np.ndarray, k: int) -> np.ndarray:
    """The ``k``-th highest value of each row, or 0 where there are fewer."""
    if scores.shape[1] < k:
        return np.zeros(len(scores), np.int64)
    return np.partition(scores, -k, axis=1)[:, -k]


def first_of_each(found: pa.Table, k: int) -> pa.Table:
    """The first ``k`` rows of each query by descending score, then ascending document."""
    ordered = found.sort_by([("query", "ascending"), ("score", "descending"), ("doc", "ascending")])
    query = ordered["query"].to_numpy()
    place = np.arange(len(query)) - np.searchsorted(query, query)
    return ordered.take(pa.array(np.flatnonzero(place < k)))


def ranked(rows: DataFrame, group: list[str], order: list, k: int) -> DataFrame:
    """The first ``k`` rows of each group with their ``rank``; Spark cuts the groups in every task
    before it shuffles them."""
    place = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return rows.withColumn("rank", place).filter(F.col("rank") <= k)


def search(
    documents: DataFrame, queries: DataFrame, k: int, key: str = "doc_id", text: str = "text", query_key: str = "item_id", query_text: str = "text"
) -> DataFrame:
    """The ``k`` best documents of every query: ``query_key, rank, key, score``.

    Ranks count from 1 in the order of descending scores above 0, equal ones by ascending key. A
    term that many documents hold weighs little, repeats count ever less, and long documents need
    more of them. Rows of ``queries`` with the same key are one query. A query without terms, or
    with none that a document holds, has no rows. A document with a null key counts for the
    weights but is never returned; rows with the same key are documents of their own.
    """
    spark = documents.sparkSession
    asked = queries.groupBy(F.col(query_key).alias("id")).agg(F.collect_list(query_text).alias("texts")).toArrow()
    all_queries = Queries.of(asked["texts"].to_pylist())
    written = new_folder(spark, "query-bags")
    bags(spread(documents), key, text, all_queries.vocabulary).write.parquet(written)
    held = spark.read.parquet(written).filter("n > 0")
    total = held.agg(F.count("*").alias("documents"), F.coalesce(F.sum("n"), F.lit(1)).alias("terms")).first()
    weights = term_weights(number_counts(held.select("terms"), len(all_queries.vocabulary)), total["documents"])
    factor = F.expr(f"{BASE_FACTOR} + ({LENGTH_SHARE} * n * {total['documents']}L) div {total['terms']}L")
    bag = ["factor", "terms", "counts"]
    held = held.filter("doc IS NOT NULL AND size(terms) > 0").select("doc", factor.alias("factor"), "terms", "counts")
    classes = held.groupBy(*bag).agg(F.min("doc").alias("doc"))
    leading = leading_classes(classes, all_queries, weights, k)
    by_score = [F.col("score").desc(), F.col("doc")]
    leading = ranked(leading, ["query"], by_score, k).drop("doc", "rank")
    members = ranked(held.join(leading.select(*bag).distinct(), bag), bag, [F.col("doc")], k).drop("rank")
    best = ranked(leading.join(members, bag), ["query"], by_score, k)
    names = asked.select(["id"]).append_column("query", pa.array(np.arange(len(asked))))
    names = spark.createDataFrame(names) if len(asked) else queries.select(F.col(query_key).alias("id"), F.lit(0).alias("query")).limit(0)
    return best.join(names, "query").select(F.col("id").alias(query_key), "rank", F.col("doc").alias(key), "score")


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents of every benchmark item by the item's words, to see which of them may
    have been copied into the corpus: ``item_id, rank, doc_id, score`` (see :func:`search`)."""
    tables = [spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark")]
    return search(*tables, k=10)

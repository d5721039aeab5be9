"""Exact top-k search with a vector-approximation file.

Every vector has a coarse copy of one byte a component: the cell that the component falls
into. From the cells alone follow an upper and a lower bound of its inner product with a
query. Only the cells are scanned. Exact vectors are then read for the best bounds, and after
these for every other one that can still beat the k-th result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logspark.session import materialize

#: Cells that the range of a vector's components is divided into; a cell is one byte.
CELLS = 256
#: Vectors and queries that are compared in one group.
VECTORS = 8_192
QUERIES = 2_048
#: Queries whose bounds are computed at once.
STEP = 64

APPROXIMATION = "vec_id bigint, size int, low double, width double, cells binary"
CANDIDATES = "query_id bigint, vec_id bigint, upper double"


def approximate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The cells of whole-number vectors, with the least component and the width of a cell."""
    for batch in batches:
        rows = []
        for name, vector in zip(batch["vec_id"], batch["vector"]):
            values = np.asarray(vector, np.int64)
            low = int(values.min())
            width = max(int(values.max()) - low, 1) / CELLS
            cells = np.minimum((values - low) / width, CELLS - 1).astype(np.uint8)
            rows.append((name, len(values), low, width, cells.tobytes()))
        yield pd.DataFrame(rows, columns=["vec_id", "size", "low", "width", "cells"])


def bounds(queries: np.ndarray, cells: np.ndarray, low: np.ndarray, width: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bounds of the inner products: shape (queries, vectors)."""
    middle = low[:, None] + (cells + 0.5) * width[:, None]
    product = queries.astype(float) @ middle.T
    # half a cell for each component, and what rounding may add
    off = width / 2 + 1e-11 * (np.abs(low) + CELLS * width)
    slack = np.abs(queries).sum(1, dtype=float)[:, None] * off
    return product - slack, product + slack


def candidates(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """``query_id, vec_id, upper`` of all vectors whose cells leave them a chance to be in the best ``k``.

    Each block of queries meets each block of cells in a group of its own.
    """
    vector_blocks = vectors.count() // VECTORS + 1
    query_blocks = queries.count() // QUERIES + 1

    def block(count: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    left = queries.select(F.size("vector").alias("size"), block(query_blocks).alias("q"), every(vector_blocks).alias("v"), "vec_id", "vector")
    cells = vectors.select("vec_id", "vector").mapInPandas(approximate, APPROXIMATION)
    right = cells.select("*", every(query_blocks).alias("q"), block(vector_blocks).alias("v"))

    def compare(asked: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query_id": [], "vec_id": [], "upper": []})]
        if len(asked) and len(known):
            data = np.frombuffer(b"".join(known["cells"]), np.uint8).reshape(len(known), -1)
            points, names, ids = np.stack(asked["vector"]), asked["vec_id"].to_numpy(), known["vec_id"].to_numpy()
            for start in range(0, len(points), STEP):
                part = slice(start, start + STEP)
                lower, upper = bounds(points[part], data, known["low"].to_numpy(), known["width"].to_numpy())
                own = names[part, None] == ids
                lower[own] = -np.inf
                bar = np.partition(lower, -k)[:, -k:].min(1) if len(ids) > k else np.full(len(lower), -np.inf)
                query, vector = np.nonzero((upper >= bar[:, None]) & ~own)
                found.append(pd.DataFrame({"query_id": names[part][query], "vec_id": ids[vector], "upper": upper[query, vector]}))
        return pd.concat(found).astype({"query_id": "int64", "vec_id": "int64"})

    return left.groupBy("size", "q", "v").cogroup(right.groupBy("size", "q", "v")).applyInPandas(compare, CANDIDATES)


def search(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query.

    Both tables have ``vec_id`` and ``vector`` (``array<bigint>``, not empty, components of at
    most 2**24 in size). Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go
    to the smaller id. A query's own row is no result, and only vectors of its length are
    compared; a query without any gives no row. Each row of a repeated id counts.
    """
    names = Window.partitionBy("query_id")
    # a repeated id is one candidate here, as reading it brings all of its rows
    found = candidates(queries, vectors, k).groupBy("query_id", "vec_id").agg(F.max("upper").alias("upper"))
    found = materialize(found.withColumn("place", F.row_number().over(names.orderBy(F.desc("upper"), "vec_id"))))

    def read(chosen: DataFrame) -> DataFrame:
        exact = chosen.join(vectors.select("vec_id", "vector"), "vec_id")
        exact = exact.join(queries.select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query")), "query_id")
        product = F.aggregate(F.zip_with("query", "vector", lambda x, y: x * y), F.lit(0).cast("bigint"), lambda x, y: x + y)
        return exact.filter(F.size("query") == F.size("vector")).select("query_id", "vec_id", product.alias("score"))

    first = materialize(read(found.filter(F.col("place") <= k)))
    certain = first.groupBy("query_id").agg(F.min("score").alias("certain"))
    rest = read(found.filter(F.col("place") > k).join(certain, "query_id").filter("upper >= certain"))
    order = names.orderBy(F.desc("score"), "vec_id")
    best = first.union(rest).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return best.select("query_id", "rank", "vec_id", "score")


def whole_numbers(vector: Column, scale: int = 256) -> Column:
    """A vector in steps of ``1 / scale``, rounded down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("bigint"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches in all of ``embeddings`` for every fiftieth vector.

    Vectors that are null, empty or hold a null or non-finite component take no part.
    """
    embeddings = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding")
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = embeddings.filter((F.size("embedding") > 0) & sound).select("vec_id", whole_numbers(F.col("embedding")).alias("vector"))
    return search(vectors.filter(F.col("vec_id") % 50 == 0), vectors, 5)

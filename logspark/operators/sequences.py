"""Neighbouring requests of a client, without ever sorting a whole client in one task.

A crawler or a proxy can send a large part of all requests. So time is cut into slices, the rows
of each client and slice are ordered on their own, and only a few rows per slice meet when the
slices of a client are put together again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CLIENT = "ipnr"
SLICE_SECONDS = 3600


def in_slices(rows: DataFrame, seconds: int = SLICE_SECONDS) -> DataFrame:
    """Adds ``slice``, the number of the stretch of time that a row's ``t`` lies in."""
    return rows.withColumn("slice", F.floor(F.col("t") / seconds).cast("bigint"))


def pieces(rows: DataFrame, begins: Column, order: list[str]) -> DataFrame:
    """Adds ``slice`` and ``piece`` to every row: the runs of a client's rows within one slice.

    ``begins`` says whether a row starts a run; it may look back with ``F.lag(...).over(within)``,
    where ``within`` is :func:`within_slice` of the same order, and is not asked for the first row.
    """
    within = within_slice(order)
    first = F.row_number().over(within) == 1
    marked = in_slices(rows).withColumn("_begins", F.when(~first & begins, 1).otherwise(0))
    return marked.withColumn("piece", F.sum("_begins").over(within)).drop("_begins")


def within_slice(order: list[str]) -> Window:
    """The rows of one client and slice in order."""
    return Window.partitionBy(CLIENT, "slice").orderBy(*order)


def of_client() -> Window:
    """The pieces of one client in order; there are few per slice."""
    return Window.partitionBy(CLIENT).orderBy("slice", "piece")


def joined_pieces(ends: DataFrame, begins: Column) -> DataFrame:
    """Adds ``run`` to one row per client, slice and piece: pieces that belong together share it.

    ``begins`` says whether a piece starts a run of its own; it may look back with
    ``F.lag(...).over(of_client())``. Runs count from 1 in the order of time.
    """
    starts = F.when(F.coalesce(begins, F.lit(True)), 1).otherwise(0)
    return ends.withColumn("_starts", starts).withColumn("run", F.sum("_starts").over(of_client())).drop("_starts")


def steps(rows: DataFrame, gap: int, order: list[str]) -> DataFrame:
    """The client's next row after each row, when it comes within ``gap`` seconds.

    Columns: ``path`` and ``next_path``. Rows at the edges of slices are matched with the client's
    next slice that has any.
    """
    within = within_slice(order)
    sliced = in_slices(rows)
    inside = sliced.select(
        "path", "t", F.lead("path").over(within).alias("next_path"), F.lead("t").over(within).alias("next_t")
    )
    row = F.struct(*order, "path")
    edges = sliced.groupBy(CLIENT, "slice").agg(F.min(row).alias("first"), F.max(row).alias("last"))
    following = F.lead("first").over(Window.partitionBy(CLIENT).orderBy("slice"))
    across = edges.withColumn("next", following).select(
        F.col("last.path").alias("path"), F.col("last.t").alias("t"),
        F.col("next.path").alias("next_path"), F.col("next.t").alias("next_t"),
    )
    return inside.unionByName(across).filter(F.col("next_t") - F.col("t") <= gap).select("path", "next_path")

"""Lists of numbers between Spark and numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sums_before(counts: np.ndarray) -> np.ndarray:
    """The running sum of ``counts``, from 0 to the total."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def list_array(starts: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(values.astype(np.int32)))


def number_counts(lists: DataFrame, n: int) -> np.ndarray:
    """How often each of the numbers below ``n`` occurs in a column of lists.

    Every task sums its own rows first, so it shuffles ``n`` rows at most.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(n, np.int64)
        for batch in batches:
            totals += np.bincount(batch.column(0).flatten().to_numpy(), minlength=n)
        found = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(totals[found])], ["number", "n"])

    summed = lists.mapInArrow(count, "number bigint, n bigint").groupBy("number").agg(F.sum("n").alias("n"))
    rows, totals = summed.toArrow(), np.zeros(n, np.int64)
    totals[rows["number"].to_numpy()] = rows["n"].to_numpy()
    return totals

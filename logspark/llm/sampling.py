"""Bounded samples of rows to fit a model on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BINS = 1 << 30


def sample_rows(rows: DataFrame, key: str, size: int) -> DataFrame:
    """About ``size`` rows of ``rows``, never more than 1.2 times as many (plus 100).

    A hash of ``key`` decides, so neither order nor partitioning of the rows matters.
    """
    share = min(1.0, size / max(rows.count(), 1))
    return rows.filter(hashed_below(key, share)).limit(int(size * 1.2) + 100)


def passages(text: Column, size: int, count: int = 10) -> Column:
    """A text of at most ``size`` characters whole, of a longer one ``count`` evenly spread passages
    with that many in all, each on lines of its own."""
    width = size // count
    step = (F.length(text) - width) / (count - 1)
    parts = [F.substring(text, (F.floor(step * i) + 1).cast("int"), F.lit(width)) for i in range(count)]
    return F.when(F.length(text) > size, F.concat_ws("\n", *parts)).otherwise(text)


def hashed_below(key: str, share: float | Column) -> Column:
    """True for the given share of the values of ``key``."""
    return F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(BINS)) < share * F.lit(BINS)


def fold(key: str, folds: int) -> Column:
    """The fold, from 0, that a row's key belongs to."""
    return F.pmod(F.crc32(F.col(key).cast("string")), F.lit(folds))

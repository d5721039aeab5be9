"""Incremental loading: the high-water mark, skipping stored rows, late rows and ids.

A load may overlap what is already stored (log files are rotated and fetched again) and
may hold late requests. The stored table's newest time ``M`` (the mark) splits a batch:

* rows with ``t > M`` are new and are all kept, repeats included;
* rows with ``t <= M`` are kept only when no stored row has their key
  ``(t, ipnr, path, method)``, and then only the first per key by ``(file, line_no)``.

The old side is reduced to one row per key with ``min(struct(...))`` - a grouped
aggregate, which Spark combines inside every task before shuffling, so a key repeated
millions of times costs one row per task. The stored side is read only for the old
side's time range and reduced to distinct keys the same way; both are then partitioned
by the key and meet in one join without a further shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logspark.functions.methods import encode_method
from logspark.functions.times import SECONDS_PER_DAY
from logspark.session import materialize

KEY = ["t", "ipnr", "path", "method"]
ORDER = ["file", "line_no"]


def high_water_mark(log: DataFrame) -> DataFrame:
    """One row: the newest stored request time (NULL for an empty table)."""
    return log.agg(F.max("t").alias("mark"))


def mark_value(log: DataFrame) -> int | None:
    return high_water_mark(log).first()["mark"]


def encoded(parsed: DataFrame) -> DataFrame:
    """Parsed rows whose method has a stored code, with ``method`` replaced by the code."""
    return parsed.withColumn("method", encode_method(F.col("method"))).filter(F.col("method").isNotNull())


def _day_ranges(days: list[int]) -> list[tuple[int, int]]:
    """Sorted day numbers merged into inclusive runs of consecutive days."""
    runs: list[tuple[int, int]] = []
    for d in sorted(set(days)):
        if runs and d == runs[-1][1] + 1:
            runs[-1] = (runs[-1][0], d)
        else:
            runs.append((d, d))
    return runs


def _stored_keys(log: DataFrame, days: list[tuple[int, int]] | None, hi: int) -> DataFrame:
    """Distinct stored keys at or below the mark, on the given runs of days only.

    The runs become ranges on ``t`` (row-group statistics skip the rest) and, when the
    table is partitioned by day, on ``dt`` (whole folders are skipped).
    """
    cond = F.col("t") <= F.lit(hi)
    if days is not None:
        in_runs = F.lit(False)
        for first, last in days:
            run = (F.col("t") >= F.lit(first * SECONDS_PER_DAY)) & (F.col("t") < F.lit((last + 1) * SECONDS_PER_DAY))
            if "dt" in log.columns:
                run = run & F.col("dt").between(F.date_from_unix_date(F.lit(first)), F.date_from_unix_date(F.lit(last)))
            in_runs = in_runs | run
        cond = cond & in_runs
    return log.filter(cond).select(*KEY).distinct()


def old_side_days(batch: DataFrame, mark: int) -> list[tuple[int, int]]:
    """Runs of days that hold batch rows at or below the mark.

    Only these days of the stored table can hold the keys a late or repeated row is
    checked against, so the stored side is read for them alone. The list is read to the
    driver; it has at most one entry per calendar day the batch touches.
    """
    old = batch.filter(F.col("t") <= F.lit(mark))
    days = old.select(F.floor(F.col("t") / SECONDS_PER_DAY).cast("int").alias("d")).distinct().collect()
    return _day_ranges([r["d"] for r in days])


def old_side_keys(
    batch: DataFrame, log: DataFrame, mark: int, days: list[tuple[int, int]] | None = None
) -> DataFrame:
    """One row per key that an encoded batch has at or below the mark.

    ``first`` is the key's first batch row by ``(file, line_no)``, ``n`` the number of batch
    rows with the key, ``stored`` whether a stored row has it. ``days``, when known
    (:func:`old_side_days`), limits the stored side.
    """
    others = [c for c in batch.columns if c not in KEY and c not in ORDER]
    keys = batch.filter(F.col("t") <= F.lit(mark)).groupBy(*KEY).agg(
        F.min(F.struct(*ORDER, *others)).alias("first"), F.count(F.lit(1)).alias("n")
    )
    stored = _stored_keys(log, days, mark).withColumn("stored", F.lit(True))
    return keys.join(stored, KEY, "left").withColumn("stored", F.coalesce("stored", F.lit(False)))


def rows_to_store(batch: DataFrame, keys: DataFrame | None, mark: int | None) -> DataFrame:
    """Rows above the mark and the first row of every key of :func:`old_side_keys` that is not
    stored; all rows when there is no mark."""
    if mark is None:
        return batch
    late = keys.filter(~F.col("stored")).select(*KEY, "first.*").select(*batch.columns)
    return batch.filter(F.col("t") > F.lit(mark)).unionByName(late)


def new_rows(
    batch: DataFrame, log: DataFrame, mark: int | None, days: list[tuple[int, int]] | None = None
) -> DataFrame:
    """Rows of an encoded batch that a load must store (see the module notes).

    ``mark`` is the stored table's newest time read before the load; ``None`` keeps everything.
    """
    keys = None if mark is None else old_side_keys(batch, log, mark, days)
    return rows_to_store(batch, keys, mark)


def assign_ids(rows: DataFrame, first_id: int, order: list[str] | None = None) -> DataFrame:
    """Adds ``id``: ``first_id`` plus the 0-based rank of the row by ``order``.

    ``order`` must be unique per row (the default ``t, file, line_no`` is). No global
    window: rows are range-partitioned on the order and sorted inside each partition, so a
    row's in-partition position comes from ``monotonically_increasing_id``; a table with
    one row per partition gives each partition's offset, and that table is what is
    broadcast. A hot time value is split across partitions because the order is unique.

    The partitioned rows are materialized before they are counted and numbered: range
    bounds come from a random sample, so two separate executions of the partitioning could
    cut the rows differently and the offsets would not fit the positions.
    """
    order = order or ["t", "file", "line_no"]
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(
        rows.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    ranged = ranged.withColumn("_part", F.shiftright("_mid", 33)).withColumn(
        "_pos", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    )
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_rows").over(before), F.lit(0))).drop("_rows")
    with_offset = ranged.join(F.broadcast(offsets), "_part")
    return with_offset.withColumn(
        "id", F.lit(first_id) + F.col("_offset") + F.col("_pos")
    ).drop("_mid", "_part", "_pos", "_offset")

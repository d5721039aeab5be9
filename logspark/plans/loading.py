"""Incremental loads into the stored request table.

Table layout (all Parquet, under one root folder)::

    request_log/load_id=N/attempt=A/dt=YYYY-MM-DD/part-*.parquet   rows stored by load N
    load_history/load_id=N/attempt=A/part-*.parquet                 one row per committed load
    rejected/load_id=N/attempt=A/part-*.parquet                     quarantined raw lines

A load is all or nothing without a transaction: its rows are appended under a fresh
``attempt`` folder, and only then is its history row written. Readers take only the
(load, attempt) pairs named in the history, so rows of an interrupted attempt are never
visible and a rerun simply writes a new attempt. Nothing is ever overwritten or deleted.
Rows are partitioned by day as well, so reports over recent days prune whole folders.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, DateType

from logspark.functions.methods import METHOD_CODES
from logspark.functions.times import utc_date
from logspark.operators import incremental as inc
from logspark.operators.classify import classify
from logspark.operators.lookups import with_hostname, with_range
from logspark.operators.parsing import (
    accepted, judged_combined, judged_legacy, judged_normalized, parse_normalized_strict, rejected,
)
from logspark.profile import SiteProfile
from logspark.session import materialize, path_exists
from logspark.sources.tables import LOAD_HISTORY, REQUEST_COLUMNS, REQUEST_LOG

STATS_COLUMNS = [
    "lines", "parsed", "unknown_method", "stored_skipped", "repeat_skipped", "kept",
    "late_rows", "geo_misses", "rows_loaded", "addresses", "host_hits",
]


def _counts(lines: DataFrame, parsed: DataFrame, keys: DataFrame | None, kept: DataFrame, hosts: DataFrame) -> DataFrame:
    """One row of counts from the tables a load works with (``keys``: see ``old_side_keys``).

    ``kept`` holds the rows to store, with ``_g_lo`` of :func:`with_range`.
    """
    # one row per address before the lookup, so a hot address costs one partial row per task
    per_address = kept.groupBy("ipnr").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("_g_lo").isNull()).alias("misses")
    )
    known = hosts.select("ipnr").distinct().withColumn("_known", F.lit(True))
    parts = [
        lines.agg(F.count(F.lit(1)).alias("lines")),
        parsed.agg(
            F.count(F.lit(1)).alias("parsed"),
            F.count(F.when(~F.col("method").isin(*METHOD_CODES), F.lit(1))).alias("unknown_method"),
        ),
        per_address.join(known, "ipnr", "left").agg(
            F.sum("n").alias("kept"),
            F.sum("misses").alias("geo_misses"),
            F.count(F.lit(1)).alias("addresses"),
            F.count("_known").alias("host_hits"),
        ),
    ]
    if keys is not None:
        parts.append(keys.agg(
            F.sum(F.when(F.col("stored"), F.col("n"))).alias("stored_skipped"),
            F.sum(F.when(~F.col("stored"), F.col("n") - 1)).alias("repeat_skipped"),
            F.count_if(~F.col("stored")).alias("late_rows"),
        ))
    # each part is a one-row aggregate; stack them and fold into one row without a join
    counted = [c for c in STATS_COLUMNS if c != "rows_loaded"]
    stacked = reduce(lambda one, other: one.unionByName(other, allowMissingColumns=True), parts)
    if keys is None:
        stacked = stacked.withColumns({c: F.lit(0) for c in ("stored_skipped", "repeat_skipped", "late_rows")})
    folded = stacked.agg(*[F.coalesce(F.max(c), F.lit(0)).cast("bigint").alias(c) for c in counted])
    return folded.withColumn("rows_loaded", F.col("kept") - F.col("geo_misses")).select(*STATS_COLUMNS)


def load_stats(
    lines: DataFrame,
    parsed: DataFrame,
    log: DataFrame,
    hosts: DataFrame,
    geo: DataFrame,
    mark: int | None,
    days: list[tuple[int, int]] | None = None,
) -> DataFrame:
    """One row of counts describing what a load of ``lines`` would do.

    ``parsed`` holds every accepted line (pass a materialized batch to parse only once).
    """
    batch = inc.encoded(parsed)
    keys = _old_side(batch, log, mark, days)
    kept = inc.rows_to_store(batch, keys, mark).select("ipnr")
    return _counts(lines, parsed, keys, with_range(kept, geo, "left"), hosts)


def _old_side(
    batch: DataFrame, log: DataFrame, mark: int | None, days: list[tuple[int, int]] | None = None
) -> DataFrame | None:
    """The keys of the batch's old side, computed once: the only read of the stored rows."""
    if mark is None:
        return None
    return materialize(inc.old_side_keys(batch, log, mark, days if days is not None else inc.old_side_days(batch, mark)))


def _enriched(kept: DataFrame, hosts: DataFrame, geo: DataFrame, profile: SiteProfile) -> DataFrame:
    """Rows to store with host name, flags and location; ``_g_lo`` is NULL where no range fits."""
    located = with_range(classify(with_hostname(kept, hosts), profile), geo, "left")
    return materialize(located.withColumnsRenamed({"_g_country": "gip_country", "_g_city": "gip_city"}))


def _numbered(enriched: DataFrame, max_id: int | None, load_id: int) -> DataFrame:
    """The located rows with their ids; a row that no range holds is not stored."""
    located = enriched.filter(F.col("_g_lo").isNotNull()).drop("_g_lo", "_g_country3")
    numbered = inc.assign_ids(located, (max_id or 0) + 1)
    return numbered.withColumn("load_id", F.lit(load_id).cast("bigint")).select(*REQUEST_COLUMNS)


def prepare_load(
    parsed: DataFrame,
    log: DataFrame,
    hosts: DataFrame,
    geo: DataFrame,
    profile: SiteProfile,
    *,
    mark: int | None,
    max_id: int | None,
    load_id: int,
) -> DataFrame:
    """The rows a load stores, with the stored columns, ids and ``load_id``.

    Order of work: drop unknown methods, skip stored rows (before any enrichment, so
    lookups run only for rows that will be stored), attach host names, classify, locate
    (rows with no range are dropped), then number the rows. Every step that several later
    ones read is computed once (:func:`logspark.session.materialize`).
    """
    batch = materialize(inc.encoded(parsed))
    kept = inc.rows_to_store(batch, _old_side(batch, log, mark), mark)
    return _numbered(_enriched(kept, hosts, geo, profile), max_id, load_id)


def load_state(log: DataFrame, load_history: DataFrame) -> tuple[int | None, int | None, int]:
    """(mark, largest id, next load id), read once before a load starts."""
    row = log.agg(F.max("t").alias("mark"), F.max("id").alias("max_id")).first()
    last = load_history.agg(F.max("load_id").alias("l")).first()["l"]
    return row["mark"], row["max_id"], (last or 0) + 1


@dataclass
class LoadResult:
    load_id: int
    attempt: str
    mark: int | None
    stats: dict


_ROW_SCHEMA = StructType(
    [f for f in REQUEST_LOG.fields if f.name != "load_id"]
    + [StructField("load_id", LongType()), StructField("attempt", StringType()), StructField("dt", DateType())]
)
_HISTORY_SCHEMA = StructType(
    [f for f in LOAD_HISTORY.fields if f.name != "load_id"]
    + [StructField("load_id", LongType()), StructField("attempt", StringType())]
)
_REJECTED_SCHEMA = "file string, line_no bigint, value string, load_id bigint, attempt string"


class RequestStore:
    """The stored request table and its load history under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def rows_path(self) -> str:
        return f"{self.root}/request_log"

    @property
    def history_path(self) -> str:
        return f"{self.root}/load_history"

    @property
    def rejected_path(self) -> str:
        return f"{self.root}/rejected"

    def _exists(self, path: str) -> bool:
        return path_exists(self.spark, path)

    def history_with_attempts(self) -> DataFrame:
        if not self._exists(self.history_path):
            return self.spark.createDataFrame([], _HISTORY_SCHEMA)
        return self.spark.read.schema(_HISTORY_SCHEMA).parquet(self.history_path)

    def read_history(self) -> DataFrame:
        """Committed loads: ``load_id, t_load_start, t_load_end, max_t_at_load_start``."""
        return self.history_with_attempts().select(*[f.name for f in LOAD_HISTORY.fields])

    def is_recorded(self, loads: Column) -> bool:
        """Whether a committed load fits a condition on ``load_id`` and ``attempt``."""
        return not self.history_with_attempts().filter(loads).isEmpty()

    def _of_committed_loads(self, rows: DataFrame) -> DataFrame:
        loads = self.history_with_attempts().select("load_id", "attempt").distinct()
        return rows.join(loads, ["load_id", "attempt"], "left_semi")

    def read_log(self, with_day: bool = True) -> DataFrame:
        """Rows of committed loads, with the ``dt`` partition column when ``with_day``."""
        columns = [*REQUEST_COLUMNS, *(["dt"] if with_day else [])]
        if not self._exists(self.rows_path):
            return self.spark.createDataFrame([], _ROW_SCHEMA).select(*columns)
        return self._of_committed_loads(self.spark.read.schema(_ROW_SCHEMA).parquet(self.rows_path)).select(*columns)

    def read_rejected(self) -> DataFrame:
        """Quarantined raw lines of committed loads: ``file, line_no, value, load_id``."""
        if not self._exists(self.rejected_path):
            return self.spark.createDataFrame([], _REJECTED_SCHEMA).drop("attempt")
        lines = self.spark.read.schema(_REJECTED_SCHEMA).parquet(self.rejected_path)
        return self._of_committed_loads(lines).select("file", "line_no", "value", "load_id")

    def append_rows(self, rows: DataFrame, load_id: int, attempt: str) -> None:
        """Appends a load's rows under its attempt folder, one folder per day.

        Rows are written in time order within each task (numbered rows arrive range-
        partitioned on time already), so each file covers a narrow time range and its
        statistics let scans skip it; no day is gathered into a single task.
        """
        out = rows.withColumn("attempt", F.lit(attempt)).withColumn("dt", utc_date(F.col("t")))
        (
            out.sortWithinPartitions("dt", "t")
            .write.mode("append")
            .partitionBy("load_id", "attempt", "dt")
            .parquet(self.rows_path)
        )

    def record_load(self, load_id: int, attempt: str, start: int, end: int, mark: int | None) -> None:
        if self.is_recorded(F.col("load_id") == load_id):
            raise RuntimeError(f"load {load_id} is already recorded")
        row = [(int(start), int(end), mark, int(load_id), attempt)]
        (
            self.spark.createDataFrame(row, _HISTORY_SCHEMA)
            .coalesce(1)
            .write.mode("append")
            .partitionBy("load_id", "attempt")
            .parquet(self.history_path)
        )

    def quarantine(self, rejected: DataFrame, load_id: int, attempt: str) -> None:
        (
            rejected.withColumn("load_id", F.lit(load_id).cast("bigint"))
            .withColumn("attempt", F.lit(attempt))
            .write.mode("append")
            .partitionBy("load_id", "attempt")
            .parquet(self.rejected_path)
        )

    def import_table(self, request_log: DataFrame, load_history: DataFrame, attempt: str = "imported") -> None:
        """Seeds an empty store with an existing request table and its load history."""
        if self.is_recorded(F.lit(True)):
            raise RuntimeError("store is not empty")
        rows = request_log.select(*REQUEST_COLUMNS).withColumn("attempt", F.lit(attempt)).withColumn("dt", utc_date(F.col("t")))
        (
            rows.repartitionByRange("load_id", "t")
            .sortWithinPartitions("load_id", "dt", "t")
            .write.mode("append")
            .partitionBy("load_id", "attempt", "dt")
            .parquet(self.rows_path)
        )
        hist = load_history.select(*[f.name for f in LOAD_HISTORY.fields]).withColumn("attempt", F.lit(attempt))
        hist.select(*[f.name for f in _HISTORY_SCHEMA.fields]).coalesce(1).write.mode("append").partitionBy(
            "load_id", "attempt"
        ).parquet(self.history_path)


#: How the lines of each log form are judged.
LOG_FORMS = {"raw": judged_combined, "archive": judged_normalized, "legacy": judged_legacy}


def run_load(
    store: RequestStore,
    lines: DataFrame,
    hosts: DataFrame,
    geo: DataFrame,
    profile: SiteProfile,
    form: str = "archive",
    clock=time.time,
    attempt_prefix: str = "",
    strict: bool | None = None,
) -> LoadResult:
    """Loads one batch of log lines (``file, line_no, value``) into ``store``.

    ``form`` is ``archive`` (normalised lines), ``raw`` (combined format) or ``legacy``. In a
    ``strict`` load, the default for archives and possible only there, one unparsable line fails
    the load and nothing becomes visible. In others, rejected lines are quarantined with their
    file, line number and text, and the rest is loaded.
    """
    if form not in LOG_FORMS or (strict and form != "archive"):
        raise ValueError(f"no {'strict ' if strict else ''}load of log form {form!r}")
    start = clock()
    log = store.read_log()
    mark, max_id, load_id = load_state(log, store.read_history())
    attempt = attempt_prefix + uuid.uuid4().hex
    if form == "archive" and strict is not False:
        # a line that does not parse fails here, before anything is written
        judged = parsed = materialize(parse_normalized_strict(lines))
    else:
        judged = materialize(LOG_FORMS[form](lines))
        parsed = accepted(judged)
        store.quarantine(rejected(judged), load_id, attempt)
    batch = inc.encoded(parsed)
    keys = _old_side(batch, log, mark)
    enriched = _enriched(inc.rows_to_store(batch, keys, mark), hosts, geo, profile)
    store.append_rows(_numbered(enriched, max_id, load_id), load_id, attempt)
    stats = _counts(judged, parsed, keys, enriched, hosts).first().asDict()
    store.record_load(load_id, attempt, start, clock(), mark)
    return LoadResult(load_id, attempt, mark, stats)


def rebuild_store(
    store: RequestStore,
    kept_logs: list[tuple[str, DataFrame]],
    hosts: DataFrame,
    geo: DataFrame,
    profile: SiteProfile,
) -> None:
    """Fills an empty store again from kept log files, given as ``(form, lines)`` with the oldest first.

    Every entry is one load that builds on those before it; rejected lines are quarantined. The
    loads are named by their place, so after a stop the same call goes on with the first load that
    isn't recorded, and the table ends up the same, ids included.
    """
    for place, (form, lines) in enumerate(kept_logs, 1):
        name = f"rebuild-{place}-"
        if store.is_recorded(F.col("attempt").startswith(name)):
            continue
        if store.is_recorded(F.col("load_id") >= place):
            raise RuntimeError("the store holds loads that are not part of this rebuild")
        run_load(store, lines, hosts, geo, profile, form=form, attempt_prefix=name, strict=False)

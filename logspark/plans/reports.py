"""Traffic reports over the stored request table.

Each report is a filter followed by one grouped aggregate: Spark aggregates partially in
every task before the shuffle, so a hot client or path costs one partial row per task.
Counts are ``bigint``. Windowed reports take the time ``start`` that their rows come after:
``filters.window_start`` gives it for the last days, ``listings.cutoff_value`` for the time
since the last load, and ``None`` means all rows. Ordering is left to the caller (see :func:`ordered`), because a
sort of a large report is a separate, optional stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logspark.functions.hosts import host_domain
from logspark.functions.methods import METHOD_CODES
from logspark.functions.times import utc_date_text, utc_datetime_text
from logspark.operators.filters import after, external_condition, human_condition
from logspark.operators.classify import backfill_requisite
from logspark.plans.migrations import time_kind
from logspark.profile import SiteProfile


def _count():
    return F.count(F.lit(1)).alias("cnt")


# widths at which the printed referrer report cuts its values
REFERRER_WIDTH = 90
REFERRER_PATH_WIDTH = 70

# statuses that are not failures in the failed-requests report
SUCCESS_STATUSES = (200, 304)

# paths that the raw GET count leaves out: the home page, and these starts (a '.' is any character)
RAW_GET_SKIP_RULE = r"(?d)^/favicon.ico|^/apple-touch|^/rss.xml|^/robots.txt"


def clip_columns(report: DataFrame, widths: dict[str, int]) -> DataFrame:
    """Cuts long text values for printing, after grouping so counts are of full values."""
    return report.withColumns({c: F.substring(c, 1, n) for c, n in widths.items()})


def default_view(log: DataFrame, profile: SiteProfile, start: int | None) -> DataFrame:
    """Human requests after ``start``: the rows most reports count."""
    return after(log, start).filter(human_condition(profile))


def ordered(report: DataFrame, by_count: bool = True, keys: list[str] | None = None) -> DataFrame:
    """Report sorted for reading: ascending count (largest last), ties by the group keys."""
    keys = keys or [c for c in report.columns if c != "cnt"]
    return report.orderBy(*(["cnt"] if by_count else []), *keys)


def hits_per_day(log: DataFrame, profile: SiteProfile, start: int | None) -> DataFrame:
    view = default_view(log, profile, start)
    return view.groupBy(utc_date_text(F.col("t")).alias("dt")).agg(_count())


def hits_per_path(log: DataFrame, profile: SiteProfile, start: int | None) -> DataFrame:
    return default_view(log, profile, start).groupBy("path").agg(_count())


def hits_per_client(log: DataFrame, profile: SiteProfile, start: int | None) -> DataFrame:
    view = default_view(log, profile, start)
    grouped = view.groupBy("ipnr", "gip_country", "gip_city", "fqn").agg(
        _count(), F.min("path").alias("min_path"), F.max("path").alias("max_path")
    )
    return grouped.select(
        "ipnr", "gip_country", "gip_city", "fqn", host_domain(F.col("fqn")).alias("host"),
        "cnt", "min_path", "max_path",
    )


def hits_per_referrer(log: DataFrame, profile: SiteProfile, start: int | None) -> DataFrame:
    view = default_view(log, profile, start).filter(external_condition(profile))
    return view.groupBy("referrer").agg(
        _count(), F.min("path").alias("path_min"), F.max("path").alias("path_max")
    )


def clipped_referrer_report(log: DataFrame, profile: SiteProfile, start: int | None) -> DataFrame:
    """The referrer report with long values cut after grouping, for printing."""
    report = hits_per_referrer(log, profile, start)
    return report.select(
        "referrer",
        F.substring("referrer", 1, REFERRER_WIDTH).alias("referrer_clip"),
        "cnt",
        F.substring("path_min", 1, REFERRER_PATH_WIDTH).alias("path_min_clip"),
        F.substring("path_max", 1, REFERRER_PATH_WIDTH).alias("path_max_clip"),
    )


def hits_per_country(log: DataFrame, profile: SiteProfile, start: int | None) -> DataFrame:
    return default_view(log, profile, start).groupBy("gip_country").agg(_count())


def hits_per_robot(log: DataFrame, start: int | None) -> DataFrame:
    """Requests per robot name in the window; rogue, asset and own-agent rows count."""
    view = after(log, start).filter(F.col("robot") != "")
    return view.groupBy("robot").agg(_count())


# width at which the printed failed-requests report cuts paths
FAILED_PATH_WIDTH = 90


def failed_requests(
    log: DataFrame, profile: SiteProfile, start: int | None, clipped: bool = False
) -> DataFrame:
    """Human requests that did not get 200 or 304, per status, path and referrer.

    ``clipped`` adds ``path_clip``, the path cut for printing after grouping.
    """
    view = default_view(log, profile, start).filter(~F.col("status").isin(*SUCCESS_STATUSES))
    report = view.groupBy("status", "path", "referrer").agg(_count())
    if clipped:
        report = report.withColumn("path_clip", F.substring("path", 1, FAILED_PATH_WIDTH))
    return report


def newest_record(log: DataFrame) -> DataFrame:
    newest = log.agg(F.max("t").alias("t"))
    return newest.select("t", utc_datetime_text(F.col("t")).alias("newest"))


def raw_get_counts(lines: DataFrame) -> DataFrame:
    """Paths requested with GET, counted straight from archive text without parsing.

    The path is the run of non-space characters after the first ``GET `` that is followed
    by one. The home page and a few standard files are skipped.
    """
    path = F.regexp_extract("value", r"(?d)GET (\S+)", 1)
    counted = lines.select(path.alias("path")).filter(
        (F.col("path") != "") & (F.col("path") != "/") & ~F.col("path").rlike(RAW_GET_SKIP_RULE)
    )
    return counted.groupBy("path").agg(_count())


def rogue_clients(log: DataFrame) -> DataFrame:
    """Client addresses ranked by stored rogue requests, to maintain the block list."""
    rogue = log.filter(F.col("rogue") == 1)
    grouped = rogue.groupBy("ipnr").agg(
        _count(),
        F.count_distinct("path").alias("paths"),
        F.min("t").alias("first_t"),
        F.max("t").alias("last_t"),
        F.max_by("fqn", F.struct("t", "id")).alias("_last_fqn"),
    )
    return grouped.select(
        "ipnr", host_domain(F.col("_last_fqn")).alias("host"), "cnt", "paths", "first_t", "last_t"
    )


def duplicate_requests(log: DataFrame) -> DataFrame:
    """Stored requests that occur more than once with the same time, address, path and method."""
    grouped = log.groupBy("t", "ipnr", "path", "method").agg(
        F.count(F.lit(1)).alias("copies"), F.min("id").alias("min_id"), F.max("id").alias("max_id")
    )
    return grouped.filter(F.col("copies") >= 2)


def unknown_methods(parsed: DataFrame) -> DataFrame:
    """Parsed lines whose method has no stored code, per method text."""
    known = list(METHOD_CODES)
    return parsed.filter(~F.col("method").isin(*known)).groupBy("method").agg(_count())


def type_profile(legacy_log: DataFrame) -> DataFrame:
    """Oldest stored rows by the form of their text time value."""
    return legacy_log.groupBy(time_kind(F.col("t")).alias("kind")).agg(_count())


def requisite_counts(legacy_log: DataFrame) -> DataFrame:
    """Rows per static-asset flag after the backfill rule, to check the backfill."""
    return backfill_requisite(legacy_log).groupBy("requisite").agg(_count())


def host_name_changes(log: DataFrame, hosts: DataFrame) -> DataFrame:
    """Addresses whose stored host name differs from the host-name table's current answer.

    Stored rows are counted per (address, stored name) before the join, so the join sees
    one row per pair rather than one per request.
    """
    pairs = log.groupBy("ipnr", "fqn").agg(_count())
    current = hosts.select("ipnr", F.col("fqn").alias("current_fqn"))
    joined = pairs.join(current, "ipnr")
    return joined.filter(~F.col("fqn").eqNullSafe(F.col("current_fqn"))).select(
        "ipnr", "fqn", "current_fqn", "cnt"
    )


#: Key columns of :func:`all_reports`, with their types.
REPORT_KEYS = {
    "dt": "string", "path": "string", "ipnr": "string", "gip_country": "string", "gip_city": "string",
    "fqn": "string", "referrer": "string", "status": "int", "robot": "string",
}
#: The columns that each of the reports groups by.
REPORTS = {
    "day": ("dt",),
    "path": ("path",),
    "client": ("ipnr", "gip_country", "gip_city", "fqn"),
    "referrer": ("referrer",),
    "country": ("gip_country",),
    "failed": ("status", "path", "referrer"),
    "robot": ("robot",),
}


def all_reports(log: DataFrame, profile: SiteProfile, start: int | None) -> DataFrame:
    """Every count report over the same requests, from one scan and one shuffle.

    One row per ``report`` and group: the columns that the report groups by (a null there is a
    value), the others null; ``cnt``; for clients and referrers the lexically first and last path;
    and ``place``, 1 plus the number of the report's groups with a smaller count.

    Each request is turned into one row for every report that counts it. Places come from a table
    of how many groups have which count, which stays small however many groups there are.
    """
    human, robot = human_condition(profile), F.coalesce(F.col("robot") != "", F.lit(False))
    counts = {name: human for name in REPORTS} | {
        "referrer": human & external_condition(profile),
        "failed": human & F.coalesce(~F.col("status").isin(*SUCCESS_STATUSES), F.lit(False)),
        "robot": robot,
    }

    def entry(name: str):
        values = [(F.col(c) if c in REPORTS[name] else F.lit(None)).cast(t).alias(c) for c, t in REPORT_KEYS.items()]
        first_and_last = F.col("path") if name in ("client", "referrer") else F.lit(None).cast("string")
        return F.when(counts[name], F.struct(F.lit(name).alias("report"), *values, first_and_last.alias("_path")))

    rows = after(log, start).filter(human | robot).withColumn("dt", utc_date_text(F.col("t")))
    entries = rows.select(F.inline(F.array_compact(F.array(*[entry(name) for name in REPORTS]))))
    groups = entries.groupBy("report", *REPORT_KEYS).agg(
        _count(), F.min("_path").alias("min_path"), F.max("_path").alias("max_path")
    )
    smaller = Window.partitionBy("report").orderBy("cnt").rowsBetween(Window.unboundedPreceding, -1)
    places = groups.groupBy("report", "cnt").agg(F.count(F.lit(1)).alias("_groups"))
    places = places.select("report", "cnt", (F.coalesce(F.sum("_groups").over(smaller), F.lit(0)) + 1).alias("place"))
    return groups.join(places, ["report", "cnt"]).select(
        "report", *REPORT_KEYS, "cnt", "min_path", "max_path", "place"
    )

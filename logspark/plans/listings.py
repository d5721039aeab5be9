"""Request listings: the individual rows behind the reports.

Listings return DataFrames; :func:`by_time` sorts one for reading. The reports' default
lower bound is the cutoff of the most recent loads, so "since the last load" lists the
requests stored after the previous mark.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logspark.functions.hosts import host_domain, short_host
from logspark.functions.text import clip, contains_any_ascii_ci, like_pattern_regex
from logspark.functions.times import SECONDS_PER_DAY, utc_datetime_text, utc_time_text
from logspark.operators.filters import after, human_condition
from logspark.operators.lookups import locate
from logspark.profile import SiteProfile

VISIT_COLUMNS = ["id", "t", "tm", "path", "host", "gip_country", "gip_city", "referrer"]

# how many of the newest clean requests the country listing looks at
RECENT_LIMIT = 10_000


def last_load_cutoff(load_history: DataFrame) -> DataFrame:
    """One row: the newest pre-load mark recorded by any load (NULL: no lower bound)."""
    return load_history.agg(F.max("max_t_at_load_start").alias("cutoff"))


def cutoff_value(load_history: DataFrame) -> int | None:
    """The report cutoff as a driver-side literal, so it reaches the scan as a filter."""
    return last_load_cutoff(load_history).first()["cutoff"]


def by_time(listing: DataFrame) -> DataFrame:
    return listing.orderBy("t", "id")


def _visits(rows: DataFrame, time_text) -> DataFrame:
    return rows.select(
        "id", "t", time_text.alias("tm"), "path",
        short_host(F.col("fqn"), F.col("ipnr")).alias("host"),
        "gip_country", "gip_city", "referrer",
    )


def visits_since(log: DataFrame, profile: SiteProfile, start: int | None) -> DataFrame:
    """Human requests stored with ``t > start`` (no bound when ``start`` is None)."""
    rows = after(log, start).filter(human_condition(profile))
    return _visits(rows, utc_datetime_text(F.col("t")))


def visits_on_day(log: DataFrame, profile: SiteProfile, start: int | None, day: str) -> DataFrame:
    """Human requests of one UTC calendar day that also fall after ``start``."""
    midnight = int(datetime.fromisoformat(day).replace(tzinfo=timezone.utc).timestamp())
    rows = after(log, max(midnight - 1, start) if start is not None else midnight - 1)
    rows = rows.filter((F.col("t") < midnight + SECONDS_PER_DAY) & human_condition(profile))
    return _visits(rows, utc_time_text(F.col("t")))


def visits_last_hours(
    log: DataFrame, profile: SiteProfile, start: int | None, now: int, hours: float
) -> DataFrame:
    """Human requests of the last ``hours`` hours that also fall after ``start``."""
    rows = after(log, start).filter(human_condition(profile))
    rows = rows.filter(F.col("t") >= F.lit(int(now - 3600 * hours)))
    return _visits(rows, utc_datetime_text(F.col("t")))


def visits_by_host(log: DataFrame, profile: SiteProfile, start: int | None, text: str) -> DataFrame:
    """Human requests after ``start`` whose stored host name contains ``text`` (LIKE
    wildcards, ASCII case ignored)."""
    rows = after(log, start).filter(human_condition(profile))
    pattern = "(?i)(?s)" + like_pattern_regex(text)
    rows = rows.filter(F.col("fqn").rlike(pattern))
    return _visits(rows, utc_datetime_text(F.col("t")))


# widths at which the printed path history cuts city and agent
PATH_HISTORY_WIDTHS = {"gip_city": 20, "agent": 110}


def path_history(log: DataFrame, path: str, start: int | None, clipped: bool = False) -> DataFrame:
    """Every request for one exact path in the window, robots and rogue requests included.

    A robot shows as ``b``. ``clipped`` cuts city and agent for printing.
    """
    rows = after(log, start).filter(F.col("path") == F.lit(path))
    robot = F.when(F.col("robot") != "", "b").otherwise(F.col("robot"))
    listed = rows.select(
        "id", "t", "method", "status", "rogue", robot.alias("robot"), "gip_country", "gip_city",
        "ipnr", host_domain(F.col("fqn")).alias("host"), "referrer", "agent",
    )
    if clipped:
        listed = listed.withColumns({c: clip(F.col(c), n) for c, n in PATH_HISTORY_WIDTHS.items()})
    return listed


def client_history(log: DataFrame, start: int | None, ip: str, exclude_rogue: bool = False) -> DataFrame:
    """Every request from one address after ``start``, with the agent of its earliest."""
    rows = after(log, start).filter(F.col("ipnr") == F.lit(ip))
    if exclude_rogue:
        rows = rows.filter((F.col("rogue") == 0) & (F.col("robot") == ""))
    # the earliest agent is one value: aggregate it first, then attach it as a literal
    first_agent = rows.agg(F.min_by("agent", F.struct("t", "id")).alias("a")).first()["a"]
    listed = rows.select("id", "t", "method", "status", "rogue", "robot", "path", "referrer")
    return listed.withColumn("first_agent", F.lit(first_agent).cast("string"))


def busiest_mixed_client(log: DataFrame, start: int | None) -> str | None:
    """The address with the most clean requests after ``start`` among those that also have
    rogue or robot requests; of equal ones the smallest."""
    clean = F.coalesce((F.col("rogue") == 0) & (F.col("robot") == ""), F.lit(False))
    clients = after(log, start).groupBy("ipnr").agg(
        F.count_if(clean).alias("clean"), F.count_if(~clean).alias("other")
    )
    first = clients.filter("clean > 0 AND other > 0").orderBy(F.col("clean").desc(), "ipnr").first()
    return first["ipnr"] if first else None


def request_by_id(log: DataFrame, request_id: int) -> DataFrame:
    rows = log.filter(F.col("id") == F.lit(request_id))
    cols = [c for c in log.columns if c not in ("dt",)]
    out = []
    for c in cols:
        out.append(F.col(c))
        if c == "t":
            out.append(utc_datetime_text(F.col("t")).alias("dttm"))
    return rows.select(*out)


def recent_country_visits(
    log: DataFrame,
    geo: DataFrame,
    profile: SiteProfile,
    country3: str = "CHE",
    limit: int = RECENT_LIMIT,
) -> DataFrame:
    """Among the newest ``limit`` clean requests, those located afresh in one country,
    minus requests whose short host is an ignored internet provider."""
    clean = (F.col("robot") == "") & (F.col("rogue") == 0) & (F.col("requisite") == 0)
    if profile.excluded_substrings:
        clean = clean & ~contains_any_ascii_ci(F.col("path"), profile.excluded_substrings)
    newest = log.filter(clean).orderBy(F.col("t").desc(), F.col("id").desc()).limit(limit)
    located = locate(newest, geo, "inner").filter(F.col("country_code3") == F.lit(country3))
    host = short_host(F.col("fqn"), F.col("ipnr"))
    if profile.ignored_isps:
        located = located.filter(~F.coalesce(host.isin(*profile.ignored_isps), F.lit(False)))
    return located.select(
        "id", utc_datetime_text(F.col("t")).alias("dt"), "path", host.alias("host"),
        "country_code3", "city",
    )

"""Upkeep of the stored request table: refresh it with today's lookups and rules, and audit it
against the log files it was loaded from."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from logspark.functions.times import utc_date_text
from logspark.operators.classify import classify
from logspark.operators.incremental import KEY, encoded
from logspark.operators.lookups import with_hostname, with_location, with_range
from logspark.profile import SiteProfile

#: Columns that a refresh computes anew.
REFRESHED = ("fqn", "gip_country", "gip_city", "requisite", "rogue", "robot")


def refreshed(log: DataFrame, hosts: DataFrame, geo: DataFrame, profile: SiteProfile) -> DataFrame:
    """Every stored request with today's host name, location and flags, and ``changed``, the number
    of these values that differ from the stored ones.

    An address without a host name today keeps the stored one; one without a range has no location.
    Robots are told by the new host name. Refreshing again changes nothing.
    """
    stored = log.withColumn("_stored", F.struct(*REFRESHED))
    named = with_hostname(stored.drop(*REFRESHED), hosts, F.col("_stored.fqn"))
    located = with_location(named, geo, "left").withColumnsRenamed({"_g_country": "gip_country", "_g_city": "gip_city"})
    fresh = classify(located, profile)
    changed = reduce(lambda a, b: a + b, [is_changed(c).cast("int") for c in REFRESHED])
    return fresh.withColumn("changed", changed).select(*log.columns, "changed", "_stored")


def is_changed(column: str):
    """Whether a refreshed value differs from the stored one; two NULLs are equal."""
    return ~F.col(column).eqNullSafe(F.col(f"_stored.{column}"))


def refresh_store(log: DataFrame, hosts: DataFrame, geo: DataFrame, profile: SiteProfile, dest: str) -> dict[str, int]:
    """Writes the refreshed table to ``dest``, a new location, and returns counts taken on the way:
    ``rows`` and the number of changed values of each column."""
    seen = Observation()
    counts = [F.count_if(is_changed(c)).alias(c) for c in REFRESHED]
    rows = refreshed(log, hosts, geo, profile).observe(seen, F.count(F.lit(1)).alias("rows"), *counts)
    rows.drop("_stored").write.mode("errorifexists").parquet(dest)
    return seen.get


def compared_requests(parsed: list[DataFrame], log: DataFrame, geo: DataFrame) -> DataFrame:
    """Every distinct request (``t, ipnr, path, method``) of parsed log files and the store, with
    ``in_files``, ``in_store`` and ``located``.

    Requests whose method has no code are left out. A request that occurs very often costs one row
    per task. ``located`` says whether a range holds the address, as a load drops all others.
    """
    kept = [encoded(rows).select(*KEY, F.lit(1).alias("files"), F.lit(0).alias("store")) for rows in parsed]
    stored = log.select(*KEY, F.lit(0).alias("files"), F.lit(1).alias("store"))
    requests = reduce(DataFrame.unionByName, [*kept, stored]).groupBy(*KEY).agg(
        (F.max("files") == 1).alias("in_files"), (F.max("store") == 1).alias("in_store")
    )
    return with_range(requests, geo, "left").select(
        *KEY, "in_files", "in_store", F.col("_g_lo").isNotNull().alias("located")
    )


def missing_requests(compared: DataFrame) -> DataFrame:
    """Requests that the store lacks although a load would keep them: ``t, path, ipnr, method``."""
    return compared.filter("in_files AND NOT in_store AND located").select("t", "path", "ipnr", "method")


def audit_per_day(compared: DataFrame) -> DataFrame:
    """Counts per day of what files and store hold, have in common and lack.

    ``in_files = in_both + missing + unlocated`` and ``in_store = in_both + unsourced``.
    """
    counts = {
        "in_files": "in_files",
        "in_store": "in_store",
        "in_both": "in_files AND in_store",
        "missing": "in_files AND NOT in_store AND located",
        "unlocated": "in_files AND NOT in_store AND NOT located",
        "unsourced": "in_store AND NOT in_files",
    }
    day = utc_date_text(F.col("t")).alias("dt")
    return compared.groupBy(day).agg(*[F.count_if(F.expr(test)).alias(name) for name, test in counts.items()])

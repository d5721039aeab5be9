"""Row filters shared by the reports: human traffic, time windows, external referrers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logspark.functions.text import starts_with_any_ascii_ci
from logspark.functions.times import SECONDS_PER_DAY, utc_date
from logspark.profile import SiteProfile

NO_REFERRER = ("-", "(null)")


def human_condition(profile: SiteProfile, keep_own_agent: bool = False) -> Column:
    """No robot, rogue or asset flag, not a hidden path and (unless kept) not the site's
    own agent. A NULL robot, flag or agent fails its test."""
    cond = (F.col("robot") == "") & (F.col("rogue") == 0) & (F.col("requisite") == 0)
    if profile.hidden_prefixes:
        cond = cond & ~starts_with_any_ascii_ci(F.col("path"), profile.hidden_prefixes)
    if not keep_own_agent:
        cond = cond & F.col("agent").isNotNull()
        if profile.own_agents:
            cond = cond & ~F.col("agent").isin(*profile.own_agents)
    return F.coalesce(cond, F.lit(False))


def human_traffic(log: DataFrame, profile: SiteProfile, keep_own_agent: bool = False) -> DataFrame:
    """Requests that count as human page views."""
    return log.filter(human_condition(profile, keep_own_agent))


def exclude_rogue(log: DataFrame) -> DataFrame:
    """Requests that are neither rogue nor from a robot; static assets stay."""
    return log.filter((F.col("rogue") == 0) & (F.col("robot") == ""))


def external_condition(profile: SiteProfile) -> Column:
    ref = F.col("referrer")
    cond = ref.isNotNull() & ~ref.isin(*NO_REFERRER)
    if profile.internal_referrer_prefixes:
        cond = cond & ~starts_with_any_ascii_ci(ref, profile.internal_referrer_prefixes)
    return F.coalesce(cond, F.lit(False))


def external_referrers(log: DataFrame, profile: SiteProfile) -> DataFrame:
    """Requests that came from an external referrer: not the own site, a search engine or none."""
    return log.filter(external_condition(profile))


def after(log: DataFrame, start: int | None) -> DataFrame:
    """Rows with ``t > start``; ``None`` means no lower bound.

    When the table carries the ``dt`` partition column the matching day predicate is added,
    so partition pruning skips whole days instead of reading every file's statistics.
    """
    if start is None:
        return log
    cond = F.col("t") > F.lit(start)
    if "dt" in log.columns:
        cond = cond & (F.col("dt") >= utc_date(F.lit(start)))
    return log.filter(cond)


def window_start(now: int, days: float) -> int:
    """Lower bound of the last ``days`` days before ``now`` (exclusive)."""
    return int(now - SECONDS_PER_DAY * days)


def in_last_days(log: DataFrame, now: int, days: float) -> DataFrame:
    """Rows with ``t > now - 86400*days``; no upper bound."""
    return after(log, window_start(now, days))

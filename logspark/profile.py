"""The site profile: every site-specific list the classifiers and reports use.

A profile is kept in a ``site_rules`` table of ``kind, value, label`` rows. The rules that
people write by hand are read once on the driver and turned into literal Column predicates,
evaluated inside generated code with no join. The block list grows by itself, so it stays a
table that the classifiers join.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rule kinds of the site_rules table
RULE_KINDS = (
    "spam_referrer",             # exact referrer that marks referrer spam
    "spam_referrer_prefix",      # referrer start that marks referrer spam
    "spam_root_referrer",        # exact referrer that is spam only on path '/'
    "spam_bare_host_path",       # path that is spam when the referrer is a bare http(s)://host/
    "blocked_address",           # client address on the block list
    "robot_host",                # exact reverse-DNS name of a robot (label: robot name)
    "robot_referrer",            # exact referrer sent by a robot (label: robot name)
    "robot_agent",               # case-sensitive User-Agent substring (label: robot name)
    "own_agent",                 # User-Agent of the site's own checks, not a visitor
    "hidden_prefix",             # path prefix left out of the reports, ASCII case ignored
    "asset_url",                 # exact path of a static asset the suffix rules miss
    "internal_referrer_prefix",  # own-site and search-engine referrer starts, ASCII case ignored
    "ignored_isp",               # short host of an internet provider left out of country lists
    "excluded_substring",        # path text that removes a row from country lists, ASCII case ignored
)


@dataclass(frozen=True)
class SiteProfile:
    spam_referrers: tuple[str, ...] = ()
    spam_referrer_prefixes: tuple[str, ...] = ()
    spam_root_referrers: tuple[str, ...] = ()
    spam_bare_host_paths: tuple[str, ...] = ()
    blocked_addresses: DataFrame | None = None  # one column, ``ipnr``
    robot_hosts: tuple[tuple[str, str], ...] = ()
    robot_referrers: tuple[tuple[str, str], ...] = ()
    robot_agents: tuple[tuple[str, str], ...] = ()
    own_agents: tuple[str, ...] = ()
    hidden_prefixes: tuple[str, ...] = ()
    asset_urls: tuple[str, ...] = ()
    internal_referrer_prefixes: tuple[str, ...] = ()
    ignored_isps: tuple[str, ...] = ()
    excluded_substrings: tuple[str, ...] = ()

    @classmethod
    def from_rows(cls, rows) -> "SiteProfile":
        """Profile from ``(kind, value, label)`` tuples, without a block list; other kinds are ignored."""
        plain: dict[str, set[str]] = {}
        labelled: dict[str, dict[str, str]] = {}
        for kind, value, label in rows:
            if kind is None or value is None:
                continue
            if kind in ("robot_host", "robot_referrer", "robot_agent"):
                name = label if label is not None else value
                best = labelled.setdefault(kind, {}).get(value)
                # one value with several labels: the smallest label names the robot
                if best is None or name < best:
                    labelled[kind][value] = name
            else:
                plain.setdefault(kind, set()).add(value)

        def values(kind):
            return tuple(sorted(plain.get(kind, ())))

        def pairs(kind):
            # ordered by label, then value: the first match names the robot
            return tuple(sorted(labelled.get(kind, {}).items(), key=lambda kv: (kv[1], kv[0])))

        return cls(
            spam_referrers=values("spam_referrer"),
            spam_referrer_prefixes=values("spam_referrer_prefix"),
            spam_root_referrers=values("spam_root_referrer"),
            spam_bare_host_paths=values("spam_bare_host_path"),
            robot_hosts=pairs("robot_host"),
            robot_referrers=pairs("robot_referrer"),
            robot_agents=pairs("robot_agent"),
            own_agents=values("own_agent"),
            hidden_prefixes=values("hidden_prefix"),
            asset_urls=values("asset_url"),
            internal_referrer_prefixes=values("internal_referrer_prefix"),
            ignored_isps=values("ignored_isp"),
            excluded_substrings=values("excluded_substring"),
        )

    @classmethod
    def from_table(cls, rules: DataFrame) -> "SiteProfile":
        """Profile from a ``site_rules`` DataFrame."""
        is_blocked = F.col("kind") == "blocked_address"
        label = F.col("label") if "label" in rules.columns else F.lit(None).alias("label")
        rows = rules.filter(~is_blocked).select("kind", "value", label).distinct().collect()
        blocked = rules.filter(is_blocked).select(F.col("value").alias("ipnr"))
        return replace(cls.from_rows(map(tuple, rows)), blocked_addresses=blocked)

"""Request classifiers: static assets, attack probes, referrer spam, blocked clients, robots.

Each ``*_flag`` function returns a Column so several flags fuse into one projection; the
``flag_*`` wrappers add the flag to a DataFrame. All tests are case-sensitive unless said.
Regexes use ``(?d)`` so that '.' matches every character but a newline.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logspark.profile import SiteProfile

# Static assets by the loader's rule: favicon, robots.txt and these suffixes, case-sensitive
ASSET_SUFFIXES = ("png", "css", "jpg", "woff", "js", "gif", "php", "pdf", "ttf")
ASSET_RULE = r"(?d)/favicon.ico$|\.(" + "|".join(ASSET_SUFFIXES) + r")$"

# Static assets by the older backfill rule: exact favicon and robots paths, and these
# suffixes ignoring ASCII case (svg included, font URL and query strings not)
BACKFILL_ASSET_PATHS = ("/favicon.ico", "/robots.txt")
BACKFILL_ASSET_SUFFIXES = ("css", "png", "jpg", "woff", "js", "gif", "php", "svg", "pdf", "ttf")
BACKFILL_ASSET_RULE = r"(?i)\.(" + "|".join(BACKFILL_ASSET_SUFFIXES) + r")\z"

# Paths that vulnerability scanners probe, as patterns, all case-sensitive. A plain '.' stands for
# any character, which only the rules for xmlrpc.php and magmi.ini allow.
PROBE_CONTAINS = ("/ckeditor", "/fckeditor", "/Fckeditor", "/typo3/", "/wp-", "/Cms_Wysiwyg/")
PROBE_EDITOR_TWICE = r"(?d)/editor.*/editor/"
PROBE_DIRECTORIES = ("wordpress", "scripts", "plugins", "assets", "assetmanager", "editor", "kcfinder")
PROBE_PREFIXES = ("/joomla", r"/index\.php", "/admin", "/xmlrpc.php", "/tiki")
PROBE_DUMP_NAMES = (
    "license", r"www\.sql", r"web\.sql", "users", "upload", "temp", "sql", "site", "home",
    "mysql", "dbase", "dump", "data", "dbdump", "dbadmin", "backup", "db",
)
PROBE_WHOLE = (r"/cleaner[^.]*\.sh",)
PROBE_SUFFIXES = ("/xmlrpc", "/magmi.ini", r"/local\.xml", "/downloader/", r"/sftp-config\.json")
PROBE_EXACT = ("/user", "/wp/")
PROBE_MAX_BYTES = 500

# the rules tied to the start of the path, as one anchored pattern
PROBE_START_RULE = "(?d)^(?:" + "|".join(
    ["/(?:" + "|".join(PROBE_DIRECTORIES) + ")/"]
    + ["(?:" + "|".join(PROBE_PREFIXES) + ")"]
    + ["/(?:" + "|".join(PROBE_DUMP_NAMES) + r")\."]
    + [w + "$" for w in PROBE_WHOLE]
) + ")"
# the rules tied to the end of the path
PROBE_END_RULE = "(?d)(?:" + "|".join(PROBE_SUFFIXES) + ")$"

# a referrer that is only a scheme and a host name, as sent by referrer spam on deep pages
BARE_HOST_REFERRER = r"^https?://[^/]+/\z"


def _as_int(test: Column) -> Column:
    return F.when(test, 1).otherwise(0)


def requisite_flag(path: Column, profile: SiteProfile) -> Column:
    test = path.rlike(ASSET_RULE) | (path == "/robots.txt")
    if profile.asset_urls:
        test = test | path.isin(*profile.asset_urls)
    return F.coalesce(_as_int(test), F.lit(0))


def backfill_requisite_flag(path: Column) -> Column:
    test = path.isin(*BACKFILL_ASSET_PATHS) | path.rlike(BACKFILL_ASSET_RULE)
    return F.coalesce(_as_int(test), F.lit(0))


def probe_flag(path: Column) -> Column:
    """1 for a path that looks like a vulnerability scan.

    Literal "contains" rules use plain substring search, rules tied to the start use one
    anchored pattern, and the rules tied to the end share one pattern.
    """
    test = None
    for text in PROBE_CONTAINS:
        one = path.contains(text)
        test = one if test is None else test | one
    test = (
        test
        | (path.contains("/editor") & path.rlike(PROBE_EDITOR_TWICE))
        | path.rlike(PROBE_START_RULE)
        | path.rlike(PROBE_END_RULE)
        | path.isin(*PROBE_EXACT)
        | (F.octet_length(path) > PROBE_MAX_BYTES)
    )
    return F.coalesce(_as_int(test), F.lit(0))


def spam_referrer_flag(referrer: Column, profile: SiteProfile) -> Column:
    ref = F.coalesce(referrer, F.lit(""))
    test = F.lit(False)
    if profile.spam_referrers:
        test = test | ref.isin(*profile.spam_referrers)
    for prefix in profile.spam_referrer_prefixes:
        test = test | ref.startswith(F.lit(prefix))
    return _as_int(test)


def spam_pair_flag(path: Column, referrer: Column, profile: SiteProfile) -> Column:
    test = F.lit(False)
    if profile.spam_root_referrers:
        test = test | ((path == "/") & referrer.isin(*profile.spam_root_referrers))
    if profile.spam_bare_host_paths:
        test = test | (path.isin(*profile.spam_bare_host_paths) & referrer.rlike(BARE_HOST_REFERRER))
    return F.coalesce(_as_int(test), F.lit(0))


def rogue_flag(path: Column, referrer: Column, blocked: Column, profile: SiteProfile) -> Column:
    """Attack probe, referrer spam or a client on the block list (``blocked`` is 1)."""
    return F.greatest(
        probe_flag(path), spam_referrer_flag(referrer, profile), spam_pair_flag(path, referrer, profile), blocked
    )


def robot_name(fqn: Column, referrer: Column, agent: Column, profile: SiteProfile) -> Column:
    """Robot behind a request: host name first, then referrer, then User-Agent; '' for none."""
    expr = None

    def add(cond, label):
        nonlocal expr
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)

    for value, label in profile.robot_hosts:
        add(fqn == value, label)
    for value, label in profile.robot_referrers:
        add(referrer == value, label)
    for value, label in profile.robot_agents:
        add(agent.contains(value), label)
    return F.lit("") if expr is None else F.coalesce(expr, F.lit(""))


def flag_requisite(df: DataFrame, profile: SiteProfile, name: str = "requisite") -> DataFrame:
    return df.withColumn(name, requisite_flag(F.col("path"), profile))


def flag_probe_paths(df: DataFrame, name: str = "probe") -> DataFrame:
    return df.withColumn(name, probe_flag(F.col("path")))


def flag_spam_referrers(df: DataFrame, profile: SiteProfile, name: str = "spam") -> DataFrame:
    return df.withColumn(name, spam_referrer_flag(F.col("referrer"), profile))


def flag_spam_pairs(df: DataFrame, profile: SiteProfile, name: str = "spam_pair") -> DataFrame:
    return df.withColumn(name, spam_pair_flag(F.col("path"), F.col("referrer"), profile))


def flag_blocked_addresses(df: DataFrame, profile: SiteProfile, name: str = "blocked") -> DataFrame:
    """Adds 1 when the client address is on the block list, else 0.

    A block list can be long, so it is joined; Spark picks the join from its size.
    """
    if profile.blocked_addresses is None:
        return df.withColumn(name, F.lit(0))
    listed = profile.blocked_addresses.select(F.col("ipnr").alias("_listed")).distinct()
    joined = df.join(listed, df["ipnr"] == listed["_listed"], "left")
    return joined.withColumn(name, _as_int(F.col("_listed").isNotNull())).drop("_listed")


def flag_rogue(df: DataFrame, profile: SiteProfile, name: str = "rogue") -> DataFrame:
    rogue = rogue_flag(F.col("path"), F.col("referrer"), F.col("_blocked"), profile)
    return flag_blocked_addresses(df, profile, "_blocked").withColumn(name, rogue).drop("_blocked")


def detect_robot(df: DataFrame, profile: SiteProfile, name: str = "robot") -> DataFrame:
    return df.withColumn(name, robot_name(F.col("fqn"), F.col("referrer"), F.col("agent"), profile))


def classify(df: DataFrame, profile: SiteProfile) -> DataFrame:
    """Adds ``robot``, ``rogue`` and ``requisite`` by the current rules in one projection."""
    return flag_blocked_addresses(df, profile, "_blocked").withColumns(
        {
            "robot": robot_name(F.col("fqn"), F.col("referrer"), F.col("agent"), profile),
            "rogue": rogue_flag(F.col("path"), F.col("referrer"), F.col("_blocked"), profile),
            "requisite": requisite_flag(F.col("path"), profile),
        }
    ).drop("_blocked")


def backfill_requisite(df: DataFrame, name: str = "requisite") -> DataFrame:
    """Adds the static-asset flag by the older backfill rule (differs from the loader's)."""
    return df.withColumn(name, backfill_requisite_flag(F.col("path")))

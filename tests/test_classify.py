"""Classification rules, host-name forms and report filters.

Rule values and requests are invented for the tests.
"""

from dataclasses import replace

from pyspark.sql import functions as F

from logspark.functions.hosts import host_domain, short_host
from logspark.operators import classify as cls
from logspark.operators.filters import external_referrers, human_traffic
from logspark.profile import SiteProfile

PROFILE = SiteProfile.from_rows(
    [
        ("asset_url", "/font/site-font.eot?", None),
        ("spam_referrer", "http://spam.example/", None),
        ("spam_referrer_prefix", "http://farm.example/", None),
        ("spam_root_referrer", "http://buttons.example", None),
        ("spam_bare_host_path", "/docs/p35", None),
        ("robot_host", "spider.crawl.example.", "crawl"),
        ("robot_referrer", "http://crawl.example/c", "crawlref"),
        ("robot_agent", "Googlebot", "googlebot"),
        ("robot_agent", "bot", "abot"),
        ("own_agent", "Mozilla/5.0 (OwnCheck)", None),
        ("hidden_prefix", "/Internal/", None),
        ("internal_referrer_prefix", "https://site.example", None),
        ("internal_referrer_prefix", "https://www.google.", None),
    ]
)

# path -> (loader asset flag, backfill asset flag, probe flag)
PATH_CASES = {
    "/notes/a": (0, 0, 0),
    "/a.png": (1, 1, 0),
    "/A.PNG": (0, 1, 0),
    "/a.svg": (0, 1, 0),
    "/a.js?v=1": (0, 0, 0),
    "/x/favicon.ico": (1, 0, 0),
    "/favicon.ico": (1, 1, 0),
    "/robots.txt": (1, 1, 0),
    "/wp-login.php": (1, 1, 1),
    "/assets/a.css": (1, 1, 1),
    "/administer": (0, 0, 1),
    "/x/fckeditor/": (0, 0, 1),
    "/x/FCKeditor/": (0, 0, 0),
    "/user": (0, 0, 1),
    "/user/": (0, 0, 0),
    "/README.txt": (0, 0, 0),
    "/font/site-font.eot?": (1, 0, 0),
    "/editor1/x/editor/": (0, 0, 1),
    "/cleaner-x.sh": (0, 0, 1),
    "/cleaner.x.sh": (0, 0, 0),
    "/backup.tar": (0, 0, 1),
    "/backup": (0, 0, 0),
    # a dot in a rule is only a dot, but for two rules
    "/wwwXsqlY": (0, 0, 0),
    "/www.sql.gz": (0, 0, 1),
    "/database": (0, 0, 0),
    "/index-php": (0, 0, 0),
    "/site-map": (0, 0, 0),
    "/homepage": (0, 0, 0),
    "/a/local-xml": (0, 0, 0),
    "/a/sftp-configXjson": (0, 0, 0),
    "/cleanerXsh": (0, 0, 0),
    "/index.phpx": (0, 0, 1),
    "/xmlrpc-php": (0, 0, 1),
    "/a/magmi-ini": (0, 0, 1),
    "/a/sftp-config.json": (0, 0, 1),
    "/" + "a" * 499: (0, 0, 0),
    "/" + "a" * 500: (0, 0, 1),
    "/" + "ä" * 250: (0, 0, 1),
}


def test_path_rules(spark):
    df = spark.createDataFrame([(p,) for p in PATH_CASES], "path string")
    out = df.select(
        "path",
        cls.requisite_flag(F.col("path"), PROFILE).alias("r"),
        cls.backfill_requisite_flag(F.col("path")).alias("b"),
        cls.probe_flag(F.col("path")).alias("p"),
    ).collect()
    got = {r.path: (r.r, r.b, r.p) for r in out}
    assert got == PATH_CASES


def test_null_path_gives_zero(spark):
    df = spark.createDataFrame([(None,)], "path string")
    r = df.select(cls.requisite_flag(F.col("path"), PROFILE), cls.backfill_requisite_flag(F.col("path")), cls.probe_flag(F.col("path"))).first()
    assert tuple(r) == (0, 0, 0)


def test_referrer_and_address_rules(spark):
    rows = [
        (1, "/x", "http://spam.example/", "192.0.2.1"),
        (2, "/x", "http://spam.example/x", "192.0.2.1"),
        (3, "/x", "http://farm.example/anything", "192.0.2.1"),
        (4, "/", "http://buttons.example", "192.0.2.1"),
        (5, "/x", "http://buttons.example", "192.0.2.1"),
        (6, "/docs/p35", "https://any.example/", "192.0.2.1"),
        (7, "/docs/p35", "https://any.example/deep", "192.0.2.1"),
        (8, "/x", None, "192.0.2.66"),
        (9, "/x", None, "192.0.2.6"),
    ]
    df = spark.createDataFrame(rows, "id int, path string, referrer string, ipnr string")
    # a long block list, with one address listed twice
    listed = spark.range(150_000).selectExpr("concat('10.0.', id div 256, '.', id % 256) AS ipnr")
    twice = spark.createDataFrame([("192.0.2.66",), ("192.0.2.66",)], "ipnr string")
    profile = replace(PROFILE, blocked_addresses=listed.union(twice))
    flagged = cls.flag_spam_pairs(cls.flag_spam_referrers(df, profile), profile, "pair")
    flagged = cls.flag_rogue(cls.flag_blocked_addresses(flagged, profile), profile)
    out = {r.id: (r.spam, r.pair, r.blocked, r.rogue) for r in flagged.collect()}
    assert flagged.count() == len(rows)
    assert out == {
        1: (1, 0, 0, 1), 2: (0, 0, 0, 0), 3: (1, 0, 0, 1), 4: (0, 1, 0, 1), 5: (0, 0, 0, 0),
        6: (0, 1, 0, 1), 7: (0, 0, 0, 0), 8: (0, 0, 1, 1), 9: (0, 0, 0, 0),
    }


def test_profile_keeps_the_block_list_as_a_table(spark):
    rules = [("blocked_address", f"a{i}", None) for i in range(3)] + [("asset_url", "/a", None), (None, "x", None)]
    profile = SiteProfile.from_table(spark.createDataFrame(rules, "kind string, value string, label string"))
    assert profile.asset_urls == ("/a",)
    assert sorted(r.ipnr for r in profile.blocked_addresses.collect()) == ["a0", "a1", "a2"]


def test_robot_precedence(spark):
    rows = [
        (1, "spider.crawl.example.", "http://crawl.example/c", "Googlebot/2.1"),
        (2, "h.example.", "http://crawl.example/c", "Googlebot/2.1"),
        (3, "h.example.", "-", "Googlebot/2.1"),
        (4, "h.example.", "-", "Mozilla/5.0 Firefox"),
        (5, "h.example.", None, None),
    ]
    df = spark.createDataFrame(rows, "id int, fqn string, referrer string, agent string")
    out = {r.id: r.robot for r in cls.detect_robot(df, PROFILE).collect()}
    # agent 3 holds both 'Googlebot' and 'bot': the smaller label wins
    assert out == {1: "crawl", 2: "crawlref", 3: "abot", 4: "", 5: ""}


HOST_CASES = {
    "a.b.example.com.": ("example.com", "example.com"),
    ".a.b.": ("a.b", "a.b"),
    "x..a.b.": ("a.b", "a.b"),
    ".b.": (".b.", ".b"),
    "h.isp.co.uk.": ("co.uk", "isp.co.uk"),
    "example.com.": ("example.com.", "example.com"),
    "a.example.com": ("a.example.com", "example.com"),
    "example.cn.": ("example.cn.", "example.cn"),
    "NXDOMAIN": ("192.0.2.1", "NXDOMAIN"),
    "SERVFAIL": ("192.0.2.1", "SERVFAIL"),
    "query timed out": ("query timed out", "query timed out"),
    "a.very-long-registered-name-beyond-thirty.example.": (
        "very-long-registered-name-beyond-thirty.example",
        "very-long-registered-name-beyo",
    ),
}


def test_host_forms(spark):
    df = spark.createDataFrame([(f, "192.0.2.1") for f in HOST_CASES], "fqn string, ipnr string")
    out = df.select("fqn", short_host(F.col("fqn"), F.col("ipnr")).alias("s"), host_domain(F.col("fqn")).alias("d")).collect()
    assert {r.fqn: (r.s, r.d) for r in out} == HOST_CASES


def test_human_and_external_filters(spark):
    rows = [
        (1, "", 0, 0, "/a", "UA", "https://blog.example/"),
        (2, "bot", 0, 0, "/a", "UA", "-"),
        (3, "", 1, 0, "/a", "UA", "(null)"),
        (4, "", 0, 1, "/a.png", "UA", None),
        (5, "", 0, 0, "/internal/x", "UA", "HTTPS://SITE.EXAMPLE/x"),
        (6, "", 0, 0, "/a", "Mozilla/5.0 (OwnCheck)", "https://www.google.ch/"),
        (7, "", 0, 0, "/a", None, "https://site.example.org/"),
        (8, None, 0, 0, "/a", "UA", "x"),
    ]
    df = spark.createDataFrame(rows, "id int, robot string, rogue int, requisite int, path string, agent string, referrer string")
    assert sorted(r.id for r in human_traffic(df, PROFILE).collect()) == [1]
    assert sorted(r.id for r in human_traffic(df, PROFILE, keep_own_agent=True).collect()) == [1, 6, 7]
    assert sorted(r.id for r in external_referrers(df, PROFILE).collect()) == [1, 8]


def test_prefix_and_substring_tests_are_literal_and_ascii_only(spark):
    from logspark.functions.text import contains_any_ascii_ci, starts_with_any_ascii_ci

    rows = [("a.b\\E(x",), ("A.B\\E(X/more",), ("aXb\\E(x",), ("Ä.b\\E(x",), ("zz a.b\\E(x",), (None,)]
    df = spark.createDataFrame(rows, "v string")
    out = df.select(
        "v",
        starts_with_any_ascii_ci(F.col("v"), ["a.b\\E(x"]).alias("s"),
        contains_any_ascii_ci(F.col("v"), ["A.B\\E(X"]).alias("c"),
    ).collect()
    assert [(r.s, r.c) for r in out] == [
        (True, True), (True, True), (False, False), (False, False), (False, True), (None, None),
    ]


def test_numeric_address(spark):
    from logspark.functions.net import ipv4_number

    cases = {
        "192.0.2.1": 3221225985, "0.0.0.0": 0, "255.255.255.255": 4294967295, "010.0.0.1": 167772161,
        "256.0.0.1": None, "1.2.3": None, "1.2.3.4.5": None, "abc": None, "2001:db8::1": None,
        "": None, None: None, "1.2.3.4\n": None, "99999999999999999999.1.1.1": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "a string")
    got = {r.a: r.n for r in df.select("a", ipv4_number(F.col("a")).alias("n")).collect()}
    assert got == cases

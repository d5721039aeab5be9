"""Reports and listings over a few requests, with results worked out by hand.

Requests, hosts and site rules are invented for the tests.
"""

import pytest

from logspark.operators.filters import exclude_rogue
from logspark.plans import listings, queries, reports
from logspark.profile import SiteProfile
from logspark.sources.tables import GEO_RANGES, HOST_NAMES, LOAD_HISTORY, REQUEST_LOG, Tables
from tests.conftest import lines_df

A, B = "192.0.2.1", "198.51.100.9"
DAY = 86400
NEWS = "http://news.example/1"
PROFILE = SiteProfile.from_rows(
    [
        ("own_agent", "OwnCheck", None),
        ("hidden_prefix", "/Internal/", None),
        ("internal_referrer_prefix", "https://site.example", None),
    ]
)


def request(id, t, path, *, method="G", status=200, referrer="-", requisite=0, rogue=0, robot="",
            country="CH", city="Bern", ipnr=A, fqn="pc.home.example.", agent="UA"):
    return (id, t, method, path, status, referrer, requisite, rogue, robot, country, city, ipnr, fqn, agent, 10, 1)


REQUESTS = [
    request(1, 0, "/old"),
    request(2, 1, "/a"),
    request(3, DAY - 1, "/a", referrer=NEWS),
    request(4, DAY, "/b", referrer=NEWS),
    request(5, DAY + 5, "/b", status=404, referrer=None, ipnr=B, country=None, city=None, fqn="NXDOMAIN"),
    request(6, DAY + 6, "/internal/x"),
    request(7, DAY + 7, "/a", agent="OwnCheck"),
    request(8, DAY + 8, "/a", agent=None),
    request(9, DAY + 9, "/a", robot="bot"),
    request(10, DAY + 10, "/x.png", requisite=1, rogue=1, robot="bot"),
    request(11, DAY + 11, "/wp", rogue=1, ipnr=B, fqn="b.c.d.example.uk.", agent="Other"),
    request(12, DAY + 12, "/a", robot=None),
    request(13, 2 * DAY, "/c", status=304, referrer="HTTPS://Site.Example/home"),
    request(14, 2 * DAY + 1, "/c", status=301, referrer="(null)"),
]


@pytest.fixture(scope="module")
def log(spark):
    return spark.createDataFrame(REQUESTS, REQUEST_LOG)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def ids(df):
    return sorted(r["id"] for r in df.collect())


def test_counts_start_after_the_given_time(log):
    assert rows(reports.hits_per_day(log, PROFILE, 0)) == [("1970-01-01", 2), ("1970-01-02", 2), ("1970-01-03", 2)]
    assert rows(reports.hits_per_day(log, PROFILE, None))[0] == ("1970-01-01", 3)
    assert rows(reports.hits_per_path(log, PROFILE, 0)) == [("/a", 2), ("/b", 2), ("/c", 2)]
    assert rows(reports.hits_per_path(log, PROFILE, DAY)) == [("/b", 1), ("/c", 2)]
    assert rows(reports.hits_per_path(log, PROFILE, 2 * DAY + 1)) == []


def test_counts_per_client_and_country(log):
    assert rows(reports.hits_per_client(log, PROFILE, 0)) == [
        (A, "CH", "Bern", "pc.home.example.", "home.example", 5, "/a", "/c"),
        (B, None, None, "NXDOMAIN", "NXDOMAIN", 1, "/b", "/b"),
    ]
    assert rows(reports.hits_per_country(log, PROFILE, 0)) == [("CH", 5), (None, 1)]


def test_only_external_referrers_count(log):
    assert rows(reports.hits_per_referrer(log, PROFILE, 0)) == [(NEWS, 2, "/a", "/b")]


def test_referrers_are_clipped_after_grouping(spark):
    long = "http://long.example/" + "x" * 100
    twins = [request(1, 1, "/" + "p" * 100, referrer=long + "1"), request(2, 1, "/b", referrer=long + "2")]
    report = reports.clipped_referrer_report(spark.createDataFrame(twins, REQUEST_LOG), PROFILE, 0)
    assert rows(report) == [
        (long + "1", long[:90], 1, "/" + "p" * 69, "/" + "p" * 69),
        (long + "2", long[:90], 1, "/b", "/b"),
    ]


def test_robots_failures_and_newest_record(log):
    assert rows(reports.hits_per_robot(log, 0)) == [("bot", 2)]
    assert rows(reports.hits_per_robot(log, DAY + 9)) == [("bot", 1)]
    assert rows(reports.failed_requests(log, PROFILE, 0)) == [(301, "/c", "(null)", 1), (404, "/b", None, 1)]
    assert rows(reports.newest_record(log)) == [(2 * DAY + 1, "1970-01-03 00:00:01")]
    assert rows(reports.newest_record(log.limit(0))) == [(None, None)]


def test_get_counts_from_text(spark):
    texts = ["GET /a HTTP", 'x "GET /a', "GET / HTTP", "GET /favicon.ico", "GET /apple-touch-icon", "GET  /z", "POST /p", None]
    assert rows(reports.raw_get_counts(lines_df(spark, texts))) == [("/a", 2)]


def test_rogue_clients_and_repeated_requests(spark, log):
    assert rows(reports.rogue_clients(log)) == [
        (A, "home.example", 1, 1, DAY + 10, DAY + 10),
        (B, "d.example.uk", 1, 1, DAY + 11, DAY + 11),
    ]
    assert ids(exclude_rogue(log)) == [1, 2, 3, 4, 5, 6, 7, 8, 13, 14]
    repeated = [request(1, 5, "/a"), request(2, 5, "/a", status=404), request(3, 5, "/a", method="H"), request(4, 6, "/a")]
    found = reports.duplicate_requests(spark.createDataFrame(repeated, REQUEST_LOG)).collect()
    assert [(r.t, r.copies, r.min_id, r.max_id) for r in found] == [(5, 2, 1, 2)]


def test_checks_of_stored_columns(spark, log):
    hosts = spark.createDataFrame([(A, "new.example."), (B, "NXDOMAIN")], HOST_NAMES)
    assert rows(reports.host_name_changes(log, hosts)) == [
        (A, "pc.home.example.", "new.example.", 12), (B, "b.c.d.example.uk.", "NXDOMAIN", 1),
    ]
    methods = spark.createDataFrame([("PROPFIND",), ("GET",), ("PROPFIND",)], "method string")
    assert rows(reports.unknown_methods(methods)) == [("PROPFIND", 2)]
    times = spark.createDataFrame([(None,), ("12",), ("-3",), ("1970-01-01",)], "t string")
    assert rows(reports.type_profile(times)) == [("integer", 2), ("null", 1), ("text", 1)]
    paths = spark.createDataFrame([("/a.png",), ("/A.PNG",), ("/notes/a",)], "path string")
    assert rows(reports.requisite_counts(paths)) == [(0, 1), (1, 2)]


def test_reports_and_listings_sorted_for_reading(log):
    report = reports.ordered(reports.hits_per_path(log, PROFILE, DAY - 2))
    assert [tuple(r) for r in report.collect()] == [("/a", 1), ("/b", 2), ("/c", 2)]
    listing = listings.by_time(listings.visits_since(log, PROFILE, DAY))
    assert [r["id"] for r in listing.collect()] == [5, 13, 14]


def test_visits(log):
    first = listings.by_time(listings.visits_since(log, PROFILE, DAY)).collect()
    assert tuple(first[0]) == (5, DAY + 5, "1970-01-02 00:00:05", "/b", B, None, None, None)
    assert tuple(first[2]) == (14, 2 * DAY + 1, "1970-01-03 00:00:01", "/c", "home.example", "CH", "Bern", "(null)")
    day = listings.visits_on_day(log, PROFILE, None, "1970-01-02")
    assert sorted((r["id"], r["tm"]) for r in day.collect()) == [(4, "00:00:00"), (5, "00:00:05")]
    assert ids(listings.visits_on_day(log, PROFILE, DAY, "1970-01-02")) == [5]
    assert ids(listings.visits_last_hours(log, PROFILE, 0, 2 * DAY, 24)) == [4, 5, 13, 14]
    assert ids(listings.visits_last_hours(log, PROFILE, DAY, 2 * DAY, 24)) == [5, 13, 14]
    assert ids(listings.visits_by_host(log, PROFILE, 0, "HOME_ex%e")) == [2, 3, 4, 13, 14]
    assert ids(listings.visits_by_host(log, PROFILE, 0, "xdom")) == [5]


def test_histories(log):
    listed = listings.path_history(log, "/a", 0).collect()
    assert {r["id"]: r["robot"] for r in listed} == {2: "", 3: "", 7: "", 8: "", 9: "b", 12: None}
    client = listings.client_history(log, DAY, B).collect()
    assert sorted((r["id"], r["first_agent"]) for r in client) == [(5, "UA"), (11, "UA")]
    assert ids(listings.client_history(log, DAY, B, exclude_rogue=True)) == [5]
    assert listings.busiest_mixed_client(log, 0) == A
    assert listings.busiest_mixed_client(log, 2 * DAY) is None
    one = listings.request_by_id(log, 5).collect()
    assert [(r["id"], r["dttm"], r["status"]) for r in one] == [(5, "1970-01-02 00:00:05", 404)]


def test_recent_visits_from_a_country(spark, log):
    geo = spark.createDataFrame([(3221225984, 3221226239, "CH", "CHE", "Zug")], GEO_RANGES)
    profile = SiteProfile.from_rows([("excluded_substring", "/C", None)])
    found = listings.recent_country_visits(log, geo, profile, "CHE", limit=4)
    assert rows(found)[-1] == (8, "1970-01-02 00:00:08", "/a", "home.example", "CHE", "Zug")
    assert ids(found) == [6, 7, 8]  # the fourth newest clean request has no range
    assert ids(listings.recent_country_visits(log, geo, profile, "DEU")) == []
    ignoring = SiteProfile.from_rows([("ignored_isp", "home.example", None)])
    assert ids(listings.recent_country_visits(log, geo, ignoring, "CHE")) == []


def test_all_reports_hold_every_single_report(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.001")
    profile, start = t.profile(), listings.cutoff_value(t.load_history)
    combined = reports.all_reports(t.request_log, profile, start - 30 * 86_400).collect()
    log, start = t.request_log, start - 30 * 86_400
    single = {
        "day": reports.hits_per_day(log, profile, start),
        "path": reports.hits_per_path(log, profile, start),
        "client": reports.hits_per_client(log, profile, start).drop("host"),
        "referrer": reports.hits_per_referrer(log, profile, start).withColumnsRenamed({"path_min": "min_path", "path_max": "max_path"}),
        "country": reports.hits_per_country(log, profile, start),
        "failed": reports.failed_requests(log, profile, start),
        "robot": reports.hits_per_robot(log, start),
    }
    for name, report in single.items():
        rows = [r for r in combined if r.report == name]
        assert rows
        assert sorted([tuple(r[c] for c in report.columns) for r in rows], key=str) == sorted(map(tuple, report.collect()), key=str)
        unused = set(reports.REPORT_KEYS) - set(report.columns)
        assert all(r[c] is None for r in rows for c in unused)
        counts = [r.cnt for r in rows]
        assert all(r.place == 1 + sum(c < r.cnt for c in counts) for r in rows)


def test_null_groups_are_groups_of_their_own(spark):
    rows = [(1, 10, "/a", 200, None, 0, 0, "", None, None, "1.1.1.1", "x.", "B"), (2, 10, "/a", 200, None, 0, 0, "", "CH", None, "1.1.1.1", "x.", "B")]
    names = "id bigint, t bigint, path string, status int, referrer string, requisite int, rogue int, robot string, gip_country string, gip_city string, ipnr string, fqn string, agent string"
    found = reports.all_reports(spark.createDataFrame(rows, names), SiteProfile(), None).collect()
    assert sorted((r.report, r.gip_country, r.cnt, r.place) for r in found if r.report == "country" and r.gip_country) == [("country", "CH", 1, 1)]
    assert [(r.cnt, r.place) for r in found if r.report == "country" and r.gip_country is None] == [(1, 1)]
    assert [r.cnt for r in found if r.report == "path"] == [2]
    assert not [r for r in found if r.report in ("referrer", "failed", "robot")]


def test_load_history_in_words_and_seconds(spark, scratch):
    loads = [(1, 0, 59, None), (2, 1_714_521_600, 1_714_521_661, 1_714_435_199)]
    spark.createDataFrame(loads, LOAD_HISTORY).write.parquet(f"{scratch}/load_history.parquet")
    assert rows(queries.load_history_report(spark, scratch)) == [
        (1, "1970-01-01 00:00:00", "1970-01-01 00:00:59", None, 0, 59, None),
        (2, "2024-05-01 00:00:00", "2024-05-01 00:01:01", "2024-04-29 23:59:59", 1_714_521_600, 1_714_521_661, 1_714_435_199),
    ]

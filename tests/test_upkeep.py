"""Refresh and audit of the stored table. Requests, hosts and ranges are invented for the tests."""

from logspark.plans import upkeep
from logspark.operators.lookups import with_hostname
from logspark.operators.parsing import parse_combined, parse_normalized
from logspark.profile import SiteProfile
from logspark.sources.tables import GEO_RANGES, HOST_NAMES, REQUEST_LOG
from tests.conftest import lines_df

A, B, Z = "192.0.2.1", "192.0.2.2", "10.0.0.1"
PROFILE = SiteProfile.from_rows([("robot_host", "bot.example.", "Bot")])


def row(id, t=0, path="/a", ipnr=A, fqn="old.example.", robot="", country="CH", city="X", requisite=0, rogue=0, method="G"):
    return (id, t, method, path, 200, "-", requisite, rogue, robot, country, city, ipnr, fqn, "UA", 10, 1)


def dims(spark):
    hosts = spark.createDataFrame([(A, "bot.example."), ("1.1.1.1", "NXDOMAIN")], HOST_NAMES)
    geo = spark.createDataFrame([(3221225984, 3221226239, "CH", "CHE", "X")], GEO_RANGES)
    return hosts, geo


def test_refresh_counts_changes_and_is_stable(spark, scratch):
    rows = [row(1), row(2, ipnr=B), row(3, ipnr=Z), row(4, ipnr=Z, country=None, city=None), row(5, path="/a.png", ipnr=B, city=None), row(6, path="/wp-x", ipnr=B)]
    log = spark.createDataFrame(rows, REQUEST_LOG)
    counts = upkeep.refresh_store(log, *dims(spark), PROFILE, f"{scratch}/new")
    found = {r.id: r for r in spark.read.parquet(f"{scratch}/new").collect()}
    assert {i: r.changed for i, r in found.items()} == {1: 2, 2: 0, 3: 2, 4: 0, 5: 2, 6: 1}
    assert (found[1].fqn, found[1].robot, found[2].fqn) == ("bot.example.", "Bot", "old.example.")
    assert (found[3].gip_country, found[5].gip_city, found[5].requisite, found[6].rogue) == (None, "X", 1, 1)
    assert counts == {"rows": 6, "fqn": 1, "gip_country": 1, "gip_city": 2, "requisite": 1, "rogue": 1, "robot": 1}
    again = upkeep.refreshed(spark.read.parquet(f"{scratch}/new").drop("changed"), *dims(spark), PROFILE)
    assert {r.changed for r in again.collect()} == {0}


def test_host_names_are_joined_without_sorting_requests(spark, capsys):
    """A client may send a large part of all requests, which one task would have to hold for sorting."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with_hostname(spark.createDataFrame([row(1)], REQUEST_LOG), dims(spark)[0]).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    plan = capsys.readouterr().out
    assert "Join" in plan and "Sort" not in plan


def test_audit_tells_missing_from_unlocated(spark):
    combined = '{a} - - [01/Jan/1970:00:00:0{s} +0100] "{m} {p} HTTP/1.1" 200 5 "-" "UA"'
    raw = [
        combined.format(a=A, s=1, m="GET", p="/a"), combined.format(a=A, s=1, m="GET", p="/a"), combined.format(a=A, s=2, m="GET", p="/b"),
        combined.format(a=Z, s=3, m="GET", p="/c"), combined.format(a=A, s=4, m="TRACE", p="/d"), "junk",
    ]
    archive = [f'1970-01-02 00:00:00 {A} "GET /e HTTP/1.1" 200 5 "-" "UA"', f'1970-01-01 00:00:02 {A} "GET /b HTTP/1.1" 200 5 "-" "UA"']
    log = spark.createDataFrame([row(1, 1), row(2, 1), row(3, 1, method="P"), row(4, 3 * 86400, ipnr=Z)], REQUEST_LOG)
    parsed = [parse_combined(lines_df(spark, raw)), parse_normalized(lines_df(spark, archive))]
    compared = upkeep.compared_requests(parsed, log, dims(spark)[1])
    assert sorted(map(tuple, upkeep.audit_per_day(compared).collect())) == [
        ("1970-01-01", 3, 2, 1, 1, 1, 1), ("1970-01-02", 1, 0, 0, 1, 0, 0), ("1970-01-04", 0, 1, 0, 0, 0, 1)
    ]
    assert sorted(map(tuple, upkeep.missing_requests(compared).collect())) == [(2, "/b", A, "G"), (86400, "/e", A, "G")]

"""Raw files to monthly archive, quarantine and resolver list. Lines are invented."""

import gzip
import os

from logspark.plans.archiving import archive_lines, archive_raw_logs, resolver_worklist, upgrade_legacy_archive
from logspark.plans.migrations import migrate, migrate_add_requisite
from logspark.sources.sinks import read_monthly_archive
from logspark.sources.tables import HOST_NAMES, LEGACY_LOG
from tests.conftest import lines_df

GOOD = '192.0.2.1 - - [{d}/{m}/2024:10:00:00 +0100] "GET /a HTTP/1.1" 200 5 "-" "UA"'


def test_archive_raw_logs(spark, scratch):
    os.makedirs(f"{scratch}/raw")
    with open(f"{scratch}/raw/access.log", "w") as f:
        f.write("\n".join([GOOD.format(d="01", m="Apr"), "junk", GOOD.format(d="31", m="Mar")]) + "\n")
    with gzip.open(f"{scratch}/raw/access.log.2.gz", "wt") as f:
        f.write(GOOD.format(d="5", m="Apr") + "\n")
    archive_raw_logs(spark, f"{scratch}/raw", f"{scratch}/archive", f"{scratch}/rejected")
    got = sorted((r.month, r.value) for r in read_monthly_archive(spark, f"{scratch}/archive").collect())
    assert got == [
        ("2024-03", '2024-03-31 10:00:00 192.0.2.1 "GET /a HTTP/1.1" 200 5 "-" "UA"'),
        ("2024-04", '2024-04-01 10:00:00 192.0.2.1 "GET /a HTTP/1.1" 200 5 "-" "UA"'),
        ("2024-04", '2024-04-05 10:00:00 192.0.2.1 "GET /a HTTP/1.1" 200 5 "-" "UA"'),
    ]
    rejected = spark.read.parquet(f"{scratch}/rejected").collect()
    assert [(r.line_no, r.value) for r in rejected] == [(2, "junk")]


def test_resolver_worklist(spark, scratch):
    lines = lines_df(spark, [GOOD.format(d="01", m="Apr"), GOOD.format(d="02", m="Apr").replace("192.0.2.1", "192.0.2.7")])
    hosts = spark.createDataFrame([("192.0.2.1", "h.example.")], HOST_NAMES)
    resolver_worklist(lines, hosts, f"{scratch}/todo")
    got = spark.read.csv(f"{scratch}/todo", header=True).collect()
    assert [(r.ipnr, r.hits) for r in got] == [("192.0.2.7", "1")]


def test_migrate_writes_and_reconciles(spark, scratch):
    rows = [(i, "1", "G", "/a.css" if i % 2 else "/a", 200, "-", 0, "", "192.0.2.1", "UA", "1") for i in range(10)]
    before = spark.createDataFrame(rows, LEGACY_LOG)
    counts = migrate(before, migrate_add_requisite(before), f"{scratch}/new")
    assert counts == {"rows_before": 10, "rows_after": 10, "lost": 0}
    assert spark.read.parquet(f"{scratch}/new").filter("requisite = 1").count() == 5


def test_archived_lines_come_back_as_they_were(spark, scratch):
    first = [GOOD.format(d="01", m="Apr").replace("/a", "/a\rb"), GOOD.format(d="02", m="Apr")]
    archive_lines(lines_df(spark, first), f"{scratch}/archive", f"{scratch}/rejected-1")
    found = sorted(r.value for r in read_monthly_archive(spark, f"{scratch}/archive").collect())
    assert found == [
        '2024-04-01 10:00:00 192.0.2.1 "GET /a\rb HTTP/1.1" 200 5 "-" "UA"',
        '2024-04-02 10:00:00 192.0.2.1 "GET /a HTTP/1.1" 200 5 "-" "UA"',
    ]
    # the file now holds nothing that can be archived, so its old lines go
    archive_lines(lines_df(spark, ["junk"]), f"{scratch}/archive", f"{scratch}/rejected-2")
    assert read_monthly_archive(spark, f"{scratch}/archive").count() == 0
    assert [r.value for r in spark.read.parquet(f"{scratch}/rejected-2").collect()] == ["junk"]


def test_upgraded_archive_is_written_per_file(spark, scratch):
    os.makedirs(f"{scratch}/old")
    text = '2024-01-01 10:00:00 {}192.0.2.1 "GET /a[1] HTTP/1.1" 200 5 "-" "UA"\n'
    with open(f"{scratch}/old/jan.log", "w") as f:
        f.write(text.format("[host] ") + text.format("") + "junk\n")
    upgrade_legacy_archive(spark, f"{scratch}/old", f"{scratch}/new")
    lines = spark.read.text(f"{scratch}/new").select("value").collect()
    assert sorted(r.value + "\n" for r in lines) == sorted([text.format(""), text.format("").replace("[1] ", ""), "junk\n"])

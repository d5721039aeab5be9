"""The streaming per-day count equals the batch count and survives a restart.

Log lines are invented for the test.
"""

import gzip
import os

from pyspark.sql import functions as F

from logspark.sources.tables import HOST_NAMES
from logspark.profile import SiteProfile
from logspark.streaming.hits import compact_hits_per_day, current_hits_per_day, start_hits_per_day
from logspark.streaming.visits import current_visits, start_visits

PROFILE = SiteProfile.from_rows([("robot_agent", "bot", "bot"), ("hidden_prefix", "/intern/", None)])


def _line(day, path, agent="UA"):
    return f'192.0.2.1 - - [{day:02d}/Mar/2024:10:00:00 +0100] "GET {path} HTTP/1.1" 200 5 "-" "{agent}"'


def test_stream_counts_and_restart(spark, scratch):
    hosts = spark.createDataFrame([("192.0.2.1", "h.example.")], HOST_NAMES)
    incoming = f"{scratch}/incoming"
    os.makedirs(incoming)
    with open(f"{incoming}/access.log.1", "w") as f:
        f.write("\n".join([_line(1, "/a"), _line(1, "/a"), _line(2, "/b"), _line(2, "/x", "somebot")]) + "\n")
    with gzip.open(f"{incoming}/access.log.2.gz", "wt") as f:
        f.write("\n".join([_line(1, "/c"), _line(3, "/INTERN/x"), "garbage"]) + "\n")

    def run(folder=incoming, checkpoint="ckpt"):
        q = start_hits_per_day(
            spark, folder, hosts, PROFILE, sink=f"{scratch}/sink", checkpoint=f"{scratch}/{checkpoint}",
            available_now=True, max_files_per_trigger=1,
        )
        q.awaitTermination()

    run()
    assert {r.dt: r.cnt for r in current_hits_per_day(spark, f"{scratch}/sink").collect()} == {
        "2024-03-01": 3, "2024-03-02": 1,
    }
    # a late file arrives after a restart: old files are not counted again
    with open(f"{incoming}/access.log", "w") as f:
        f.write(_line(1, "/late") + "\n" + _line(4, "/d") + "\n")
    run()
    want = {"2024-03-01": 4, "2024-03-02": 1, "2024-03-04": 1}
    assert {r.dt: r.cnt for r in current_hits_per_day(spark, f"{scratch}/sink").collect()} == want
    # a snapshot, then one more file: snapshot plus later log batches give the same counts
    compact_hits_per_day(spark, f"{scratch}/sink", f"{scratch}/snapshots")
    with open(f"{incoming}/access.log.0", "w") as f:
        f.write(_line(4, "/e") + "\n")
    run()
    want["2024-03-04"] = 2
    assert {r.dt: r.cnt for r in current_hits_per_day(spark, f"{scratch}/sink", f"{scratch}/snapshots").collect()} == want
    assert {r.dt: r.cnt for r in current_hits_per_day(spark, f"{scratch}/sink").collect()} == want
    # a new checkpoint counts the same files again, and another folder is added up
    run(checkpoint="second")
    os.makedirs(f"{scratch}/other")
    with open(f"{scratch}/other/access.log", "w") as f:
        f.write(_line(2, "/f") + "\n")
    run(f"{scratch}/other", "third")
    want["2024-03-02"] = 2
    assert {r.dt: r.cnt for r in current_hits_per_day(spark, f"{scratch}/sink", f"{scratch}/snapshots").collect()} == want
    assert {r.dt: r.cnt for r in current_hits_per_day(spark, f"{scratch}/sink").collect()} == want


def test_visits_are_the_same_in_any_order_of_files(spark, scratch):
    hosts = spark.createDataFrame([("192.0.2.1", "h.example.")], HOST_NAMES)
    line = '192.0.2.{c} - - [01/Mar/2024:{h:02d}:{m:02d}:00 +0100] "GET {p} HTTP/1.1" 200 5 "-" "UA"'
    files = {  # the last file joins two visits of one client and begins another earlier
        "a.log": [line.format(c=1, h=10, m=0, p="/a"), line.format(c=1, h=10, m=50, p="/b"), line.format(c=2, h=9, m=0, p="/x")],
        "b.log": [line.format(c=1, h=12, m=0, p="/a"), "junk", line.format(c=1, h=12, m=0, p="/c")],
        "c.log": [line.format(c=1, h=10, m=25, p="/late"), line.format(c=2, h=8, m=45, p="/y"), line.format(c=2, h=9, m=0, p="/z")],
    }
    found = []
    for n, order in enumerate([("a.log", "b.log", "c.log"), ("c.log", "b.log", "a.log")]):
        folder = f"{scratch}/{n}"
        os.makedirs(f"{folder}/logs")
        for name in order:  # the stream stops and starts again for every file
            with open(f"{folder}/logs/{name}", "w") as f:
                f.write("\n".join(files[name]) + "\n")
            start_visits(
                spark, f"{folder}/logs", hosts, PROFILE, f"{folder}/sink", f"{folder}/checkpoint",
                log_name=lambda path: F.substring_index(path, "/", -1), available_now=True,
            ).awaitTermination()
        rows = current_visits(spark, f"{folder}/sink").collect()
        found.append(sorted((r.ipnr[-1], (r.t_end - r.t_start) // 60, r.hits, r.pages, r.entry_path, r.exit_path) for r in rows))
    assert found[0] == found[1] == [("1", 0, 2, 2, "/a", "/c"), ("1", 50, 3, 3, "/a", "/b"), ("2", 15, 3, 3, "/y", "/z")]
    assert current_visits(spark, f"{scratch}/none").count() == 0

"""Incremental loads: skipping stored rows, late rows, ids, all-or-nothing commits.

The stored rows, lines, host names and ranges are invented for the tests.
"""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import Window

from logspark.operators import incremental as inc
from logspark.operators.parsing import parse_normalized
from logspark.plans.listings import cutoff_value, visits_since
from logspark.plans.loading import RequestStore, load_stats, rebuild_store, run_load
from logspark.profile import SiteProfile
from logspark.sources.tables import GEO_RANGES, HOST_NAMES, LOAD_HISTORY, REQUEST_LOG
from tests.conftest import lines_df

A, B, Z = "192.0.2.1", "192.0.2.2", "198.51.100.9"
PROFILE = SiteProfile.from_rows([("robot_agent", "bot", "bot")])


def line(t, addr, path, method="GET", status=200):
    hh, rest = divmod(t, 3600)
    mm, ss = divmod(rest, 60)
    return f'1970-01-01 {hh:02d}:{mm:02d}:{ss:02d} {addr} "{method} {path} HTTP/1.1" {status} 10 "-" "UA"'


BATCH = [
    line(100, A, "/a"),
    line(150, A, "/c"),
    line(150, A, "/c", status=404),
    line(200, A, "/b"),
    line(200, B, "/b"),
    line(100, A, "/a", method="HEAD"),
    line(300, A, "/d"),
    line(300, A, "/d"),
    line(310, A, "/e", method="PROPFIND"),
    line(320, Z, "/f"),
]


def stored_rows(spark):
    rows = [
        (1, 100, "G", "/a", 200, "-", 0, 0, "", "CH", "X", A, "h.example.", "UA", 10, 1),
        (2, 200, "G", "/b", 200, "-", 0, 0, "", "CH", "X", A, "h.example.", "UA", 10, 1),
    ]
    return spark.createDataFrame(rows, REQUEST_LOG)


def dims(spark):
    hosts = spark.createDataFrame([(A, "h.example.")], HOST_NAMES)
    geo = spark.createDataFrame([(3221225984, 3221226239, "CH", "CHE", "X")], GEO_RANGES)
    return hosts, geo


def new_store(spark, scratch):
    store = RequestStore(spark, scratch + "/store")
    history = spark.createDataFrame([(1, 0, 1, None)], LOAD_HISTORY)
    store.import_table(stored_rows(spark), history)
    return store


def test_new_rows_rules(spark):
    batch = inc.encoded(parse_normalized(lines_df(spark, BATCH)))
    kept = inc.new_rows(batch, stored_rows(spark), mark=200)
    assert sorted(r.line_no for r in kept.collect()) == [2, 5, 6, 7, 8, 10]
    assert sorted(r.line_no for r in inc.new_rows(batch, stored_rows(spark), mark=None).collect()) == [1, 2, 3, 4, 5, 6, 7, 8, 10]


def test_hot_key_keeps_one_old_copy(spark):
    many = [line(150, A, "/hot")] * 500 + [line(250, A, "/hot")] * 300
    batch = inc.encoded(parse_normalized(lines_df(spark, many)))
    kept = inc.new_rows(batch, stored_rows(spark), mark=200).collect()
    assert len(kept) == 301
    assert min(r.line_no for r in kept if r.t == 150) == 1


def test_assign_ids_equals_global_rank(spark):
    # wide rows, so the counting and numbering plans read different columns
    rows = [(f"f{i % 3}", i, (i * 7919) % 50, "x" * (i % 40), i * 3) for i in range(20000)]
    df = spark.createDataFrame(rows, "file string, line_no bigint, t bigint, pad string, other bigint")
    rank = Window.orderBy("t", "file", "line_no")
    want = {(r.file, r.line_no): r.id for r in df.withColumn("id", F.row_number().over(rank) + 1000).collect()}
    for _ in range(3):
        got = {(r.file, r.line_no): r.id for r in inc.assign_ids(df, 1001).select("file", "line_no", "id").collect()}
        assert got == want


def test_load_skips_stored_rows_and_recovers_late_ones(spark, scratch):
    store = new_store(spark, scratch)
    hosts, geo = dims(spark)
    clock = iter(range(1000, 2000)).__next__
    result = run_load(store, lines_df(spark, BATCH), hosts, geo, PROFILE, clock=clock)
    assert result.load_id == 2 and result.mark == 200
    assert result.stats == {
        "lines": 10, "parsed": 10, "unknown_method": 1, "stored_skipped": 2, "repeat_skipped": 1,
        "kept": 6, "late_rows": 3, "geo_misses": 1, "rows_loaded": 5, "addresses": 3, "host_hits": 1,
    }
    log = store.read_log()
    new = log.filter("load_id = 2").orderBy("id").collect()
    assert [(r.id, r.t, r.ipnr, r.path, r.method) for r in new] == [
        (3, 100, A, "/a", "H"), (4, 150, A, "/c", "G"), (5, 200, B, "/b", "G"), (6, 300, A, "/d", "G"), (7, 300, A, "/d", "G"),
    ]
    assert {r.fqn for r in new if r.ipnr == A} == {"h.example."}
    assert {r.fqn for r in new if r.ipnr == B} == {"NXDOMAIN"}
    assert {(r.gip_country, r.gip_city) for r in new} == {("CH", "X")}
    history = store.read_history().filter("load_id = 2").first()
    assert (history.max_t_at_load_start, history.t_load_start, history.t_load_end) == (200, 1000, 1001)
    window = visits_since(log, SiteProfile(), cutoff_value(store.read_history()))
    assert sorted(r.id for r in window.collect()) == [6, 7]

    again = run_load(store, lines_df(spark, BATCH), hosts, geo, PROFILE)
    assert again.stats["rows_loaded"] == 0 and again.mark == 300
    assert store.read_log().count() == 7
    assert visits_since(store.read_log(), SiteProfile(), cutoff_value(store.read_history())).count() == 0


def test_failed_load_is_invisible_and_rerun_is_clean(spark, scratch):
    store = new_store(spark, scratch)
    hosts, geo = dims(spark)
    with pytest.raises(Exception):
        run_load(store, lines_df(spark, BATCH + ["not a log line"]), hosts, geo, PROFILE)
    assert store.read_log().count() == 2
    assert store.read_history().count() == 1
    # a stop after the rows were written but before the load was recorded
    batch = inc.encoded(parse_normalized(lines_df(spark, BATCH)))
    store.append_rows(stored_rows(spark).withColumn("load_id", F.lit(2).cast("bigint")), 2, "stopped")
    assert store.read_log().count() == 2
    run_load(store, lines_df(spark, BATCH), hosts, geo, PROFILE)
    clean = new_store(spark, scratch + "/clean")
    run_load(clean, lines_df(spark, BATCH), hosts, geo, PROFILE)
    cols = [c for c in REQUEST_LOG.fieldNames()]
    assert sorted(store.read_log().select(cols).collect()) == sorted(clean.read_log().select(cols).collect())
    assert batch.count() == 9


def test_raw_load_quarantines_rejected_lines(spark, scratch):
    store = new_store(spark, scratch)
    hosts, geo = dims(spark)
    raw = [
        f'{B} - - [01/Jan/1970:00:06:40 +0100] "GET /new HTTP/1.1" 200 5 "-" "UA"',
        f'{B} - - [01/Jan/1970:00:06:40 +0100] "GET /new HTTP/1.1" 200 - "-" "UA"',
    ]
    result = run_load(store, lines_df(spark, raw), hosts, geo, PROFILE, form="raw")
    assert result.stats["rows_loaded"] == 1
    rejected = spark.read.parquet(store.rejected_path).collect()
    assert [(r.line_no, r.value) for r in rejected] == [(2, raw[1])]
    # an attempt that stopped before it was recorded leaves lines that readers don't see
    store.quarantine(lines_df(spark, raw), 3, "stopped")
    assert [(r.line_no, r.value, r.load_id) for r in store.read_rejected().collect()] == [(2, raw[1], 2)]
    assert result.stats["lines"] == 2 and result.stats["parsed"] == 1


def test_load_stats_on_empty_store(spark):
    hosts, geo = dims(spark)
    lines = lines_df(spark, BATCH)
    empty = stored_rows(spark).limit(0)
    stats = load_stats(lines, parse_normalized(lines), empty, hosts, geo, mark=None).first().asDict()
    assert stats["kept"] == 9 and stats["late_rows"] == 0 and stats["stored_skipped"] == 0


def test_retried_micro_batch_is_not_loaded_twice(spark, scratch):
    from logspark.streaming.loader import load_micro_batch

    store = new_store(spark, scratch)
    hosts, geo = dims(spark)
    raw = lines_df(spark, BATCH).select("value", "file", F.lit(0).cast("bigint").alias("_block"))
    assert load_micro_batch(store, raw, 7, "one", hosts, geo, PROFILE) is True
    assert load_micro_batch(store, raw, 7, "one", hosts, geo, PROFILE) is False
    assert store.read_history().count() == 2
    assert store.read_log().count() == 7
    more = lines_df(spark, [line(400, B, "/new")]).select("value", "file", F.lit(0).cast("bigint").alias("_block"))
    assert load_micro_batch(store, more, 7, "two", hosts, geo, PROFILE) is True  # another stream's batch 7
    assert store.read_log().count() == 8


def test_archive_stream_loads_each_new_file_once(spark, scratch):
    import os

    from logspark.streaming.loader import start_archive_loader

    store = new_store(spark, scratch)
    hosts, geo = dims(spark)
    os.makedirs(f"{scratch}/incoming")
    with open(f"{scratch}/incoming/a.log", "w") as f:
        f.write("\n".join(BATCH) + "\n")

    def run(checkpoint="ckpt"):
        q = start_archive_loader(spark, f"{scratch}/incoming", store, hosts, geo, PROFILE, checkpoint=f"{scratch}/{checkpoint}", available_now=True)
        q.awaitTermination()

    run()
    assert store.read_log().count() == 7
    with open(f"{scratch}/incoming/b.log", "w") as f:
        f.write(line(400, B, "/new") + "\n")
    run()
    assert store.read_log().count() == 8
    assert store.read_history().count() == 3
    with open(f"{scratch}/incoming/c.log", "w") as f:
        f.write(line(500, B, "/newer") + "\n")
    run("new-checkpoint")  # reads all files again and finds one new row
    assert store.read_log().count() == 9


def _brute_force_new_rows(batch, stored_keys, mark):
    """Row-by-row statement of the skip rule, as a single-threaded loader would apply it."""
    kept, seen_old = [], set()
    for file, line_no, t, ipnr, path, method in sorted(batch, key=lambda r: (r[0], r[1])):
        key = (t, ipnr, path, method)
        if mark is None or t > mark:
            kept.append((file, line_no))
        elif key not in stored_keys and key not in seen_old:
            seen_old.add(key)
            kept.append((file, line_no))
    return sorted(kept)


def test_new_rows_equals_brute_force(spark):
    import random

    from hypothesis import given, settings
    from hypothesis import strategies as st

    @settings(max_examples=4, deadline=None)
    @given(st.integers(0, 10_000), st.sampled_from([None, 5, 12]))
    def check(seed, mark):
        rnd = random.Random(seed)
        # a few keys repeat many times, as a hot client would
        batch = [
            (f"f{rnd.randint(0, 2)}", i, rnd.randint(0, 20), rnd.choice([A, B, A]), rnd.choice(["/a", "/b"]), rnd.choice("GGGH"))
            for i in range(400)
        ]
        stored = [(i, t, m, p, 200, "-", 0, 0, "", "CH", "X", ip, "h.", "UA", 1, 1)
                  for i, (t, ip, p, m) in enumerate({(r[2], r[3], r[4], r[5]) for r in batch if rnd.random() < 0.3})]
        bdf = spark.createDataFrame(batch, "file string, line_no bigint, t bigint, ipnr string, path string, method string")
        sdf = spark.createDataFrame(stored, REQUEST_LOG) if stored else stored_rows(spark).limit(0)
        days = inc.old_side_days(bdf, mark) if mark is not None else None
        got = sorted((r.file, r.line_no) for r in inc.new_rows(bdf, sdf, mark, days).collect())
        want = _brute_force_new_rows(batch, {(r[1], r[11], r[3], r[2]) for r in stored}, mark)
        assert got == want

    check()


def kept_logs(spark):
    legacy = [line(50, A, "/old").replace(" " + A, f" [h] {A}"), line(50, A, "/old").replace(" " + A, f" [] {A}"), line(50, A, "/old"), line(90, A, "/x")]
    raw = [
        f'{B} - - [01/Jan/1970:00:06:40 +0100] "GET /new HTTP/1.1" 200 5 "-" "UA"',
        f'{A} - - [01/Jan/1970:00:01:30 +0100] "GET /x HTTP/1.1" 200 5 "-" "UA"',
        "broken",
    ]
    return [
        ("legacy", lines_df(spark, legacy, "old.log")),
        ("archive", lines_df(spark, BATCH + ["bad line"], "april.log")),
        ("raw", lines_df(spark, raw)),
    ]


def test_rebuild_goes_on_after_a_stop(spark, scratch, monkeypatch):
    hosts, geo = dims(spark)
    whole = RequestStore(spark, scratch + "/whole")
    rebuild_store(whole, kept_logs(spark), hosts, geo, PROFILE)
    rows = sorted(map(tuple, whole.read_log(with_day=False).collect()))
    assert [(r[0], r[1], r[3], r[15]) for r in rows] == [
        (1, 50, "/old", 1), (2, 50, "/old", 1), (3, 90, "/x", 1),
        # all but the repeats stay, as every time is above the mark of 90
        (4, 100, "/a", 2), (5, 100, "/a", 2), (6, 150, "/c", 2), (7, 150, "/c", 2), (8, 200, "/b", 2), (9, 200, "/b", 2),
        (10, 300, "/d", 2), (11, 300, "/d", 2), (12, 400, "/new", 3),
    ]
    assert [(r.load_id, r.max_t_at_load_start) for r in whole.read_history().orderBy("load_id").collect()] == [(1, None), (2, 90), (3, 300)]
    bad = [(r.file, r.line_no, r.value) for r in whole.read_rejected().orderBy("load_id").collect()]
    assert bad == [("old.log", 2, kept_logs(spark)[0][1].collect()[1].value), ("april.log", 11, "bad line"), ("access.log", 3, "broken")]

    stopped = RequestStore(spark, scratch + "/stopped")
    record, left = RequestStore.record_load, iter([False, True, False, False])

    def record_or_stop(self, *args):
        if next(left):
            raise KeyboardInterrupt
        record(self, *args)

    monkeypatch.setattr(RequestStore, "record_load", record_or_stop)
    with pytest.raises(KeyboardInterrupt):  # the rows of the second load are written, but not recorded
        rebuild_store(stopped, kept_logs(spark), hosts, geo, PROFILE)
    assert stopped.read_log().count() == 3
    rebuild_store(stopped, kept_logs(spark), hosts, geo, PROFILE)
    assert sorted(map(tuple, stopped.read_log(with_day=False).collect())) == rows
    rebuild_store(stopped, kept_logs(spark), hosts, geo, PROFILE)  # nothing is left to do
    assert stopped.read_history().count() == 3
    with pytest.raises(RuntimeError):
        rebuild_store(new_store(spark, scratch), kept_logs(spark), hosts, geo, PROFILE)


def test_only_archives_load_strictly(spark, scratch):
    for form, strict in (("raw", True), ("other", None)):
        with pytest.raises(ValueError):
            run_load(new_store(spark, f"{scratch}/{form}"), lines_df(spark, BATCH), *dims(spark), PROFILE, form=form, strict=strict)

"""Schema migrations and backfills. Rows are invented for the tests."""

from logspark.plans import migrations as mig
from logspark.plans.reports import type_profile
from logspark.sources.tables import GEO_RANGES, HOST_NAMES, LEGACY_LOG, REQUEST_LOG

T_CASES = {
    "1704069128": 1704069128,
    "1704069128.0": 1704069128,
    " 42 ": 42,
    "+7": 7,
    "-12.7": -12,
    "123.": 123,
    "-": None,
    "": None,
    "2024-01-01 10:00:00": None,
    "99999999999999999999": None,
    ".5": None,
    None: None,
}


def legacy_rows(spark):
    rows = [(i + 1, t, "G", "/p", 200, "-", 0, "", "192.0.2.1", "UA", t) for i, t in enumerate(T_CASES)]
    return spark.createDataFrame(rows, LEGACY_LOG)


def test_conform_types_keeps_every_row(spark):
    out = mig.migrate_conform_types(legacy_rows(spark)).orderBy("id").collect()
    assert [(r.t, r.size) for r in out] == [(v, v) for v in T_CASES.values()]


def test_type_profile(spark):
    got = {r.kind: r.cnt for r in type_profile(legacy_rows(spark)).collect()}
    assert got == {"integer": 2, "null": 1, "text": 9}


def test_add_fqn_loses_unmatched_rows_and_reconciles(spark):
    legacy = legacy_rows(spark)
    hosts = spark.createDataFrame([("192.0.2.1", "h.example.")], HOST_NAMES)
    after = mig.migrate_add_fqn(legacy, hosts)
    assert after.count() == len(T_CASES)
    other = spark.createDataFrame([("192.0.2.9", "x.example.")], HOST_NAMES)
    r = mig.reconcile_counts(legacy, mig.migrate_add_fqn(legacy, other)).first()
    assert (r.rows_before, r.rows_after, r.lost) == (len(T_CASES), 0, len(T_CASES))


def test_backfill_geo_keeps_misses(spark, scratch):
    rows = [
        (1, 1, "G", "/", 200, "-", 0, 0, "", "??", "?" * 18, "192.0.2.1", "NXDOMAIN", "UA", 1, 1),
        (2, 1, "G", "/", 200, "-", 0, 0, "", "DE", None, "10.0.0.1", "NXDOMAIN", "UA", 1, 1),
        (3, 1, "G", "/", 200, "-", 0, 0, "", "CH", "X", "300.0.0.1", "NXDOMAIN", "UA", 1, 1),
        (4, 1, "G", "/", 200, "-", 0, 0, "", "CH", "X", "192.0.2.1", "NXDOMAIN", "UA", 1, 1),
    ]
    log = spark.createDataFrame(rows, REQUEST_LOG)
    geo = spark.createDataFrame([(3221225984, 3221226239, "CH", "CHE", "X")], GEO_RANGES)
    out = {r.id: (r.gip_country, r.gip_city) for r in mig.backfill_geo(log, geo).collect()}
    assert out == {1: ("CH", "X"), 2: (None, None), 3: (None, None), 4: ("CH", "X")}
    changes = sorted(r.id for r in mig.geo_changes(log, geo).collect())
    assert changes == [1, 2, 3]
    mig.write_new(mig.backfill_geo(log, geo), scratch + "/backfilled")
    assert spark.read.parquet(scratch + "/backfilled").count() == 4
    placeholders = mig.migrate_add_geo_columns(log).select("gip_country", "gip_city").distinct().collect()
    assert [tuple(r) for r in placeholders] == [("??", "?" * 18)]


def test_all_schema_changes_at_once(spark, scratch):
    named, unnamed = "192.0.2.1", "10.0.0.1"
    rows = [(i + 1, t, "G", "/p.css", 200, "-", 0, "", named, "UA", t) for i, t in enumerate(T_CASES)]
    rows += [
        (20, "5", "G", "/a", 200, None, 1, None, unnamed, None, None),
        (21, "5", None, "/a", 200, "-", 0, "", named, "UA", "1"),
        (22, "5", "G", "/a", 200, None, 1, None, "300.0.0.1", None, None),
        (23, "5", "G", "/a", 200, None, 1, None, "300.0.0.1", None, None),
    ]
    hosts = spark.createDataFrame([(named, "h.example."), ("300.0.0.1", "NXDOMAIN"), ("1.1.1.1", "x.")], HOST_NAMES)
    geo = spark.createDataFrame([(3221225984, 3221226239, "CH", "CHE", "X")], GEO_RANGES)
    counts = mig.migrate_to_current_schema(spark.createDataFrame(rows, LEGACY_LOG), hosts, geo, f"{scratch}/new")
    whole = [(i + 1, t) for i, t in enumerate(T_CASES.values()) if t is not None]
    found = sorted(map(tuple, mig.read_migrated(spark, f"{scratch}/new").collect()))
    assert found == [(i, t, "G", "/p.css", 200, "-", 1, 0, "", "CH", "X", named, "h.example.", "UA", t) for i, t in whole] + [
        (i, 5, "G", "/a", 200, None, 0, 1, None, None, None, "300.0.0.1", "NXDOMAIN", None, None) for i in (22, 23)
    ]
    incomplete = sorted(map(tuple, mig.read_migrated(spark, f"{scratch}/new", mig.INCOMPLETE).collect()))
    assert incomplete == [r for r in rows if r[0] == 21 or (r[0] < 20 and T_CASES[r[1]] is None)]
    assert [r.id for r in mig.read_migrated(spark, f"{scratch}/new", mig.UNNAMED).collect()] == [20]
    assert counts == {
        "rows": 16, "current": 8, "unnamed": 1, "incomplete": 7, "time_integer": 6, "time_text": 9, "time_null": 1,
        "requisite_0": 4, "requisite_1": 12,
    }

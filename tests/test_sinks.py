"""Writers of monthly archives, per-file text and lists. Lines are invented for the tests."""

from pyspark.sql import functions as F

from logspark.sources.sinks import read_monthly_archive, write_lines_per_file, write_monthly_archive
from logspark.sources.textfiles import read_log_files


def test_monthly_archive_replaces_the_lines_of_a_file_only(spark, scratch):
    rows = [("a.log", i, "2024-03" if i < 50 else "2024-04", f"line {i}") for i in range(100)]
    df = spark.createDataFrame(rows, "file string, line_no bigint, month string, value string")
    write_monthly_archive(df, scratch + "/archive")
    late = [("b.log", 1, "2024-03", "late line"), ("b.log", 2, "2024-04", "next line")]
    for _ in range(2):  # archiving a file again does not double its lines
        again = spark.createDataFrame(late, "file string, line_no bigint, month string, value string")
        write_monthly_archive(again, scratch + "/archive")
    got = read_monthly_archive(spark, scratch + "/archive")
    march = [r.value for r in got.filter("month = '2024-03'").collect()]
    april = [r.value for r in got.filter("month = '2024-04'").collect()]
    assert sorted(march) == sorted([*(f"line {i}" for i in range(50)), "late line"])
    assert sorted(april) == sorted([*(f"line {i}" for i in range(50, 100)), "next line"])


def test_lines_per_file_keep_order(spark, scratch):
    rows = [(f"f{i % 2}.log", i // 2 + 1, f"{i % 2}:{i // 2:05d}") for i in range(4000)]
    df = spark.createDataFrame(rows, "file string, line_no bigint, value string")
    write_lines_per_file(df, scratch + "/out")
    back = read_log_files(spark, scratch + "/out")
    # a source file may span several part files: their name order is the line order
    per_file = {}
    parts = back.select(
        F.regexp_extract("file", r"file=([^/]+)/", 1).alias("f"),
        F.regexp_extract("file", r"[^/]+$", 0).alias("part"),
        "line_no",
        "value",
    )
    for r in parts.collect():
        per_file.setdefault(r.f, []).append((r.part, r.line_no, r.value))
    assert set(per_file) == {"f0.log", "f1.log"}
    for name, got in per_file.items():
        values = [v for _, _, v in sorted(got)]
        assert values == sorted(values) and len(values) == 2000

"""Time text and epoch arithmetic do not depend on the session time zone."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from logspark.functions.times import epoch_from_fields, utc_date_text, utc_datetime_text, utc_time_text

SAMPLES = [0, 1, 86399, 86400, 951782400, 1711846800, 1711850399, 1711850400, 1729990800, 1713920400, -1, -86401]


@pytest.mark.parametrize("zone", ["UTC", "Europe/Zurich", "America/Los_Angeles", "Asia/Kolkata"])
def test_text_is_utc_whatever_the_session_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(t,) for t in SAMPLES], "t bigint")
        got = df.select("t", utc_datetime_text(F.col("t")).alias("a"), utc_date_text(F.col("t")).alias("d"), utc_time_text(F.col("t")).alias("h")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    epoch = dt.datetime(1970, 1, 1)
    for r in got:
        want = epoch + dt.timedelta(seconds=r.t)
        assert r.a == want.strftime("%Y-%m-%d %H:%M:%S")
        assert r.d == want.strftime("%Y-%m-%d") and r.h == want.strftime("%H:%M:%S")


def test_epoch_from_fields_matches_calendar(spark):
    cases = [
        (2024, 2, 29, 23, 59, 59), (2023, 2, 29, 0, 0, 0), (2000, 2, 29, 12, 0, 0), (1900, 2, 29, 12, 0, 0),
        (2024, 4, 31, 0, 0, 0), (2024, 13, 1, 0, 0, 0), (2024, 0, 1, 0, 0, 0), (2024, 1, 0, 0, 0, 0),
        (2024, 3, 31, 2, 30, 0), (1969, 12, 31, 23, 59, 59), (9999, 12, 31, 23, 59, 59), (2024, 1, 1, 24, 0, 0),
        (2024, 1, 1, 0, 60, 0), (2024, 1, 1, 0, 0, 60),
    ]
    df = spark.createDataFrame(cases, "y int, m int, d int, h int, mi int, s int")
    got = [r.t for r in df.select(epoch_from_fields(*[F.col(c) for c in df.columns]).alias("t")).collect()]
    want = []
    for y, m, d, h, mi, s in cases:
        try:
            want.append(int((dt.datetime(y, m, d, h, mi, s) - dt.datetime(1970, 1, 1)).total_seconds()))
        except ValueError:
            want.append(None)
    assert got == want


def test_missing_time_has_no_text(spark):
    from logspark.functions.times import utc_datetime_text, utc_time_text

    row = spark.range(1).select(F.lit(None).cast("bigint").alias("t")).select(utc_time_text(F.col("t")), utc_datetime_text(F.col("t")))
    assert tuple(row.first()) == (None, None)

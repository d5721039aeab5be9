"""Epoch-second arithmetic that does not depend on the session time zone.

Stored times are wall-clock seconds counted as if UTC. The reports render them as
``yyyy-MM-dd`` and ``HH:mm:ss`` text. Deriving the day with ``date_from_unix_date`` and
the time of day with integer arithmetic keeps the result identical whatever
``spark.sql.session.timeZone`` the caller's session uses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def utc_date(t: Column) -> Column:
    """DATE of epoch seconds ``t`` read as UTC."""
    return F.date_from_unix_date(F.floor(t / SECONDS_PER_DAY).cast("int"))


def utc_date_text(t: Column) -> Column:
    """``yyyy-MM-dd`` of epoch seconds read as UTC; NULL stays NULL."""
    return F.date_format(utc_date(t), "yyyy-MM-dd")


def utc_time_text(t: Column) -> Column:
    """``HH:mm:ss`` of epoch seconds read as UTC; NULL stays NULL."""
    sod = F.pmod(t, F.lit(SECONDS_PER_DAY))
    text = F.format_string("%02d:%02d:%02d", F.floor(sod / 3600), F.floor(sod / 60) % 60, sod % 60)
    return F.when(t.isNotNull(), text)


def utc_datetime_text(t: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` of epoch seconds read as UTC; NULL stays NULL."""
    return F.concat(utc_date_text(t), F.lit(" "), utc_time_text(t))


def days_from_civil(year: Column, month: Column, day: Column) -> Column:
    """Days since 1970-01-01 of a proleptic Gregorian date, by integer arithmetic.

    The era-based day count is exact for every year and needs no date object, so it
    stays a few integer operations inside generated code.
    """
    y = year - F.when(month <= 2, 1).otherwise(0)
    era = F.floor(y / 400)
    yoe = y - era * 400
    shifted = F.when(month > 2, month - 3).otherwise(month + 9)
    doy = F.floor((shifted * 153 + 2) / 5) + day - 1
    doe = yoe * 365 + F.floor(yoe / 4) - F.floor(yoe / 100) + doy
    return era * 146097 + doe - 719468


def days_in_month(year: Column, month: Column) -> Column:
    leap = (((year % 4) == 0) & ((year % 100) != 0)) | ((year % 400) == 0)
    return (
        F.when(month == 2, F.when(leap, 29).otherwise(28))
        .when(month.isin(4, 6, 9, 11), 30)
        .otherwise(31)
    )


def epoch_from_fields(
    year: Column, month: Column, day: Column, hour: Column, minute: Column, second: Column
) -> Column:
    """Epoch seconds of a wall-clock date-time read as UTC, or NULL when impossible.

    Arguments are integer columns. A date that does not exist (30 February, month 13) or a
    time outside 00:00:00-23:59:59 gives NULL instead of rolling over.
    """
    valid = (
        month.between(1, 12)
        & (day >= 1)
        & (day <= days_in_month(year, month))
        & hour.between(0, 23)
        & minute.between(0, 59)
        & second.between(0, 59)
    )
    epoch = (
        days_from_civil(year, month, day).cast("bigint") * SECONDS_PER_DAY
        + hour.cast("bigint") * 3600
        + minute.cast("bigint") * 60
        + second.cast("bigint")
    )
    return F.when(valid, epoch)

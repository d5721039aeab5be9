"""Properties of the reports: equal totals, independence from partitioning."""

import os

import pytest
from pyspark.sql import functions as F

from logspark.plans import reports
from logspark.sources.tables import Tables

START = 1713920400 - 90 * 86400


@pytest.fixture(scope="module")
def tables(spark):
    return Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


def rows(df):
    """Rows in a canonical order that tolerates NULLs."""
    return sorted(map(tuple, df.collect()), key=repr)


def total(df):
    return df.agg(F.sum("cnt")).first()[0]


def test_report_totals_agree(tables):
    log, profile = tables.request_log, tables.profile()
    totals = {
        fn.__name__: total(fn(log, profile, START))
        for fn in (reports.hits_per_day, reports.hits_per_path, reports.hits_per_client, reports.hits_per_country)
    }
    assert len(set(totals.values())) == 1 and list(totals.values())[0] > 0, totals


def test_results_do_not_depend_on_partitioning(spark, tables):
    log, profile = tables.request_log, tables.profile()
    old = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts, split in ((1, 1), (16, 7), (3, 13)):
            spark.conf.set("spark.sql.shuffle.partitions", str(parts))
            spread = log.repartition(split)
            results.append(
                (
                    rows(reports.hits_per_client(spread, profile, START)),
                    rows(reports.rogue_clients(spread)),
                    rows(reports.duplicate_requests(spread)),
                )
            )
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert results[0] == results[1] == results[2]

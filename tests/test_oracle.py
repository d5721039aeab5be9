"""Every job with reference SQL returns the same rows as DuckDB running that SQL.

Runs over the smallest bundled table folder and, when present, the folder of odd rows
(NULLs, repeated rows and repeated keys).
"""

import math
import os
from collections import Counter

import duckdb
import pytest

from logspark.plans import queries
from logspark.plans.oracle import reference_sql
from logspark.sources.tables import SCHEMAS

SQL = reference_sql()


def _folders():
    root = os.environ["TEST_DATA_DIR"]
    out = [os.path.join(root, "sf0.001")]
    if os.path.isdir(os.path.join(root, "odd")):
        out.append(os.path.join(root, "odd"))
    return out


def _norm(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    return v.item() if hasattr(v, "item") else v


@pytest.fixture(scope="module", params=_folders())
def folder_and_db(request):
    folder = request.param
    con = duckdb.connect()
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return folder, con


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, folder_and_db, name):
    folder, con = folder_and_db
    df = getattr(queries, name)(spark, folder)
    got = Counter(tuple(_norm(x) for x in r) for r in df.collect())
    res = con.execute(SQL[name])
    assert df.columns == [c[0] for c in res.description]
    want = Counter(tuple(_norm(x) for x in r) for r in res.fetchall())
    assert got == want

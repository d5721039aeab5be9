"""Physical plans: no Python in the hot path, no nested-loop joins, pruned scans."""

import contextlib
import inspect
import io
import os

import pytest

from logspark.operators.filters import window_start
from logspark.plans import queries
from logspark.plans.loading import RequestStore
from logspark.sources.tables import Tables

JOB_NAMES = sorted(
    n for n, f in inspect.getmembers(queries, inspect.isfunction) if f.__module__ == queries.__name__ and not n.startswith("_")
)
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
LOOP_JOINS = ("BroadcastNestedLoopJoin", "CartesianProduct")


def plan_text(df, mode="formatted"):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.mark.parametrize("name", JOB_NAMES)
def test_no_python_and_no_loop_join(spark, folder, name):
    text = plan_text(getattr(queries, name)(spark, folder))
    assert not any(node in text for node in PYTHON_NODES), name
    assert not any(node in text for node in LOOP_JOINS), name


def test_location_lookup_is_a_hash_join_on_the_block(spark, folder):
    text = plan_text(queries.locate_requests(spark, folder))
    assert "BroadcastHashJoin" in text and "_g_block" in text


def test_report_scan_is_pruned_and_filtered(spark, folder):
    text = plan_text(queries.hits_per_path(spark, folder))
    scan = text[text.index("Scan parquet"):]
    read_schema = [line for line in scan.splitlines() if line.startswith("ReadSchema")][0]
    assert "size" not in read_schema and "gip_city" not in read_schema and "id:" not in read_schema
    pushed = [line for line in scan.splitlines() if line.startswith("PushedFilters")][0]
    assert "GreaterThan(t," in pushed


def test_store_reports_prune_days(spark, folder, scratch):
    t = Tables(spark, folder)
    store = RequestStore(spark, scratch + "/store")
    store.import_table(t.request_log, t.load_history)
    from logspark.plans.reports import hits_per_path

    text = plan_text(hits_per_path(store.read_log(), t.profile(), window_start(1713920400, 3)))
    assert "PartitionFilters" in text and "dt#" in text.split("PartitionFilters")[1].splitlines()[0]
    rows_store = sorted(map(tuple, hits_per_path(store.read_log(), t.profile(), window_start(1713920400, 3)).collect()))
    rows_flat = sorted(map(tuple, hits_per_path(t.request_log, t.profile(), window_start(1713920400, 3)).collect()))
    assert rows_store == rows_flat

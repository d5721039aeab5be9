"""Reference SQL of the named jobs, for checking them against an independent engine.

Each ``sql/NAME.sql`` file states in plain SQL (DuckDB dialect, tables as views under
their names) what the job of the same name in :mod:`logspark.plans.queries` returns with
its default parameters. The test suite runs both and compares the rows.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Job name -> reference SQL text."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}

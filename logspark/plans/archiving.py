"""Jobs that turn fetched raw log files into the monthly archive and the resolver list."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from logspark.operators.lookups import unresolved_addresses
from logspark.operators.parsing import normalize_or_keep, parse_combined, upgrade_legacy
from logspark.session import materialize
from logspark.sources.sinks import write_address_list, write_lines_per_file, write_monthly_archive, write_quarantine
from logspark.sources.textfiles import read_log_files


def archive_raw_logs(
    spark: SparkSession,
    paths: str | Sequence[str],
    archive_dest: str,
    quarantine_dest: str,
    compression: str | None = None,
) -> str:
    """Reads every rotated raw log file (plain or gzip) under ``paths``, writes accepted
    lines in the normalised form as one archive per month and quarantines rejected lines.
    Returns the archive version."""
    return archive_lines(read_log_files(spark, paths), archive_dest, quarantine_dest, compression)


def archive_lines(lines: DataFrame, archive_dest: str, quarantine_dest: str, compression: str | None = None) -> str:
    """Archives raw lines (``file, line_no, value``) by month; each is parsed once.

    The new version replaces what the archive held of the same files. Rejected lines go to
    ``quarantine_dest`` with their file and line number. Returns the version.
    """
    judged = materialize(normalize_or_keep(lines))
    write_quarantine(judged.filter("month IS NULL"), quarantine_dest)
    return write_monthly_archive(judged, archive_dest, compression)


def upgrade_legacy_archive(spark: SparkSession, paths: str | Sequence[str], dest: str) -> None:
    """Rewrites oldest-format archive files in the normalised form, one folder per file."""
    write_lines_per_file(upgrade_legacy(read_log_files(spark, paths)), dest)


def resolver_worklist(lines: DataFrame, hosts: DataFrame, dest: str) -> None:
    """Writes the addresses of a raw batch that the host-name table does not know yet."""
    write_address_list(unresolved_addresses(parse_combined(lines), hosts), dest)

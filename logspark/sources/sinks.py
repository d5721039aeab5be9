"""Writers for log text and small result lists.

None of these writers overwrites or deletes anything. In a monthly archive the lines of a log
file are replaced by writing a newer version next to the old one; readers take the newest
complete version of every file, whichever months its lines belong to.
Text is written in line order: rows are range-partitioned on the order, so a big month or
file is spread over many tasks, and part files of one folder read in name order give the
lines in order.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


#: Where an archive lists the files of each complete version; not read as text.
_VERSIONS = "_versions"


def new_version() -> str:
    """A version name that sorts by creation time."""
    return f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def _ordered(df: DataFrame, keys: list[str]) -> DataFrame:
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)


def write_monthly_archive(lines: DataFrame, dest: str, compression: str | None = None) -> str:
    """Writes normalised lines (``file, line_no, month, value``) as one archive per month.

    Lines with a NULL month are not archived, but their file counts as archived: the version
    written replaces earlier lines of all files in ``lines``, even of one that has none left. It
    becomes visible when all of it is written. Returns the version.
    """
    version = new_version()
    archived = _ordered(lines.filter("month IS NOT NULL"), ["month", "file", "line_no"])
    out = archived.select("month", F.lit(version).alias("version"), "file", "value")
    writer = out.write.mode("append").option("lineSep", "\n").partitionBy("month", "version", "file")
    if compression:
        writer = writer.option("compression", compression)
    writer.text(dest)
    files = lines.select("file").distinct().withColumn("version", F.lit(version))
    files.write.mode("append").parquet(f"{dest}/{_VERSIONS}")
    return version


def read_monthly_archive(spark: SparkSession, dest: str) -> DataFrame:
    """The newest version of every file's lines: ``month, value`` rows."""
    # a carriage return is part of a line
    reader = spark.read.option("lineSep", "\n").schema("value string, month string, version string, file string")
    lines = reader.text(dest)
    versions = spark.read.schema("file string, version string").parquet(f"{dest}/{_VERSIONS}")
    newest = versions.groupBy("file").agg(F.max("version").alias("version"))
    return lines.join(newest, ["file", "version"]).select("month", "value")


def write_lines_per_file(lines: DataFrame, dest: str, compression: str | None = None) -> None:
    """Writes ``file, line_no, value`` rows as text, one folder per source file, in line order."""
    out = _ordered(lines, ["file", "line_no"]).select("file", "value")
    writer = out.write.mode("errorifexists").option("lineSep", "\n").partitionBy("file")
    if compression:
        writer = writer.option("compression", compression)
    writer.text(dest)


def write_quarantine(rejected: DataFrame, dest: str) -> None:
    """Keeps rejected lines with their file and line number for review."""
    rejected.select("file", "line_no", "value").write.mode("errorifexists").parquet(dest)


def write_address_list(addresses: DataFrame, dest: str) -> None:
    """Writes the addresses still waiting for a reverse-DNS lookup, busiest first per part."""
    addresses.select("ipnr", "hits").sortWithinPartitions(F.col("hits").desc()).write.mode("errorifexists").csv(
        dest, header=True
    )


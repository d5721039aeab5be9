"""Log files as ``file, line_no, value`` rows.

Rotated server logs arrive as plain or gzip text files. Spark's text source splits plain
files into blocks read by separate tasks, but it has no line index. Line numbers are
rebuilt without a global sort: each row gets its position inside its task
(``monotonically_increasing_id``), each (file, block) gets its first position and row count,
and a running sum of block sizes per file (a table with one row per block) turns the
in-block position into the line number. A gzip file is one block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_log_files(spark: SparkSession, paths: str | Sequence[str], recursive: bool = True) -> DataFrame:
    """Lines of every log file under ``paths`` with the file path and a 1-based line number."""
    if isinstance(paths, str):
        paths = [paths]
    raw = (
        spark.read.option("lineSep", "\n")
        .option("recursiveFileLookup", str(recursive).lower())
        .text(list(paths))
        .select(
            "value",
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("_block"),
        )
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    return number_lines(raw)


def number_lines(raw: DataFrame) -> DataFrame:
    """Adds ``line_no`` to rows that carry ``file``, ``_block`` and an in-task ``_pos``."""
    blocks = raw.groupBy("file", "_block").agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_rows")
    )
    per_file = Window.partitionBy("file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.withColumn("_before", F.coalesce(F.sum("_rows").over(per_file), F.lit(0)))
    # one row per input split; Spark picks the join from the size of that table
    numbered = raw.join(offsets.drop("_rows"), ["file", "_block"])
    return numbered.select(
        "file",
        (F.col("_before") + F.col("_pos") - F.col("_first") + 1).alias("line_no"),
        "value",
    )

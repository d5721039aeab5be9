"""Human hits per day, maintained continuously from raw combined-format log files.

Every micro-batch parses its lines, attaches host names (a stream-static join with the
host-name table), classifies the requests and adds them to a per-day count. The count
state keeps every day, with no watermark, because late lines have no age limit and must
still count on their own day; one state row per calendar day stays small.

Results go to an append-only change log partitioned by stream and batch: each micro-batch
appends the days it changed. Running counts only grow, so readers take the largest count per
day and source folder, and add up the folders (:func:`current_hits_per_day`). A retried batch
or a stream that reads the same folder again with a new checkpoint therefore counts nothing
twice, and streams over different folders can share a log.
:func:`compact_hits_per_day` folds the log into a snapshot; readers then read the snapshot
and only the log partitions of later batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logspark.functions.times import utc_date_text
from logspark.operators.classify import classify
from logspark.operators.filters import human_condition
from logspark.operators.incremental import encoded
from logspark.operators.lookups import with_hostname
from logspark.operators.parsing import parse_combined
from logspark.profile import SiteProfile
from logspark.session import path_exists
from logspark.sources.sinks import new_version


def raw_line_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming ``file, line_no, value`` rows of the log files under ``source``.

    ``line_no`` is NULL: a streaming scan has no line index, and counting needs none.
    """
    reader = spark.readStream.format("text").option("lineSep", "\n").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    lines = reader.load(source)
    return lines.select(
        F.col("_metadata.file_path").alias("file"), F.lit(None).cast("bigint").alias("line_no"), "value"
    )


def human_hits_per_day(lines: DataFrame, hosts: DataFrame, profile: SiteProfile) -> DataFrame:
    """Running count of human requests per UTC day over a stream of raw lines."""
    rows = encoded(parse_combined(lines))
    rows = classify(with_hostname(rows, hosts), profile).filter(human_condition(profile))
    return rows.groupBy(utc_date_text(F.col("t")).alias("dt")).agg(F.count(F.lit(1)).alias("cnt"))


def start_hits_per_day(
    spark: SparkSession,
    source: str,
    hosts: DataFrame,
    profile: SiteProfile,
    sink: str,
    checkpoint: str,
    available_now: bool = False,
    processing_time: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Starts the per-day count over the files under ``source``; changes go to ``sink``."""
    counts = human_hits_per_day(raw_line_stream(spark, source, max_files_per_trigger), hosts, profile)

    def append_changes(batch: DataFrame, batch_id: int) -> None:
        changes = batch.select(
            "dt", "cnt", F.lit(source).alias("source"), F.lit(stream_id(batch)).alias("stream"),
            F.lit(batch_id).cast("bigint").alias("batch_id"),
        )
        changes.write.mode("append").partitionBy("stream", "batch_id").parquet(sink)

    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(
        append_changes
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


_CHANGES = "dt string, cnt bigint, source string, stream string, batch_id bigint"


def stream_id(batch: DataFrame) -> str:
    """The id of the stream that a micro-batch belongs to, as kept in its checkpoint."""
    return batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")


def _fold(changes: DataFrame) -> DataFrame:
    return changes.groupBy("dt", "source", "stream").agg(F.max("cnt").alias("cnt"), F.max("batch_id").alias("batch_id"))


def _latest_snapshot(spark: SparkSession, snapshots: str | None) -> DataFrame | None:
    if not snapshots or not path_exists(spark, snapshots):
        return None
    versions = spark.read.schema(_CHANGES + ", version string").parquet(snapshots)
    newest = versions.agg(F.max("version").alias("v")).first()["v"]
    return versions.filter(F.col("version") == F.lit(newest)).drop("version")


def current_hits_per_day(spark: SparkSession, sink: str, snapshots: str | None = None) -> DataFrame:
    """Latest count per day from the change log written by :func:`start_hits_per_day`,
    starting from the newest snapshot in ``snapshots`` when there is one."""
    changes = spark.read.schema(_CHANGES).parquet(sink)
    snapshot = _latest_snapshot(spark, snapshots)
    if snapshot is not None:
        # partition pruning: only log folders of later batches are read
        for seen in snapshot.groupBy("stream").agg(F.max("batch_id").alias("upto")).collect():
            changes = changes.filter((F.col("stream") != seen["stream"]) | (F.col("batch_id") > seen["upto"]))
        changes = snapshot.unionByName(changes)
    return changes.groupBy("dt", "source").agg(F.max("cnt").alias("cnt")).groupBy("dt").agg(F.sum("cnt").alias("cnt"))


def compact_hits_per_day(spark: SparkSession, sink: str, snapshots: str) -> str:
    """Folds the change log (and the previous snapshot) into a new snapshot version."""
    version = new_version()
    changes = spark.read.schema(_CHANGES).parquet(sink)
    snapshot = _latest_snapshot(spark, snapshots)
    if snapshot is not None:
        changes = snapshot.unionByName(changes)
    _fold(changes).withColumn("version", F.lit(version)).write.mode("append").partitionBy("version").parquet(snapshots)
    return version

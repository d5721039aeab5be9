"""Visits kept up to date while raw log files arrive, late lines included.

A late line may lengthen a visit, change its first or last page, or join two visits, however old
they are. So no visit is ever final, and the stream keeps no open visits as state: every
micro-batch appends the parts of visits that its own lines make up, already summed per client and
page, and :func:`current_visits` puts all parts together. The order in which files arrive and the
way they are split into batches therefore make no difference.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from logspark.operators.classify import classify
from logspark.operators.filters import human_condition
from logspark.operators.incremental import encoded
from logspark.operators.lookups import with_hostname
from logspark.operators.parsing import parse_combined
from logspark.plans.visits import VISIT_GAP, visit_parts, visits_from_parts
from logspark.profile import SiteProfile
from logspark.session import path_exists
from logspark.sources.textfiles import number_lines
from logspark.streaming.hits import stream_id

#: What puts a client's rows in order: time, then log, file and line.
ORDER = ["t", "log", "file", "line_no"]
_PLACE = "t: bigint, log: string, file: string, line_no: bigint, path: string"
_PARTS = (
    f"ipnr string, slice bigint, piece bigint, path string, hits bigint, first struct<{_PLACE}, referrer: string>, "
    f"last struct<{_PLACE}>, stream string, batch_id bigint, attempt string"
)
_COMMITS = "stream string, batch_id bigint, attempt string"


def page_views(lines: DataFrame, hosts: DataFrame, profile: SiteProfile) -> DataFrame:
    """Human page views among raw lines, by the rules that loads apply."""
    rows = encoded(parse_combined(lines))
    return classify(with_hostname(rows, hosts), profile).filter(human_condition(profile))


def start_visits(
    spark: SparkSession,
    source: str,
    hosts: DataFrame,
    profile: SiteProfile,
    sink: str,
    checkpoint: str,
    gap: int = VISIT_GAP,
    log_name: Callable[[Column], Column] = lambda path: path,
    available_now: bool = False,
    processing_time: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Starts grouping the page views of new log files under ``source`` into parts of visits.

    ``log_name`` turns the path of a file into the name that orders requests of the same second,
    for logs that are stored as several files. A batch counts once its commit is written, after its
    parts; a batch that is retried later is skipped.
    """
    reader = spark.readStream.format("text").option("lineSep", "\n").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    raw = reader.load(source).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("_block")
    )

    def add_parts(batch: DataFrame, batch_id: int) -> None:
        own = batch.sparkSession
        commit = (stream_id(batch), batch_id, uuid.uuid4().hex)
        done = (F.col("stream") == commit[0]) & (F.col("batch_id") == batch_id)
        if not _commits(own, sink).filter(done).isEmpty():
            return
        lines = number_lines(batch.withColumn("_pos", F.monotonically_increasing_id()))
        views = page_views(lines, hosts, profile).withColumn("log", log_name(F.col("file")))
        parts = visit_parts(views, gap, ORDER)
        for name, value in zip(("stream", "batch_id", "attempt"), commit):
            parts = parts.withColumn(name, F.lit(value))
        parts.write.mode("append").partitionBy("stream", "batch_id", "attempt").parquet(f"{sink}/parts")
        own.createDataFrame([commit], _COMMITS).coalesce(1).write.mode("append").parquet(f"{sink}/commits")

    writer = raw.writeStream.option("checkpointLocation", checkpoint).foreachBatch(add_parts)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def _commits(spark: SparkSession, sink: str) -> DataFrame:
    if not path_exists(spark, f"{sink}/commits"):
        return spark.createDataFrame([], _COMMITS)
    return spark.read.schema(_COMMITS).parquet(f"{sink}/commits")


def current_visits(spark: SparkSession, sink: str, gap: int = VISIT_GAP) -> DataFrame:
    """All visits so far, each once, as :func:`logspark.plans.visits.visit_sessions` returns them."""
    if not path_exists(spark, f"{sink}/parts"):
        parts = spark.createDataFrame([], StructType.fromDDL(_PARTS))
    else:
        parts = spark.read.schema(_PARTS).parquet(f"{sink}/parts")
    committed = parts.join(_commits(spark, sink), ["stream", "batch_id", "attempt"], "left_semi")
    return visits_from_parts(committed, gap, ["slice", "piece", "stream", "batch_id"])

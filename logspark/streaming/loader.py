"""Continuous incremental loading: every micro-batch of newly arrived archive files is
one load into the request store (see :mod:`logspark.plans.loading`).

Files are immutable, so each micro-batch holds whole files and their line numbers can be
rebuilt inside the batch. A micro-batch that is retried after its load was committed is
recognised by the stream's id and the batch number in the load's attempt name and skipped.
The id belongs to the checkpoint, so a stream with a new checkpoint loads all that it reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logspark.plans.loading import RequestStore, run_load
from logspark.profile import SiteProfile
from logspark.sources.textfiles import number_lines
from logspark.streaming.hits import stream_id


def load_micro_batch(
    store: RequestStore,
    batch: DataFrame,
    batch_id: int,
    stream_id: str,
    hosts: DataFrame,
    geo: DataFrame,
    profile: SiteProfile,
    form: str = "archive",
) -> bool:
    """Loads one micro-batch of raw text rows (``value, file, _block``) as one load.

    Returns False, doing nothing, when this batch of this stream is already committed: the
    stream retries a batch whose load finished but whose progress was not yet recorded.
    """
    tag = f"stream-{stream_id}-batch-{batch_id}-"
    if store.is_recorded(F.col("attempt").startswith(tag)):
        return False
    lines = number_lines(batch.withColumn("_pos", F.monotonically_increasing_id()))
    run_load(store, lines, hosts, geo, profile, form=form, attempt_prefix=tag)
    return True


def start_archive_loader(
    spark: SparkSession,
    source: str,
    store: RequestStore,
    hosts: DataFrame,
    geo: DataFrame,
    profile: SiteProfile,
    checkpoint: str,
    form: str = "archive",
    available_now: bool = False,
    processing_time: str = "5 minutes",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Starts loading every new log file under ``source`` into ``store``."""
    reader = spark.readStream.format("text").option("lineSep", "\n").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    raw = reader.load(source).select(
        "value",
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("_block"),
    )

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        load_micro_batch(store, batch, batch_id, stream_id(batch), hosts, geo, profile, form)

    writer = raw.writeStream.option("checkpointLocation", checkpoint).foreachBatch(load_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()

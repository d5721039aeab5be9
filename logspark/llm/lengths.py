"""Exact length histogram: what any context limit would cut.

Documents are counted by encoded length, once. Suffix sums over that small table then answer
totals, quantiles and truncated totals for every context limit without reading a text again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logspark.llm.tokens import RANKS_FILE, read_file, token_count, vocabulary_path
from logspark.session import materialize, spread

#: Neighbouring lengths that are summed together before the blocks are summed.
BLOCK = 1_024


def length_histogram(lengths: DataFrame, length: str = "n_tokens") -> DataFrame:
    """One row per distinct length with the sums over all documents that are as long or longer.

    Columns: ``n_tokens``; ``documents`` of exactly that length; ``documents_from`` and
    ``tokens_from``, documents that are at least so long and their tokens; ``tokens_kept``,
    all tokens that remain when every document is cut to this length; ``quantile``, the
    share of documents that are not longer. Null lengths are left out; no rows give none.

    Sums run within blocks of :data:`BLOCK` lengths and then over the blocks, so only one
    row per block ever meets in one task.
    """
    counts = materialize(
        lengths.filter(F.col(length).isNotNull())
        .groupBy(F.col(length).cast("bigint").alias("n_tokens"))
        .agg(F.count("*").alias("documents"))
    )
    counts = counts.withColumn("block", F.floor(F.col("n_tokens") / BLOCK))
    tokens = F.col("documents") * F.col("n_tokens")
    blocks = counts.groupBy("block").agg(F.sum("documents").alias("block_documents"), F.sum(tokens).alias("block_tokens"))
    longer = Window.orderBy(F.col("block").desc()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    blocks = blocks.select(
        "block",
        F.coalesce(F.sum("block_documents").over(longer), F.lit(0)).alias("longer_documents"),
        F.coalesce(F.sum("block_tokens").over(longer), F.lit(0)).alias("longer_tokens"),
        F.sum("block_documents").over(everything).alias("all_documents"),
        F.sum("block_tokens").over(everything).alias("all_tokens"),
    )
    within = Window.partitionBy("block").orderBy(F.col("n_tokens").desc())
    documents_from, tokens_from = F.col("documents_from"), F.col("tokens_from")
    return (
        counts.join(blocks, "block")
        .withColumn("documents_from", F.sum("documents").over(within) + F.col("longer_documents"))
        .withColumn("tokens_from", F.sum(tokens).over(within) + F.col("longer_tokens"))
        .select(
            "n_tokens",
            "documents",
            "documents_from",
            "tokens_from",
            (F.col("all_tokens") - tokens_from + documents_from * F.col("n_tokens")).alias("tokens_kept"),
            ((F.col("all_documents") - documents_from + F.col("documents")) / F.col("all_documents")).alias("quantile"),
        )
    )


def tokens_within(histogram: DataFrame, limit: int) -> int:
    """Tokens that remain when every document is cut to ``limit``, for any limit from 0."""
    longer = histogram.filter(F.col("n_tokens") > limit)
    row = longer.agg(F.max("documents_from").alias("documents"), F.max("tokens_from").alias("tokens")).first()
    total = histogram.agg(F.max("tokens_from")).first()[0] or 0
    return total - (row["tokens"] or 0) + (row["documents"] or 0) * limit


def document_lengths(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """The length histogram of all documents in tokens of the byte-level vocabulary."""
    ranks = read_file(spark, vocabulary_path(RANKS_FILE, tokenizers))
    documents = spread(spark.read.parquet(f"{folder}/documents.parquet").select("text"))
    return length_histogram(documents.select(token_count(F.col("text"), ranks).alias("n_tokens")))

"""From raw documents to packed training sequences.

``run`` applies the stages in order. Each one gets everything that the one before it kept,
as a written table, so a lost machine costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logspark.llm import language, neardup, packing, quality
from logspark.session import new_folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality classifier, trained on all ``labels``, rejects."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    network = quality.learn_quality(spark.read.parquet(f"{sf_dir}/documents.parquet"), labels)
    return docs.filter(quality.quality(F.col("text"), network) >= quality.GOOD)


def keep_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without letters and those in none of the languages of ``docs``."""
    samples = language.learn_languages(docs)
    found = language.identified(F.col("text"), samples)
    return docs.filter(language.is_known(F.col("text"), found["score"]))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of every group of near-duplicates."""
    groups = neardup.near_duplicates(docs)
    dropped = groups.filter(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs what is left into sequences; returns one row per piece of a document."""
    return packing.pack_texts(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_language),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents`` and returns the packed pieces.

    Every stage is written as Parquet to a new folder under ``spark.checkpoint.dir``.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs

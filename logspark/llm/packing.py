"""Best-fit packing of documents into training sequences.

Every sequence has room for a fixed length. Documents go in from the longest to the shortest,
each into the sequence with the least room that still takes it. Two documents of one source
or of one cluster of duplicates never share a sequence: each open sequence carries a bitmap
of the sources and clusters it holds, and the search goes on to the next larger room until
it finds a compatible one.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logspark.llm.neardup import near_duplicates
from logspark.session import materialize, spread

#: Room of a sequence in bytes.
CONTEXT = 8_192
#: Pieces that are packed together. More fill sequences hardly better but take longer.
GROUP = 8_192

SCHEMA = "doc_id bigint, part bigint, start bigint, length bigint, sequence bigint, place int"


def best_fit(lengths: np.ndarray, sources: np.ndarray, clusters: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence of each piece and its place in it, for pieces in the order they go in.

    ``sources`` and ``clusters`` hold small numbers, -1 for none; ``clusters`` may have a row
    for each kind of cluster. Lengths must not exceed ``room`` nor grow.
    """
    shift = int(sources.max(initial=-1)) + 1
    masks = [1 << source if source >= 0 else 0 for source in sources.tolist()]
    for kind in np.atleast_2d(clusters):
        repeated = np.flatnonzero(np.bincount(kind[kind >= 0], minlength=1) > 1)  # others cannot conflict
        bit = {c: 1 << shift + i for i, c in enumerate(repeated.tolist())}
        masks = [mask | bit.get(c, 0) for mask, c in zip(masks, kind.tolist())]
        shift += len(repeated)
    open_: list[tuple[int, int]] = []  # (room left, sequence), least room first
    held, filled = [], []
    number, place = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int32)
    least = int(lengths.min(initial=room))
    for i, (length, mask) in enumerate(zip(lengths.tolist(), masks)):
        at = bisect_left(open_, (length, -1))
        while at < len(open_) and held[open_[at][1]] & mask:
            at += 1
        if at < len(open_):
            left, sequence = open_.pop(at)
        else:
            left, sequence = room, len(held)
            held.append(0)
            filled.append(0)
        held[sequence] |= mask
        number[i], place[i] = sequence, filled[sequence]
        filled[sequence] += 1
        if left - length >= least:  # otherwise nothing that follows fits
            insort(open_, (left - length, sequence))
    return number, place


def pack(documents: DataFrame, length: Column, source: Column, *clusters: Column, room: int = CONTEXT) -> DataFrame:
    """Packs all ``documents`` into sequences of at most ``room``.

    A document that is longer than a sequence is cut into pieces that fill one each, and a
    rest. One row per piece: ``doc_id``, ``part`` (from 0), ``start`` and ``length`` in the
    document, ``sequence`` and ``place`` in it (from 0). Empty documents and those of null
    length take no room and are left out; a null source or cluster conflicts with nothing.
    With several ``clusters``, documents that have any of them in common stay apart.

    Pieces are dealt by hash into groups of about :data:`GROUP` that are packed on their
    own, so no source and no cluster ever meets in one task.
    """
    size = F.col("size")
    labels = {"source": source} | {f"cluster{i}": c for i, c in enumerate(clusters)}
    names = list(labels)
    sized = materialize(
        documents.select(
            F.col("doc_id").cast("bigint").alias("doc_id"), length.cast("bigint").alias("size"),
            *[F.xxhash64(c).alias(n) for n, c in labels.items()], *[c.isNull().alias(f"no_{n}") for n, c in labels.items()],
        ).filter(size > 0)
    )
    total = sized.agg(F.sum(F.ceil(size / room))).first()[0] or 0
    groups = int(total) // GROUP + 1
    pieces = sized.withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((size - 1) / room)))).select(
        F.pmod(F.xxhash64("doc_id", "part", "size", *names[1:]), F.lit(groups)).alias("pack"),
        "doc_id", "part", (F.col("part") * room).alias("start"), F.least(size - F.col("part") * room, F.lit(room)).alias("length"),
        *names, *[f"no_{n}" for n in names],
    )

    def packed(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "doc_id", "part", "source"], ascending=[False, True, True, True], ignore_index=True)
        numbers = np.array([np.where(rows[f"no_{n}"], -1, pd.factorize(rows[n])[0]) for n in names])
        number, place = best_fit(rows["length"].to_numpy(), numbers[0], numbers[1:], room)
        sequence = number * groups + rows["pack"].to_numpy()  # unique over all groups
        return rows[["doc_id", "part", "start", "length"]].assign(sequence=sequence, place=place)

    return pieces.groupBy("pack").applyInPandas(packed, SCHEMA)


def same_words(text: Column) -> Column:
    """A digest that texts share when they differ only in case, signs and white space."""
    return F.xxhash64(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed by their length in bytes, as a byte-level model reads them.

    Near-duplicates stay apart, and so do texts that differ only in signs, which may have no
    shingle in common.
    """
    text = F.col("text")
    documents = spread(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "source"))
    documents = documents.select("*", F.octet_length(text).alias("size"), F.when(text.isNotNull(), same_words(text)).alias("words"))
    groups = near_duplicates(documents, others=("source", "size", "words"))
    return pack(groups, F.col("size"), F.col("source"), F.col("component_id"), F.col("words"))


def pack_texts(documents: DataFrame) -> DataFrame:
    """Packs ``documents`` without near-duplicates by bytes; texts of equal words or of one source stay apart."""
    text = F.col("text")
    return pack(documents, F.octet_length(text), F.col("source"), F.when(text.isNotNull(), same_words(text)))

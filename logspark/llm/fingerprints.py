"""Document fingerprints that tell how far two versions of a text differ.

A fingerprint is an invertible Bloom lookup table: every paragraph's digest is added to three
of its cells. Subtracting the cells of two versions leaves only the digests that one of them
lacks, and these are peeled off one by one from cells that hold a single digest. A table that
is too small for the difference fails to empty; the comparison is then repeated with larger
ones, so the result is always exact.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Cells of a stored fingerprint, and the factor by which a failed comparison grows them.
CELLS = 12
GROWTH = 4
HASHES = 3
#: Documents that are compared at once, which bounds memory.
BLOCK = 256

#: A paragraph ends with a sentence or line; what is longer is cut into runs of 32 characters.
PARAGRAPH = re.compile(r"[^.!?\n]{1,32}[.!?\n]*|[.!?\n]+")
MIX = np.uint64(0x9E3779B97F4A7C15)

SCHEMA = """doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string,
near_edited double, near_next double"""


def mixed(keys: np.ndarray) -> np.ndarray:
    """Spreads 64-bit numbers; arithmetic wraps around."""
    keys = (keys ^ (keys >> np.uint64(31))) * MIX
    keys = (keys ^ (keys >> np.uint64(29))) * MIX
    return keys ^ (keys >> np.uint64(32))


def digests(text: str) -> np.ndarray:
    """One 64-bit digest for each paragraph; the second of two equal ones has its own."""
    found = PARAGRAPH.findall(text)
    keys = np.fromiter((xxhash.xxh3_64_intdigest(p) for p in found), np.uint64, len(found))
    keys.sort()
    first = np.searchsorted(keys, keys)  # how often a digest came before
    return mixed(keys + mixed((np.arange(len(keys)) - first).astype(np.uint64)))


def places(keys: np.ndarray, cells: int) -> np.ndarray:
    """The cells of each digest, one in each third of the table: shape (3, digests)."""
    third = np.uint64(cells // HASHES)
    rows = [(mixed(keys + np.uint64(h + 1)) % third).astype(np.int64) + h * int(third) for h in range(HASHES)]
    return np.stack(rows)


class Tables:
    """Equally large tables for several texts; each cell has a count, a sum and a check sum."""

    def __init__(self, texts: int, cells: int):
        self.cells = cells
        self.count = np.zeros(texts * cells, np.int64)
        self.total = np.zeros(texts * cells, np.uint64)
        self.check = np.zeros(texts * cells, np.uint64)

    @classmethod
    def of(cls, keys: list[np.ndarray], cells: int) -> Tables:
        tables = cls(len(keys), cells)
        if keys:
            owner = np.repeat(np.arange(len(keys)), [len(k) for k in keys])
            tables.add(np.concatenate(keys), owner, np.ones(len(owner), np.int64))
        return tables

    def add(self, keys: np.ndarray, owner: np.ndarray, sign: np.ndarray) -> None:
        times = sign.astype(np.uint64)  # -1 wraps around to the negative
        for row in places(keys, self.cells):
            at = owner * self.cells + row
            np.add.at(self.count, at, sign)
            np.add.at(self.total, at, keys * times)
            np.add.at(self.check, at, mixed(keys) * times)

    def minus(self, other: Tables) -> Tables:
        left = Tables(0, self.cells)
        left.count, left.total, left.check = self.count - other.count, self.total - other.total, self.check - other.check
        return left

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Takes out all digests that can be recovered.

        Returns the digests, the texts that they belong to, their signs (1: only in the
        first version, -1: only in the second), and for each text whether its table is empty.
        """
        texts, found = len(self.count) // self.cells, []
        while True:
            at = np.flatnonzero(np.abs(self.count) == 1)
            sign = self.count[at]
            keys = self.total[at] * sign.astype(np.uint64)
            pure = mixed(keys) * sign.astype(np.uint64) == self.check[at]
            at, sign, keys = at[pure], sign[pure], keys[pure]
            if not len(at):
                break
            owner = at // self.cells
            _, once = np.unique(np.stack([owner.astype(np.uint64), keys]), axis=1, return_index=True)
            found.append((keys[once], owner[once], sign[once]))
            self.add(keys[once], owner[once], -sign[once])
        empty = ~((self.count != 0) | (self.total != 0)).reshape(texts, self.cells).any(1)
        nothing = (np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))
        return (*(np.concatenate(x) for x in zip(nothing, *found)), empty)


def likeness(first: list[np.ndarray], second: list[np.ndarray]) -> np.ndarray:
    """The share of paragraphs that each pair of texts has in common; 1 for two empty ones."""
    size = np.array([len(a) + len(b) for a, b in zip(first, second)], np.int64)
    differ, open_, cells = np.zeros(len(size), np.int64), np.arange(len(size)), CELLS
    while len(open_):
        tables = Tables.of([first[i] for i in open_], cells).minus(Tables.of([second[i] for i in open_], cells))
        _, owner, _, empty = tables.peel()
        differ[open_[empty]] = np.bincount(owner, minlength=len(open_))[empty]
        open_, cells = open_[~empty], cells * GROWTH
    return 1 - differ / np.maximum(size, 1)


def fingerprints(texts: list[str], keys: list[np.ndarray]) -> list[str]:
    """Digest of the whole text and, in base64, the cells of its table."""
    tables = Tables.of(keys, CELLS)
    cells = np.stack([tables.count.astype(np.uint64), tables.total, tables.check], 1).reshape(len(texts), 3 * CELLS)
    return [xxhash.xxh3_64_hexdigest(t) + ":" + base64.b64encode(c.tobytes()).decode() for t, c in zip(texts, cells)]


def spliced(text: str, other: str) -> str:
    """The text with its second half replaced by as much of the beginning of another."""
    half = len(text) // 2
    return text[: len(text) - half] + other[:half]


def beside_next(documents: DataFrame) -> DataFrame:
    """Sorts documents by descending id into tasks that also hold the one that follows.

    Returns ``part``, ``guest``, ``doc_id`` and ``text``. Each part is a range of ids, sorted
    within its task, and ends with a guest: a copy of the first document of the next part,
    or of the very first one. Only the ids of these first documents pass through the driver,
    one for each part. Null ids come last; rows with equal ids follow by their text.
    """
    documents = documents.select("doc_id", "text", F.coalesce("doc_id", F.lit(-(1 << 63))).alias("place"))
    parts = 4 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    limits = np.unique(documents.approxQuantile("place", [i / parts for i in range(1, parts)], 0.2 / parts)).astype(np.int64)

    @F.pandas_udf("int")
    def part(place: pd.Series) -> pd.Series:  # parts count up while ids go down
        return pd.Series(len(limits) - np.searchsorted(limits, place, "right"), dtype="int32")

    heads = documents.select("place").groupBy(part("place").alias("part")).agg(F.max("place").alias("place")).orderBy("part").collect()
    documents = documents.withColumn("part", part("place"))
    if not heads:
        return documents.select("part", F.lit(False).alias("guest"), "doc_id", "text")
    before = {head["place"]: heads[i - 1]["part"] for i, head in enumerate(heads)}
    targets = F.create_map(*[F.lit(x) for item in before.items() for x in item])
    home = F.struct(F.col("part"), F.lit(False).alias("guest"))
    visit = F.struct(targets[F.col("place")].alias("part"), F.lit(True).alias("guest"))
    stays = F.when(F.col("place").isin(list(before)), F.array(home, visit)).otherwise(F.array(home))
    return (
        documents.withColumn("stay", F.explode(stays))
        .select("stay.part", "stay.guest", "doc_id", "place", "text")
        .repartition(parts // 4, "part")
        .sortWithinPartitions("part", "guest", F.col("place").desc(), "text")
        .drop("place")
    )


def compare_with_next(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprints each document, its edited text and the next one, in the order of the rows."""
    waiting: list[tuple] = []
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            waiting.append((*row[:3], row[3] or ""))
            if len(waiting) > BLOCK:
                yield _compared(waiting)
                waiting = waiting[-1:]
    if waiting:
        yield _compared(waiting)


def _compared(rows: list[tuple]) -> pa.RecordBatch:
    own = [i for i in range(len(rows) - 1) if not rows[i][1]]
    keys = [digests(r[3]) for r in rows]
    texts = [rows[i][3] for i in own]
    edited = [spliced(rows[i][3], rows[i + 1][3]) for i in own]
    edited_keys = [digests(t) for t in edited]
    own_keys = [keys[i] for i in own]
    return pa.RecordBatch.from_pydict(
        {
            "doc_id": pa.array([rows[i][2] for i in own], pa.int64()),
            "n_chars": pa.array([len(t) for t in texts], pa.int64()),
            "edited_sha256": pa.array([hashlib.sha256(t.encode("utf-8", "replace")).hexdigest() for t in edited], pa.string()),
            "fingerprint": pa.array(fingerprints(texts, own_keys), pa.string()),
            "edited_fingerprint": pa.array(fingerprints(edited, edited_keys), pa.string()),
            "near_edited": pa.array(likeness(own_keys, edited_keys), pa.float64()),
            "near_next": pa.array(likeness(own_keys, [keys[i + 1] for i in own]), pa.float64()),
        }
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Every document compared with an edited version of itself and with the next document.

    Documents are taken by descending ``doc_id``; after the last comes the first. The edited
    version has its second half replaced by the beginning of the next document. One row per
    row of ``documents``; a null text counts as empty.
    """
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return beside_next(documents).mapInArrow(compare_with_next, SCHEMA)

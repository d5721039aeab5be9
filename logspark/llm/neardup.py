"""Near-duplicate detection with circulant MinHash.

A document is the set of its word shingles. One permutation scatters the shingles, a second
one, shifted by one place for each coordinate, gives all coordinates of the signature.
Documents that agree in a band of coordinates are candidates; every link is confirmed on the
full sets, so signatures decide only what is compared.

Groups may be huge, so pairs within a group are never listed. Equal sets become one class
first. In every band the classes are compared with the least of them, which joins most groups
at once. Classes that still belong to different components are described by how they differ
from what most classes around them share. Those that differ little are compared with the one
that differs least, the others only if they differ in the same shingles, and in enough of them,
starting from the rarest. No link between candidates is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logspark.llm.components import connected_components
from logspark.session import materialize, new_folder, spread

#: Coordinates of a signature: a pair of similarity 0.85 misses all bands once in 4 million.
BANDS = 32
ROWS = 6
PLACES = 1 << 20
#: Shingles whose coordinates are computed at once.
BLOCK = 512

MIX = np.uint64(0xBF58476D1CE4E5B9)
WORD_WEIGHT = np.uint64(0x9E3779B97F4A7C15)


def mixed(keys: np.ndarray) -> np.ndarray:
    """A permutation of the 64-bit numbers."""
    keys = (keys ^ (keys >> np.uint64(32))) * MIX
    keys = (keys ^ (keys >> np.uint64(29))) * MIX
    return keys ^ (keys >> np.uint64(32))


def shingles(text: str | None, width: int) -> np.ndarray:
    """The distinct shingles of a text as sorted 64-bit digests.

    Words are separated by ASCII white space, and ASCII letters count as lower case. A text
    of fewer words than ``width`` is one shingle; one without words has none.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    keys = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(width, len(words))
    total = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        total = mixed(total * WORD_WEIGHT + keys[i : i + len(total)])
    total.sort()
    return total[np.concatenate([[True], total[1:] != total[:-1]])]


@lru_cache(maxsize=1)
def _shifted() -> np.ndarray:
    """Row ``i`` holds what each coordinate's permutation maps place ``i`` to."""
    order = np.random.default_rng(1).permutation(PLACES).astype(np.uint32)
    return np.lib.stride_tricks.sliding_window_view(np.concatenate([order, order[: BANDS * ROWS]]), BANDS * ROWS)


def bands(keys: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of the signature of a set of shingles."""
    places, values = (mixed(keys) >> np.uint64(44)).astype(np.int64), _shifted()
    signature = np.full(BANDS * ROWS, PLACES, np.uint32)
    for start in range(0, len(places), BLOCK):
        np.minimum(signature, values[places[start : start + BLOCK]].min(0), out=signature)
    rows = signature.reshape(BANDS, ROWS).astype(np.uint64)
    total = np.arange(1, BANDS + 1, dtype=np.uint64)
    for i in range(ROWS):
        total = mixed(total * WORD_WEIGHT + rows[:, i])
    return total.view(np.int64)


def _sketches(documents: DataFrame, width: int) -> DataFrame:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, sets, keys = [], [], []
            kept = batch.drop_columns("text")
            for text in batch.column("text"):
                found = shingles(text.as_py(), width)
                sizes.append(len(found))
                sets.append(xxhash.xxh3_128_digest(found.tobytes()))
                keys.append(bands(found) if len(found) else [])
            columns = [pa.array(sizes, pa.int64()), pa.array(sets, pa.binary()), pa.array(keys, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([*kept.columns, *columns], [*kept.schema.names, "n_shingles", "shingle_set", "bands"])

    added = StructType.fromDDL("n_shingles bigint, shingle_set binary, bands array<bigint>")
    return documents.mapInArrow(sketch, StructType([*documents.drop("text").schema, *added]))


def _sets(documents: DataFrame, nodes: DataFrame, width: int) -> DataFrame:
    """The packed shingle sets of the documents whose ids are in ``nodes``.

    The ids are written as a table because Spark knows the size of a table: when it is small,
    texts are filtered where they are read, and the others are never shuffled.
    """
    folder = new_folder(documents.sparkSession, "nodes")
    nodes.write.parquet(folder)
    nodes = documents.sparkSession.read.schema(nodes.schema).parquet(folder)

    @F.pandas_udf("binary")
    def pack(texts: pd.Series) -> pd.Series:
        return pd.Series([shingles(t, width).tobytes() for t in texts])

    chosen = documents.join(nodes, "doc_id", "left_semi")
    return materialize(chosen.select(F.col("doc_id").alias("node"), pack("text").alias("keys")))


def shared(first: bytes, second: bytes) -> int:
    """The number of shingles that two packed sets have in common."""
    both = np.concatenate([np.frombuffer(first, np.uint64), np.frombuffer(second, np.uint64)])
    both.sort()
    return int((both[1:] == both[:-1]).sum())


def _alike(size: Column, other: Column, percent: int) -> Column:
    """False for sizes so different that the sets cannot be similar enough."""
    return 100 * F.least(size, other) >= percent * F.greatest(size, other)


def _confirmed(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose full sets are similar enough."""

    @F.pandas_udf("bigint")
    def count(first: pd.Series, second: pd.Series) -> pd.Series:
        return pd.Series([shared(a, b) for a, b in zip(first, second)], dtype="int64")

    pairs = materialize(pairs)
    nodes = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    sets = _sets(texts, nodes, width)
    size = F.octet_length("keys") / 8
    first = sets.select(F.col("node").alias("a"), F.col("keys").alias("keys_a"), size.alias("size_a"))
    second = sets.select(F.col("node").alias("b"), F.col("keys").alias("keys_b"), size.alias("size_b"))
    compared = pairs.join(second, "b").join(first, "a").withColumn("shared", count("keys_a", "keys_b"))
    return compared.filter(100 * F.col("shared") >= percent * (F.col("size_a") + F.col("size_b") - F.col("shared"))).select("a", "b")


def _possible(stars: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Pairs ``a, b`` of one center and different components that may be similar enough.

    ``stars`` holds ``center, node, size, component``. The shingles that most nodes of a center
    have are its template, and a node is described by its changes: the shingles that only it or
    only the template has. What two nodes do not share is what only one of them changed, so
    they are linked if their changes in common make up for the excess of both, which is what
    they changed beyond their part of the difference allowed. That leaves two kinds of pairs:

    * No excess together: then both are linked with the node of least excess as well, and one
      pair for each of them is enough.
    * Some excess: then they have changes in common. With changes in order of how many nodes
      have them, rarest first, the first common one must leave room for the others. Pages of
      one template differ in what only they have, so they never meet.
    """

    @F.pandas_udf("array<bigint>")
    def against(center: pd.Series, node: pd.Series) -> pd.Series:
        sets = ((np.frombuffer(c, np.uint64), np.frombuffer(n, np.uint64)) for c, n in zip(center, node))
        return pd.Series([np.setxor1d(c, n, assume_unique=True).view(np.int64) for c, n in sets])

    stars = materialize(stars)
    nodes = stars.select(F.col("center").alias("doc_id")).union(stars.select("node")).distinct()
    sets = _sets(texts, nodes, width)
    centers = sets.select(F.col("node").alias("center"), F.col("keys").alias("center_keys"))
    stars = stars.join(centers, "center").join(sets, "node").withColumn("changes", against("center_keys", "keys"))
    stars = materialize(stars.select("center", "node", "size", "component", "changes"))

    # from the center to the template: what most nodes change against the center is the center's own
    users = stars.select("center", F.explode("changes").alias("change")).groupBy("center", "change").agg(F.count("*").alias("users"))
    usual = users.join(stars.groupBy("center").agg(F.count("*").alias("nodes")), "center").filter("2 * users > nodes")
    usual = usual.groupBy("center").agg(F.collect_list("change").alias("usual"))
    moved = F.concat(F.array_except("changes", "usual"), F.array_except("usual", "changes"))
    stars = stars.join(usual, "center", "left").withColumn("changes", F.when(F.col("usual").isNull(), F.col("changes")).otherwise(moved))
    # in steps that keep it a whole number
    excess = (100 + percent) * F.size("changes") - (100 - percent) * F.col("size")
    stars = materialize(stars.select("center", "node", "size", "component", excess.alias("excess"), "changes"))

    best = stars.groupBy("center").agg(F.min(F.struct("excess", "node", "component")).alias("best"))
    sure = stars.join(best, "center").filter("component != best.component AND excess + best.excess <= 0")

    # changes within one component come first in the order and need no rows
    changes = stars.withColumn("change", F.explode("changes")).drop("changes")
    users = changes.groupBy("center", "change").agg(
        F.count("*").alias("users"), F.min("component").alias("low"), F.max("component").alias("high"), F.min("excess").alias("least")
    )
    backwards = Window.partitionBy("center", "node").orderBy(F.desc("users"), F.desc("change"))
    changes = changes.join(users.filter("low != high").drop("low", "high"), ["center", "change"])
    changes = changes.withColumn("room", 2 * (100 + percent) * F.row_number().over(backwards))
    changes = materialize(changes.filter("excess + least <= room").drop("users", "least"))

    # of two nodes, the one of less excess always fits its own room
    one, other = changes.filter("2 * excess <= room").alias("one"), changes.alias("other")
    same = (F.col("one.center") == F.col("other.center")) & (F.col("one.change") == F.col("other.change"))
    across = (F.col("one.component") != F.col("other.component")) & (F.struct("one.excess", "one.node") < F.struct("other.excess", "other.node"))
    both = F.col("one.excess") + F.col("other.excess")
    enough = (both > 0) & (both <= F.least("one.room", "other.room"))
    pairs = one.join(other, same & across & _alike(F.col("one.size"), F.col("other.size"), percent) & enough)
    pairs = pairs.select(F.col("one.node").alias("a"), F.col("other.node").alias("b"))
    return pairs.union(sure.select("node", "best.node")).distinct()


def near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80, others: tuple[str, ...] = ()) -> DataFrame:
    """Links documents whose shingle sets have at least ``percent`` of their union in common.

    One row per row of ``documents``: ``doc_id``, ``n_shingles`` and ``component_id``, the
    smallest id that can be reached over links. Null, empty and blank texts have no shingles
    and stand alone. Rows with equal ids should hold equal texts. A row without
    an id belongs to the group of its exact copies that have one; without such a copy its
    ``component_id`` is null. The columns named in ``others`` are passed on.
    """
    documents = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", *others)
    sketches = materialize(_sketches(documents, width))
    classes = materialize(
        sketches.filter("n_shingles > 0")
        .groupBy("shingle_set")
        .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "n_shingles", "bands")).alias("least"))
        .select("shingle_set", F.col("least.doc_id").alias("node"), "least.n_shingles", "least.bands")
    )
    members = classes.filter("node IS NOT NULL").select("node", F.col("n_shingles").alias("size"), F.explode("bands").alias("band"))

    crowded = members.groupBy("band").agg(F.min(F.struct("node", "size")).alias("least"), F.count("*").alias("rows"))
    crowded = materialize(crowded.filter("rows > 1").select("band", "least"))
    members = materialize(members.join(crowded, "band"))
    least = F.col("least")
    pairs = members.filter((F.col("node") != least["node"]) & _alike(F.col("size"), least["size"], percent))
    links = materialize(_confirmed(pairs.select(F.col("node").alias("a"), least["node"].alias("b")).distinct(), documents, width, percent))
    components = materialize(connected_components(links, "a", "b"))

    # bands that still hold more than one component
    labelled = members.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    open_ = labelled.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    labelled = labelled.join(open_.filter("low != high").select("band"), "band")
    rest = _possible(labelled.select(least["node"].alias("center"), "node", "size", "component").distinct(), documents, width, percent)
    more = _confirmed(rest, documents, width, percent)
    components = connected_components(links.union(more), "a", "b")

    names = classes.select("shingle_set", "node").join(components, "node", "left")
    names = names.select("shingle_set", F.coalesce("component", "node").alias("component_id"))
    return sketches.join(names, "shingle_set", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"), *others
    )


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents, by three-word shingles and a similarity of 0.85.

    Adds ``kept`` to the columns of :func:`near_duplicates`: true for the one document that
    stands for its group.
    """
    documents = spread(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    return near_duplicates(documents, 3, 85).withColumn("kept", F.col("doc_id") == F.col("component_id"))

"""Alignment of the tokens of two tokenizers over the same text.

Tokens of the two are in one group when their bytes overlap, directly or through others, so the
groups are the smallest pieces of text that both cut out. They are found by pointer jumping:
every token points to the farthest token to its right that it overlaps, a token that ends where
the other side's does points to itself, and doubling these pointers takes every token to the last
one of its group in a few vectorised steps, whatever the length of the text.

The last two tokens of a group end together; that links their ids. As one of them is a suffix of
the other, the longer one and the length of the shorter one tell which pair it is. So the bytes of
the two vocabularies bound how many pairs can ever be linked, however large the corpus is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import sentencepiece_model_pb2 as model_pb2

from logspark.llm.arrays import list_array, number_counts, sums_before
from logspark.llm.tokens import byte_vocabulary, read_file, token_ids, vocabulary_encoding, vocabulary_path
from logspark.session import new_folder, spread

BYTE_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
#: Characters that are aligned at a time; a longer text is aligned on its own.
BLOCK = 1 << 21


@dataclass
class Alignment:
    """The tokens of some texts, one after the other, with the group that each belongs to.

    ``sizes_a`` and ``sizes_b`` are the numbers of tokens of each text. ``groups_a`` and
    ``groups_b`` number the groups from 0 through all texts.
    """

    a: np.ndarray
    b: np.ndarray
    sizes_a: np.ndarray
    sizes_b: np.ndarray
    groups_a: np.ndarray
    groups_b: np.ndarray

    @property
    def last_a(self) -> np.ndarray:
        """True for the last token of each group."""
        return np.diff(self.groups_a, append=-1) != 0

    @property
    def last_b(self) -> np.ndarray:
        return np.diff(self.groups_b, append=-1) != 0

    def group_counts(self) -> np.ndarray:
        """The number of groups of each text."""
        return np.diff(sums_before(self.last_b)[sums_before(self.sizes_b)])


def overlap_groups(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group numbers of two rows of tokens that cover the same bytes and end at the given offsets."""
    n = len(ends_a)
    over_a = np.searchsorted(ends_b, ends_a)  # the token of b that holds the last byte of each of a
    over_b = np.searchsorted(ends_a, ends_b)
    closes = ends_a[over_b] == ends_b
    successor = np.concatenate([n + over_a, np.where(closes, n + np.arange(len(ends_b)), over_b)])
    while (farther := successor[successor]).tobytes() != successor.tobytes():
        successor = farther
    number = np.cumsum(closes) - 1
    groups = number[successor - n]
    return groups[:n], groups[n:]


class TokenizerPair:
    """A byte-level BPE vocabulary (``a``) and a SentencePiece model (``b``) that puts a space first."""

    def __init__(self, byte_file: bytes, piece_file: bytes):
        self.encoding = vocabulary_encoding(byte_file)
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=piece_file)
        model = model_pb2.ModelProto.FromString(piece_file)
        rules = model.normalizer_spec
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix:
            raise ValueError("only models that put a space before the text and leave it as it is are supported")
        vocabulary = byte_vocabulary(byte_file)
        self.bytes_a = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.bytes_a[i] = token
        self.bytes_b = [piece_bytes(p) for p in model.pieces]
        self.byte_pieces = {i for i, p in enumerate(model.pieces) if p.type == p.BYTE}
        self.lengths_a = np.array([*map(len, self.bytes_a)])
        self.lengths_b = np.array([*map(len, self.bytes_b)])
        self.labels = id_labels(max(len(self.bytes_a), len(self.bytes_b)))

        # a place for every length that a suffix of a token can have
        self.place_a = sums_before(self.lengths_a + 1)
        self.place_b = sums_before(self.lengths_b + 1) + self.place_a[-1]
        self.places = int(self.place_b[-1])

    def link_places(self, found: Alignment) -> np.ndarray:
        """The place, below :attr:`places`, of the linked pair of each group.

        Byte pieces stand for characters without a piece of their own, so of two ids with the same
        bytes only one is ever used, and a place belongs to one pair.
        """
        a, b = found.a[found.last_a], found.b[found.last_b]
        long_a, long_b = self.lengths_a[a], self.lengths_b[b]
        return np.where(long_a >= long_b, self.place_a[a] + long_b, self.place_b[b] + long_a)

    def pieces_at(self, places: np.ndarray) -> np.ndarray:
        """The id of ``b`` of the pairs that the places belong to."""
        ids = {self.bytes_b[i]: i for i in self.byte_pieces}
        ids |= {t: i for i, t in enumerate(self.bytes_b) if i not in self.byte_pieces}
        in_a = places < self.place_b[0]
        a = np.searchsorted(self.place_a, places[in_a], "right") - 1
        lengths = places[in_a] - self.place_a[a]
        found = np.searchsorted(self.place_b, places, "right") - 1
        found[in_a] = [ids[self.bytes_a[i][-n:]] for i, n in zip(a.tolist(), lengths.tolist())]
        return found

    def align(self, texts: list[str | None]) -> Alignment:
        """Encodes and aligns texts. A null or empty text has no tokens, and neither has one whose
        pieces don't give it back: one that holds U+2581, which they take for a space. As that is
        the only change they make, the number of bytes shows it."""
        none = np.zeros(0, np.int32)
        pieces = iter(self.processor.encode([t for t in texts if t], num_threads=1))
        a, b = [], []
        for text in texts:
            ids_a = token_ids(self.encoding, " " + text).astype(np.int32) if text else none
            ids_b = np.array(next(pieces), np.int32) if text else none
            same = self.lengths_a[ids_a].sum() == self.lengths_b[ids_b].sum()
            a.append(ids_a if same else none)
            b.append(ids_b if same else none)
        all_a, all_b = np.concatenate([none, *a]), np.concatenate([none, *b])
        # both sides of a text have equally many bytes, so the offsets may run on through all texts
        groups = overlap_groups(np.cumsum(self.lengths_a[all_a]), np.cumsum(self.lengths_b[all_b]))
        return Alignment(all_a, all_b, np.array([*map(len, a)]), np.array([*map(len, b)]), *groups)

    def written(self, found: Alignment) -> list[bytes]:
        """Each text's groups as ``a1,a2|b1;a3|b2,b3`` (decimal ids); empty without tokens."""
        in_a, in_b = np.bincount(found.groups_a), np.bincount(found.groups_b)
        rows = np.empty((len(found.a) + len(found.b), self.labels.shape[1]), np.uint8)
        # a group's tokens of a come first, then those of b
        at_a = np.arange(len(found.a)) + sums_before(in_b)[found.groups_a]
        at_b = np.arange(len(found.b)) + sums_before(in_a)[found.groups_b + 1]
        rows[at_a], rows[at_b] = self.labels[found.a], self.labels[found.b]
        rows[at_a, -1] = np.where(found.last_a, ord("|"), ord(","))
        rows[at_b, -1] = np.where(found.last_b, ord(";"), ord(","))
        ends = sums_before(np.count_nonzero(rows, axis=1))[sums_before(found.sizes_a + found.sizes_b)].tolist()
        joined = rows[rows != 0].tobytes()
        return [joined[start : max(start, end - 1)] for start, end in zip(ends, ends[1:])]


def piece_bytes(piece: model_pb2.ModelProto.SentencePiece) -> bytes:
    """The bytes that a piece stands for; a control or unknown piece stands for none."""
    kinds = model_pb2.ModelProto.SentencePiece
    if piece.type == kinds.BYTE:
        return bytes([int(piece.piece[1:-1], 16)])
    return b"" if piece.type in (kinds.CONTROL, kinds.UNKNOWN) else piece.piece.replace("▁", " ").encode()


def id_labels(n: int) -> np.ndarray:
    """The decimal digits of the numbers below ``n``, one row each: zero bytes in front, and a
    last column for the sign that follows."""
    width = len(str(n))
    digits = np.arange(n)[:, None] // 10 ** np.arange(width)[::-1]
    labels = np.where((digits > 0) | (np.arange(width) == width - 1), digits % 10 + ord("0"), 0)
    return np.pad(labels, ((0, 0), (0, 1))).astype(np.uint8)


@lru_cache(maxsize=1)
def tokenizer_pair(byte_file: bytes, piece_file: bytes) -> TokenizerPair:
    """The pair of two files' contents, built once in every worker."""
    return TokenizerPair(byte_file, piece_file)


def blocks(texts: list[str | None], size: int = BLOCK) -> Iterator[slice]:
    """Cuts a list into parts of about ``size`` characters."""
    start = held = 0
    for i, text in enumerate(texts):
        held += len(text or "")
        if held >= size:
            yield slice(start, i + 1)
            start, held = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))


def aligned_tokens(rows: DataFrame, key: str, text: str, byte_file: bytes, piece_file: bytes) -> DataFrame:
    """The tokens of every text with their groups.

    One row per row of ``rows``: the ``key`` column, ``a`` and ``b`` (token ids), ``groups_a`` and
    ``groups_b`` (the group of each token, from 0). Texts without tokens (see
    :meth:`TokenizerPair.align`) have empty lists.
    """
    lists = ["a", "b", "groups_a", "groups_b"]
    key_type = rows.select(key).schema[0].dataType.simpleString()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = tokenizer_pair(byte_file, piece_file)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for part in blocks(texts):
                found = pair.align(texts[part])
                starts_a, starts_b = sums_before(found.sizes_a), sums_before(found.sizes_b)
                first = np.repeat(sums_before(found.group_counts())[:-1], found.sizes_a)
                first_b = np.repeat(sums_before(found.group_counts())[:-1], found.sizes_b)
                values = [found.a, found.b, found.groups_a - first, found.groups_b - first_b]
                columns = [list_array(s, v) for s, v in zip([starts_a, starts_b] * 2, values)]
                yield pa.RecordBatch.from_arrays([batch.column(0)[part.start : part.stop], *columns], [key, *lists])

    schema = ", ".join([f"`{key}` {key_type}", *[f"{name} array<int>" for name in lists]])
    return rows.select(key, text).mapInArrow(align, schema)


_ALIGNED = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, groups_sha256 string, links array<int>"
_SCORED = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups_sha256 string"


def document_alignment(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and of a SentencePiece vocabulary fit together in every document.

    One row per row of ``documents``: the numbers of tokens, groups and links; ``n_best``, the
    links to the id of ``a`` that the id of ``b`` is linked with most often in all documents (ties
    count); ``count_sum``, how often all documents hold the links' pairs; and the SHA-256 of the
    groups as text (see :meth:`TokenizerPair.written`). Documents without tokens have zeros and an
    empty digest; an empty table gives no rows.

    Every text is encoded once. Its links are kept as numbers of possible pairs in a table of the
    shared folder, from which the corpus-wide counts are summed and then looked up.
    """
    files = [read_file(spark, vocabulary_path(name, tokenizers)) for name in (BYTE_FILE, PIECE_FILE)]
    pair = tokenizer_pair(*files)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = tokenizer_pair(*files)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for part in blocks(texts):
                found = own.align(texts[part])
                counts = found.group_counts()
                digests = [hashlib.sha256(t).hexdigest() if t else "" for t in own.written(found)]
                columns = [batch.column("doc_id")[part.start : part.stop], found.sizes_a, found.sizes_b, counts, digests]
                columns = [pa.array(c) if not isinstance(c, pa.Array) else c for c in columns]
                yield pa.RecordBatch.from_arrays([*columns, list_array(sums_before(counts), own.link_places(found))], names)

    names = [column.split()[0] for column in _ALIGNED.split(", ")]
    documents = spread(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    written = new_folder(spark, "aligned-tokens")
    documents.mapInArrow(align, _ALIGNED).write.option("compression", "zstd").parquet(written)
    aligned = spark.read.schema(_ALIGNED).parquet(written)
    counts = number_counts(aligned.select("links"), pair.places)
    linked = np.flatnonzero(counts)
    b = pair.pieces_at(linked)
    highest = np.zeros(len(pair.bytes_b), np.int64)
    np.maximum.at(highest, b, counts[linked])
    is_best = np.zeros(len(counts), bool)
    is_best[linked] = counts[linked] == highest[b]
    totals, best = spark.sparkContext.broadcast(counts), spark.sparkContext.broadcast(is_best)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = batch.column("links")
            ends, numbers = links.offsets.to_numpy(), links.values.to_numpy()
            sums = [np.diff(sums_before(x.value[numbers])[ends]) for x in (best, totals)]
            kept = [batch.column(c) for c in ("doc_id", "n_a", "n_b", "n_groups")]
            new = [pa.array(x.astype(np.int64)) for x in (np.diff(ends), *sums)]
            yield pa.RecordBatch.from_arrays([*kept, *new, batch.column("groups_sha256")], scored)

    scored = [column.split()[0] for column in _SCORED.split(", ")]
    return aligned.mapInArrow(score, _SCORED)

"""Encoding and decoding with a SentencePiece model.

An Aho-Corasick automaton over all pieces reads a text once. At every position it follows its
output links to each piece that ends there, and the best way to reach the position is kept,
so the way back from the end is the encoding.

What "best" means depends on the model. In a unigram model it is the highest sum of scores.
In a BPE model scores only order the merges and their sum means nothing; there the way is
extended by the one piece that the merges would leave beside the piece before it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_pb2

from logspark.llm.tokens import read_file, vocabulary_path
from logspark.session import spread

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
#: A character outside the vocabulary costs this much more than the worst piece.
UNKNOWN_PENALTY = 10.0
#: Words, and pairs of pieces, that a worker remembers; beyond that it starts afresh.
REMEMBERED = 700_000
LONGEST_REMEMBERED = 48
#: Texts whose new words are encoded together.
TEXTS_AT_ONCE = 1_000

#: Log2 of the places for answers about pairs of pieces.
PAIR_BITS = 21
MIX = np.uint64(0x9E3779B97F4A7C15)

WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+$")


class PieceModel(dict):
    """Encodes and decodes texts; as a dict it maps words that follow a space to their ids as bytes."""

    def __init__(self, content: bytes):
        super().__init__()
        model = model_pb2.ModelProto.FromString(content)
        kinds, rules, trained = model_pb2.ModelProto.SentencePiece, model.normalizer_spec, model.trainer_spec
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.escape_whitespaces:
            raise ValueError("only models that leave the text as it is are supported")
        if trained.model_type not in (trained.UNIGRAM, trained.BPE):
            raise ValueError("only unigram and BPE models are supported")
        self.merges = trained.model_type == trained.BPE
        self.prefix = SPACE if rules.add_dummy_prefix else ""
        pieces = list(enumerate(model.pieces))
        self.ids = {p.piece: i for i, p in pieces if p.type == kinds.NORMAL}
        self.scores = {p.piece: p.score for _, p in pieces if p.type == kinds.NORMAL}
        self.unknown = next(i for i, p in pieces if p.type == kinds.UNKNOWN)
        self.bytes = {int(p.piece[1:-1], 16): i for i, p in pieces if p.type == kinds.BYTE}
        self.worst = min(self.scores.values(), default=0.0) - UNKNOWN_PENALTY
        self.content = [b"" if p.type == kinds.CONTROL else p.piece.replace(SPACE, " ").encode() for _, p in pieces]
        self.content[self.unknown] = " ⁇ ".encode()
        for value, i in self.bytes.items():
            self.content[i] = bytes([value])
        # a word can be encoded on its own unless a piece goes on after a space
        self.by_word = not any(SPACE in p.lstrip(SPACE) for p in self.ids)
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        self.halves: dict[str, tuple[str, str] | None] = {}
        self.apart: dict[tuple[str, str], bool] = {}
        self.spaced: dict[str, bytes] = {}
        self.words = WordBatch(self) if self.merges else None

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a text as int32; a null or empty text has none."""
        if not text:
            return np.zeros(0, np.int32)
        text = self.prefix + text.replace(" ", SPACE)
        if not self.by_word:
            return np.frombuffer(self._ids(text), np.int32)
        words = text[1:].split(SPACE) if text[0] == SPACE else [""]
        if "" in words:  # runs of spaces belong to the word after them
            return np.frombuffer(b"".join(map(self._after_spaces, WORD.findall(text))), np.int32)
        return np.frombuffer(b"".join(map(self.__getitem__, words)), np.int32)

    def prepare(self, texts: list[str | None]) -> None:
        """Encodes all new words of some texts together, for :meth:`encode` to find."""
        if self.words and self.by_word:
            found = set().union(*[t.split(" ") for t in texts if t]).difference(self, [""])
            if len(self) + len(found) > REMEMBERED:
                self.clear()
            self.update(self.words.encode(list(found)))

    def decode(self, ids: np.ndarray) -> str:
        """The text of a list of ids; bytes that are no UTF-8 become U+FFFD."""
        text = b"".join(map(self.content.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if self.prefix and text.startswith(" ") else text

    def __missing__(self, word: str) -> bytes:
        ids = self._ids(SPACE + word)
        if len(word) <= LONGEST_REMEMBERED:
            self[word] = ids
        return ids

    def _after_spaces(self, word: str) -> bytes:
        """The ids of a word with all spaces before it."""
        if word[0] == SPACE != word[1:2]:
            return self[word[1:]]
        if word not in self.spaced:
            if len(word) > LONGEST_REMEMBERED:
                return self._ids(word)
            if len(self.spaced) >= REMEMBERED:
                self.spaced.clear()
            self.spaced[word] = self._ids(word)
        return self.spaced[word]

    def _ids(self, text: str) -> bytes:
        ids: list[int] = []
        for piece in self.segment(text):
            if piece in self.ids:
                ids.append(self.ids[piece])
            elif self.bytes:
                ids += [self.bytes[b] for b in piece.encode("utf-8", "replace")]
            elif not ids or ids[-1] != self.unknown:  # a run of unknown characters is one piece
                ids.append(self.unknown)
        return np.array(ids, np.int32).tobytes()

    def segment(self, text: str) -> list[str]:
        """The pieces of a text, read in a single pass."""
        last = (self._by_merges if self.merges else self._by_scores)(text)
        found, end = [], len(text)
        while end:
            found.append(last[end])
            end -= len(last[end])
        return found[::-1]

    def _by_merges(self, text: str) -> list[str]:
        """For each position the piece that ends there when the text before it is encoded."""
        last, apart = ["", *["" if c in self.ids else c for c in text]], self.apart
        for end, piece in self.automaton.iter(text):
            if last[end + 1]:  # one piece at most fits
                continue
            pair = last[end + 1 - len(piece)], piece
            fits = apart.get(pair)
            if fits is None:
                if len(apart) >= REMEMBERED:
                    apart.clear()
                fits = apart[pair] = self.stays_apart(*pair)
            if fits:
                last[end + 1] = piece
        return last

    def _by_scores(self, text: str) -> list[str]:
        """For each position the last piece on the way there with the highest score."""
        last, score = [""] * (len(text) + 1), [0.0] + [-np.inf] * len(text)
        ending: list[list[str]] = [[] if c in self.ids else [c] for c in text]
        for end, piece in self.automaton.iter(text):
            ending[end].append(piece)
        for end, pieces in enumerate(ending, 1):
            for piece in pieces:
                total = score[end - len(piece)] + self.scores.get(piece, self.worst)
                if total > score[end]:
                    last[end], score[end] = piece, total
        return last

    def stays_apart(self, before: str, piece: str) -> bool:
        """Whether merging leaves two neighbouring pieces as they are.

        Both are taken apart again, latest merge first. If the parts that touched at some
        time make a piece that comes before that merge, they would have joined. As in any
        trained BPE model, a piece ranks behind the pieces it is merged from.
        """
        if len(piece) > 1 and not self._halves(piece):
            return False
        limit = np.inf
        while before:
            if -self.scores.get(before + piece, -np.inf) < limit:
                return False
            left = -self.scores[before] if len(before) > 1 else -np.inf
            right = -self.scores[piece] if len(piece) > 1 else -np.inf
            if left == right == -np.inf:
                return True
            if left > right:
                before, limit = self._halves(before)[1], left
            else:  # of equal merges the leftmost comes first
                piece, limit = self._halves(piece)[0], np.nextafter(right, np.inf)
        return True

    def _halves(self, piece: str) -> tuple[str, str] | None:
        """The two pieces that a piece is merged from; None if merging never makes it."""
        if piece not in self.halves:
            steps = list(self._merge(piece))
            self.halves[piece] = tuple(steps[-2]) if len(steps[-1]) == 1 else None
        return self.halves[piece]

    def _merge(self, text: str) -> Iterator[list[str]]:
        """The definition of BPE, for short texts: join the best neighbours, leftmost first."""
        parts = list(text)
        yield parts
        while True:
            pairs = [(-self.scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]
            if not pairs:
                return
            i = min(pairs)[1]
            parts = [*parts[:i], parts[i] + parts[i + 1], *parts[i + 2 :]]
            yield parts


class WordBatch:
    """The automaton's single pass over many words at a time.

    All words take a step together: each to the automaton's next state, then along the output links
    to the one piece that merging would leave there. The automaton knows ASCII, Latin-1 letters and
    the space sign; a word with any other character, or a long one, is left out. An ASCII character
    without a piece of its own is its byte's piece, which never joins others.
    """

    def __init__(self, model: PieceModel):
        self.model = model
        signs = [chr(b) for b in model.bytes if b < 128 and chr(b) not in model.ids]
        known = signs + [c for c in model.ids if len(c) == 1 and (c < "\x80" or "\xc0" <= c <= "\xff" or c == SPACE)]
        self.letter = np.zeros(1 << 16, np.uint8)
        self.letter[[ord(c) for c in known]] = np.arange(1, len(known) + 1)
        number = {c: i for i, c in enumerate(known, 1)}
        self.pieces = signs + [p for p in model.ids if all(c in number for c in p)]
        self.lengths = np.array([0, *map(len, self.pieces)])
        self.ids = np.array([0, *[model.ids[p] if p in model.ids else model.bytes[ord(p)] for p in self.pieces]], np.int32)

        # a tree of all pieces, then its states in order of their depth
        steps: list[dict[int, int]] = [{}]
        ends = [0]
        for n, piece in enumerate(self.pieces, 1):
            state = 0
            for c in piece:
                if number[c] not in steps[state]:
                    steps[state][number[c]] = len(steps)
                    steps.append({})
                    ends.append(0)
                state = steps[state][number[c]]
            ends[state] = n
        self.next = np.zeros((len(steps), len(known) + 1), np.int32)
        self.piece = np.array(ends)  # the longest piece that ends in a state
        self.shorter = np.zeros(len(self.pieces) + 1, np.int64)  # the next shorter piece that ends with it
        order, back = [0], np.zeros(len(steps), np.int64)
        for state in order:
            fallback = back[state]
            if state:
                self.next[state] = self.next[fallback]
                if ends[state]:
                    self.shorter[ends[state]] = self.piece[fallback]
                else:
                    self.piece[state] = self.piece[fallback]
            for letter, child in steps[state].items():
                back[child] = self.next[fallback, letter] if state else 0
                self.next[state, letter] = child
                order.append(child)
        self.pairs = np.zeros(1 << PAIR_BITS, np.int64)  # a pair of pieces, times two, plus whether it stays apart

    def encode(self, words: list[str]) -> dict[str, bytes]:
        """The ids of those words, each with a space before it, that the automaton can read."""
        words = sorted((w for w in words if len(w) <= LONGEST_REMEMBERED), key=len, reverse=True)
        lengths = np.array([*map(len, words)], np.int64) + 1
        if not len(lengths):
            return {}
        points = np.frombuffer((SPACE + SPACE.join(words)).encode("utf-32-le", "replace"), np.uint32)
        letters = np.where(points < len(self.letter), self.letter[np.minimum(points, len(self.letter) - 1)], 0)
        first = np.cumsum(lengths) - lengths
        readable = np.minimum.reduceat(letters, first) > 0
        last = np.zeros((len(words), lengths[0] + 1), np.int64)
        state = np.zeros(len(words), np.int64)
        for place in range(lengths[0]):
            rows = np.flatnonzero(readable[: np.searchsorted(-lengths, -place)])  # words that go on
            state[rows] = self.next[state[rows], letters[first[rows] + place]]
            piece = self.piece[state[rows]]
            while len(rows):
                fits = self.stay_apart(last[rows, place + 1 - self.lengths[piece]], piece)
                last[rows[fits], place + 1] = piece[fits]
                rows, piece = rows[~fits], self.shorter[piece[~fits]]
        return self._read_back(words, lengths, last, readable)

    def _read_back(self, words: list[str], lengths: np.ndarray, last: np.ndarray, readable: np.ndarray) -> dict[str, bytes]:
        rows, place, found = np.flatnonzero(readable), lengths[readable], []
        while len(rows):
            piece = last[rows, place]
            found.append((rows, self.ids[piece]))
            place = place - self.lengths[piece]
            rows, place = rows[place > 0], place[place > 0]
        if not found:
            return {}
        row, ids = (np.concatenate(x[::-1]) for x in zip(*found))
        order = np.argsort(row, kind="stable")
        packed, ends = ids[order].tobytes(), (4 * np.cumsum(np.bincount(row, minlength=len(words)))).tolist()
        return {w: packed[a:b] for w, a, b in zip(words, [0, *ends], ends) if b > a}

    def stay_apart(self, before: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """:meth:`PieceModel.stays_apart` for many pairs; the start of a word (0) suits every piece.

        Answers are kept in a table by a hash of the pair; a newer pair may take an older one's place.
        """
        pair = before * len(self.lengths) + piece
        slot = (pair.astype(np.uint64) * MIX >> np.uint64(64 - PAIR_BITS)).astype(np.int64)
        known = self.pairs[slot]
        new = np.flatnonzero(known >> 1 != pair)
        if len(new):
            asked, where = np.unique(pair[new], return_inverse=True)
            answers = np.array([self._stays_apart(*divmod(p, len(self.lengths))) for p in asked.tolist()], np.int64)
            known[new] = 2 * pair[new] + answers[where]
            self.pairs[slot[new]] = known[new]
        return (known & 1).astype(bool)

    def _stays_apart(self, before: int, piece: int) -> bool:
        pair = self.pieces[before - 1] if before else "", self.pieces[piece - 1]
        if pair not in self.model.apart:
            self.model.apart[pair] = self.model.stays_apart(*pair)
        return self.model.apart[pair]


@lru_cache(maxsize=2)
def piece_model(content: bytes) -> PieceModel:
    """The model of a file's content, built once in every worker."""
    return PieceModel(content)


def encoded(text: Column, content: bytes) -> Column:
    """The ids of a text column as ``array<int>``; empty for null and empty texts."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        model = piece_model(content)
        values = texts.to_pylist()
        ids = []
        for start in range(0, len(values), TEXTS_AT_ONCE):
            part = values[start : start + TEXTS_AT_ONCE]
            model.prepare(part)
            ids += [model.encode(t) for t in part]
        offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.int32), *ids])))

    return encode(text)


def decoded(ids: Column, content: bytes) -> Column:
    """The text of a column of ids; null for null."""

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        model = piece_model(content)
        return pa.array([None if x.values is None else model.decode(x.values.to_numpy()) for x in lists], pa.string())

    return decode(ids)


def document_pieces(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document encoded, and decoded again from its ids.

    One row per row of ``documents``: ``doc_id``, ``ids``, ``n_pieces`` and ``decoded``,
    which equals the text, and is empty for a null text.
    """
    content = read_file(spark, vocabulary_path(MODEL_FILE, tokenizers))
    documents = spread(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    return documents.select("doc_id", encoded(F.col("text"), content).alias("ids")).select(
        "doc_id", "ids", F.size("ids").cast("bigint").alias("n_pieces"), decoded(F.col("ids"), content).alias("decoded")
    )

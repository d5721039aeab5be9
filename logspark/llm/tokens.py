"""Exact token counts with a byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import json
import os
import re
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: How the vocabularies of this family cut a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_50k.tiktoken"

#: The pattern cuts a run of white space by stepping back through it, which takes stack space for
#: every character. Longer runs are cut here, at the same places.
LONGEST_BLANK = 100_000
#: White space as the pattern understands it.
BLANK = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"


@lru_cache(maxsize=2)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The encoding of a rank file's content: lines of a base64 token and its rank."""
    lines = (line.split() for line in ranks.splitlines() if line)
    vocabulary = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=vocabulary, special_tokens={})


def byte_characters() -> dict[str, int]:
    """The visible character that stands for each byte in a byte-level vocabulary file.

    Printable Latin-1 characters stand for themselves; the other bytes, in order, have the
    characters from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=2)
def byte_vocabulary(content: bytes) -> dict[bytes, int]:
    """The tokens' bytes and ids of a byte-level BPE vocabulary in JSON, without special tokens.

    Ids must be in the order of the merges, as they then serve as ranks.
    """
    file = json.loads(content)
    special = {t["content"] for t in file["added_tokens"]}
    ids, merges = file["model"]["vocab"], file["model"]["merges"]
    made = [ids["".join(m.split(" ") if isinstance(m, str) else m)] for m in merges]
    if made != sorted(made):
        raise ValueError("ids are not in the order of the merges")
    value = byte_characters()
    return {bytes(map(value.__getitem__, token)): i for token, i in ids.items() if token not in special}


@lru_cache(maxsize=2)
def vocabulary_encoding(content: bytes) -> tiktoken.Encoding:
    """The encoding of a JSON vocabulary, see :func:`byte_vocabulary`."""
    return tiktoken.Encoding("json", pat_str=PATTERN, mergeable_ranks=byte_vocabulary(content), special_tokens={})


def token_ids(encoding: tiktoken.Encoding, text: str, longest_blank: int = LONGEST_BLANK) -> np.ndarray:
    """The token ids of a text, however long its runs of white space are.

    The pattern takes such a run as one part, but for its last character when more text
    follows. So a long run is merged on its own and the texts beside it are encoded apart.
    """
    if len(text) <= longest_blank:
        return encoding.encode_to_numpy(text, disallowed_special=())
    parts, start = [], 0
    for blank in re.finditer(f"{BLANK}{{{longest_blank},}}", text):
        end = blank.end() if blank.end() == len(text) else blank.end() - 1
        parts.append(encoding.encode_to_numpy(text[start : blank.start()], disallowed_special=()))
        parts.append(np.array(encoding._encode_single_piece(text[blank.start() : end]), np.uint32))
        start = end
    return np.concatenate([*parts, encoding.encode_to_numpy(text[start:], disallowed_special=())])


def read_file(spark: SparkSession, path: str) -> bytes:
    """The bytes of a small file, wherever Spark can read it."""
    return bytes(spark.read.format("binaryFile").load(path).first()["content"])


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file in ``folder`` or, by default, in ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def token_count(text: Column, ranks: bytes) -> Column:
    """The number of tokens of a text column as a bigint; 0 for null and empty texts."""

    @F.pandas_udf("bigint")
    def count(texts: pd.Series) -> pd.Series:
        vocabulary = encoding(ranks)
        return pd.Series([len(token_ids(vocabulary, t or "")) for t in texts], dtype="int64")

    return count(text)

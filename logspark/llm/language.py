"""Language identification by compression.

A text is short when it is written in the language that the compressor has already seen.
Each language has a dictionary of sample text; every text is compressed with each of them,
and the smallest result names the language. When two languages are close, the text is
compressed again behind several separate passages of each language, which tells fractions
of a byte apart. What is still close is marked by a low score, for the caller to reject.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logspark.llm.sampling import fold, hashed_below
from logspark.session import spread

UNDETERMINED = "und"
#: Bytes of sample text in a language's dictionary, and documents they are taken from.
DICTIONARY_BYTES = 110_000
SAMPLE_DOCUMENTS = 400
#: Bytes that are compressed at once; longer texts are cut into equal blocks.
BLOCK_BYTES = 8_192
#: Separate passages of a language that close decisions are made with, and their length.
PASSAGES = 8
PASSAGE_BYTES = 1_500
#: A decision is close when the sizes differ by less than this share of the text.
CLOSE = 0.02
#: Scores below this are too uncertain to keep a document, however short it is.
LEAST_SCORE = 0.001
#: Texts of at least so many characters need this score. Of held-out documents 99.5 % have it;
#: of whole documents in a language that was left out of the samples, about one in fifteen.
CERTAIN_SCORE = 0.035
CERTAIN_LENGTH = 200

ONLY_LETTERS = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in range(256))
#: Letters, and a few signs such as fractions that count as word characters.
MAYBE_LETTER = re.compile(r"[^\W\d_]")


def has_letter(text: str) -> bool:
    return any(found[0].isalpha() for found in MAYBE_LETTER.finditer(text))


def letters(text: str) -> bytes:
    """The words of a text in lower case, without ASCII digits and signs."""
    return b" ".join(text.lower().encode("utf-8", "replace").translate(ONLY_LETTERS).split())


class Compressors:
    """The compressors of every language; ``samples`` maps a language to its sample text."""

    def __init__(self, samples: dict[str, bytes]):
        self.names = list(samples)
        quick = _parameters(zstandard.STRATEGY_DFAST, 4)
        self.whole = [_compressor(text[:DICTIONARY_BYTES], quick) for text in samples.values()]
        plain = zstandard.ZstdCompressor(compression_params=_parameters(zstandard.STRATEGY_BTOPT, 3))
        self.passages = []
        for text in samples.values():
            starts = range(0, min(len(text), PASSAGES * PASSAGE_BYTES), PASSAGE_BYTES)
            parts = [text[i : i + PASSAGE_BYTES] + b" " for i in starts]
            self.passages.append([(part, len(plain.compress(part))) for part in parts])
        self.plain = plain

    def identify(self, text: str | None) -> tuple[str, float]:
        """The language and how much larger the second best result was, from 0 to 1."""
        if not text or not has_letter(text) or not self.names:
            return UNDETERMINED, 0.0
        blocks = _blocks(letters(text))
        sizes = [float(sum(len(c.compress(b)) for b in blocks)) for c in self.whole]
        if len(sizes) == 1:
            return self.names[0], 1.0
        first, second = np.sort(sizes)[:2]
        if second - first < CLOSE * sum(map(len, blocks)) + 4:
            sizes = [
                sum(len(self.plain.compress(part + b)) - alone for part, alone in parts for b in blocks) / len(parts)
                for parts in self.passages
            ]
            first, second = np.sort(sizes)[:2]
        return self.names[int(np.argmin(sizes))], float(np.clip(1 - first / max(second, 1e-9), 0, 1))


def _parameters(strategy: int, shortest: int) -> zstandard.ZstdCompressionParameters:
    return zstandard.ZstdCompressionParameters(
        strategy=strategy, min_match=shortest, window_log=17, hash_log=15, chain_log=15, search_log=3,
        target_length=32, write_content_size=0, write_checksum=0, write_dict_id=0,
    )


def _compressor(sample: bytes, parameters: zstandard.ZstdCompressionParameters) -> zstandard.ZstdCompressor:
    # a dictionary has at least eight bytes
    dictionary = zstandard.ZstdCompressionDict(sample.ljust(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _blocks(text: bytes) -> list[bytes]:
    count = max(1, -(-len(text) // BLOCK_BYTES))
    width = max(1, -(-len(text) // count))
    return [text[i : i + width] for i in range(0, len(text), width)] or [b""]


@lru_cache(maxsize=2)
def _compressors(samples: tuple[tuple[str, bytes], ...]) -> Compressors:
    return Compressors(dict(samples))


def learn_languages(rows: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id") -> dict[str, bytes]:
    """Sample text of every language in ``rows``, most frequent language first.

    Rows without a language or text teach nothing. Each language gives about
    :data:`SAMPLE_DOCUMENTS` documents, and each of those a passage of at most
    ``4 * DICTIONARY_BYTES / SAMPLE_DOCUMENTS`` characters from anywhere in it.
    """
    rows = rows.filter(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(
        F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang")
    )
    counts = sorted(rows.groupBy("lang").count().collect(), key=lambda r: (-r["count"], r["lang"]))
    if not counts:
        return {}
    shares = F.create_map(*[F.lit(x) for r in counts for x in (r["lang"], min(1.0, SAMPLE_DOCUMENTS / r["count"]))])
    width = 4 * DICTIONARY_BYTES // SAMPLE_DOCUMENTS
    room = F.greatest(F.length("text") - width, F.lit(0)) + 1
    start = F.pmod(F.xxhash64("key", F.lit("start")), room).cast("int") + 1
    picked = rows.filter(hashed_below("key", shares[F.col("lang")])).select(
        "lang", F.xxhash64("key").alias("place"), F.substring("text", start, F.lit(width)).alias("text")
    )
    samples: dict[str, list[bytes]] = {r["lang"]: [] for r in counts}
    for row in sorted(picked.collect(), key=lambda r: (r["place"], r["text"])):
        samples[row["lang"]].append(letters(row["text"]))
    return {name: b" ".join(parts)[: 2 * DICTIONARY_BYTES] for name, parts in samples.items()}


def identified(text: Column, samples: dict[str, bytes]) -> Column:
    """Struct ``lang_pred string, score double`` for a text column.

    ``und`` with score 0 stands for a null text, one without letters, or no known language.
    """
    known = tuple(samples.items())

    @F.pandas_udf("lang_pred string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        model = _compressors(known)
        return pd.DataFrame([model.identify(t) for t in texts], columns=["lang_pred", "score"])

    return identify(text)


def is_known(text: Column, score: Column) -> Column:
    """Whether a text is in one of the learned languages, by its ``score``.

    Short texts say little about what they are not, so they need less than long ones.
    """
    share = F.least(F.length(text) / CERTAIN_LENGTH, F.lit(1.0))
    return score >= F.greatest(share * CERTAIN_SCORE, F.lit(LEAST_SCORE))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three of four folds of them.

    One row per row of ``documents``: ``doc_id``, ``held_out`` (its language was not
    learned from), ``lang_pred`` and ``score``. Copies get equal answers, and columns
    other than ``doc_id``, ``text`` and ``lang`` are not read.
    """
    documents = spread(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang"))
    held_out = fold("doc_id", 4) == 2
    samples = learn_languages(documents.filter(~held_out))
    return documents.select("doc_id", held_out.alias("held_out"), identified(F.col("text"), samples).alias("found")).select(
        "doc_id", "held_out", "found.lang_pred", "found.score"
    )

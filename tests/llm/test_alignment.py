"""Token alignment against a plain loop. The texts are made up for the tests."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from logspark.llm import alignment
from logspark.llm.tokens import encoding, token_ids, vocabulary_path

TEXTS = [
    None, "", " ", "a", "Hello  world,\n\nhow are you?", "naïve café — 東京 🙂", "x" * 300, " \t \n", "a▁b",
    "<|endoftext|> and </s> are plain text", " odd spaces ", "the same", "the same", "0123456789" * 5,
    "ends with spaces    ", "é‍", "\x00zero",
]


@pytest.fixture(scope="module")
def files():
    return [open(vocabulary_path(n), "rb").read() for n in (alignment.BYTE_FILE, alignment.PIECE_FILE)]


def by_hand(texts, files):
    """Groups of every text, from the public encoders and the definition of a group."""
    first = Tokenizer.from_buffer(files[0])
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_proto=files[1])
    pair = alignment.TokenizerPair(*files)
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        whole = (" " + text).encode() if text else b""
        if b"".join(pair.bytes_a[i] for i in a) != whole or b"".join(pair.bytes_b[i] for i in b) != whole:
            a = b = []
        ends_a, ends_b = np.cumsum([len(pair.bytes_a[i]) for i in a]), np.cumsum([len(pair.bytes_b[i]) for i in b])
        groups, start = [], 0
        for end in sorted(set(ends_a.tolist()) & set(ends_b.tolist())):
            groups.append(([i for i, e in zip(a, ends_a) if start < e <= end], [i for i, e in zip(b, ends_b) if start < e <= end]))
            start = end
        yield groups


def random_texts(n):
    rnd = random.Random(5)
    parts = ["the", " of", "ing", "Ä", "ß", " ", "  ", "\n", "7", "tion", "!?", "東", "q"]
    return ["".join(rnd.choices(parts, k=rnd.randrange(60))) for _ in range(n)]


def test_documents_equal_a_plain_loop(spark, files, tmp_path):
    texts = TEXTS + random_texts(150)
    df = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)], "doc_id bigint, text string, links string")
    df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    want = [*by_hand(texts, files)]
    links = Counter((a[-1], b[-1]) for groups in want for a, b in groups)
    highest = Counter()
    for (a, b), n in links.items():
        highest[b] = max(highest[b], n)
    got = {r.doc_id: r for r in alignment.document_alignment(spark, str(tmp_path)).collect()}
    assert len(got) == len(texts)
    for i, groups in enumerate(want):
        ends = [(a[-1], b[-1]) for a, b in groups]
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        assert tuple(got[i]) == (
            i, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(groups),
            sum(links[e] == highest[e[1]] for e in ends), sum(links[e] for e in ends),
            hashlib.sha256(text.encode()).hexdigest() if text else "",
        ), texts[i]
    assert [got[i].n_a for i in (0, 1, TEXTS.index("a▁b"))] == [0, 0, 0]


def test_token_lists_carry_their_groups(spark, files):
    texts = TEXTS + random_texts(30)
    df = spark.createDataFrame(list(enumerate(texts)), "page bigint, body string")
    rows = {r.page: r for r in alignment.aligned_tokens(df, "page", "body", *files).collect()}
    for i, groups in enumerate(by_hand(texts, files)):
        assert rows[i].a == [t for a, _ in groups for t in a] and rows[i].b == [t for _, b in groups for t in b]
        assert rows[i].groups_a == [g for g, (a, _) in enumerate(groups) for _ in a]
        assert rows[i].groups_b == [g for g, (_, b) in enumerate(groups) for _ in b]


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert alignment.document_alignment(spark, str(tmp_path)).count() == 0


def test_long_chains_of_overlaps():
    # no offset is shared before the last: one group, found in a few doublings
    n = 100_000
    a, b = np.arange(2, 2 * n + 1, 2), np.append(np.arange(1, 2 * n, 2), 2 * n)
    groups_a, groups_b = alignment.overlap_groups(a, b)
    assert not groups_a.any() and not groups_b.any()


def test_long_white_space_keeps_its_tokens():
    ranks = encoding(open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb").read())
    rnd = random.Random(6)
    parts = ["a", "b c", " ", "   ", "\n", "\t\t", " ", "\x1c", "'s", "9", "é"]
    for _ in range(500):
        text = "".join(rnd.choices(parts, k=rnd.randrange(1, 30)))
        for longest in (2, 3, 5):
            assert token_ids(ranks, text, longest).tolist() == ranks.encode_ordinary(text)
    assert len(token_ids(ranks, "a" + " " * 2_000_000 + "b")) == 2_000_001

"""Operators on single texts. All texts are made up for the tests."""

import os

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logspark.llm import language, pieces, quality, toxicity
from logspark.llm.lengths import length_histogram, tokens_within
from logspark.llm.sampling import passages

TEXTS = st.text(st.sampled_from("abetheinrs  \n\té世😀0.,<>x"), max_size=40)


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE), "rb") as file:
        return file.read()


def test_pieces_equal_the_public_encoder(model):
    own, known = pieces.PieceModel(model), sentencepiece.SentencePieceProcessor(model_proto=model)

    @settings(max_examples=400, deadline=None)
    @given(TEXTS)
    def check(text):
        ids = own.encode(text)
        assert ids.tolist() == known.encode(text)
        assert own.decode(ids) == text

    check()
    assert own.encode(None).tolist() == own.encode("").tolist() == []


def test_words_read_together_have_the_same_pieces(model):
    rng = np.random.default_rng(1)
    parts = ["the", "ing", "tion", "é", "ß", "\n", "\t", "\x00", "7", ",", "世", "😀", "~", " ", "  ", "x" * 30, "â\x80", "re", "an"]
    texts = ["".join(rng.choice(parts, rng.integers(1, 40))) for _ in range(3_000)]
    own, known = pieces.PieceModel(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    own.prepare([*texts[:2_000], None, ""])
    read = len(own)
    assert read > 1_000
    assert [own.encode(t).tolist() for t in texts] == known.encode(texts)


def test_unigram_scores_find_the_best_way(model):
    own = pieces.PieceModel(model)
    own.scores = {"a": -2.0, "b": -2.0, "c": -3.0, "ab": -3.5, "bc": -2.5, "abc": -6.0}
    own.ids = {p: i for i, p in enumerate(own.scores)}
    own.merges = False
    own.automaton = pieces.ahocorasick.Automaton()
    for piece in own.ids:
        own.automaton.add_word(piece, piece)
    own.automaton.make_automaton()
    assert own.segment("abcab") == ["a", "bc", "ab"]
    assert own.segment("aXb") == ["a", "X", "b"]


def test_histogram_answers_every_limit(spark):
    lengths = [0, 3, 3, 5, 1500, 1500, 4000]
    df = spark.createDataFrame([(n,) for n in [*lengths, None]], "n_tokens bigint")
    histogram = length_histogram(df)
    rows = {r.n_tokens: r for r in histogram.collect()}
    for n, row in rows.items():
        assert row.documents == lengths.count(n)
        assert row.documents_from == sum(x >= n for x in lengths)
        assert row.tokens_from == sum(x for x in lengths if x >= n)
        assert row.tokens_kept == sum(min(x, n) for x in lengths)
        assert row["quantile"] == pytest.approx(sum(x <= n for x in lengths) / len(lengths))
    assert [tokens_within(histogram, k) for k in (0, 4, 9999)] == [sum(min(x, k) for x in lengths) for k in (0, 4, 9999)]
    assert length_histogram(df.limit(0)).count() == 0


def test_language_by_compression(spark):
    words = {"one": "bala bulo bilu bola lubo", "two": "kate kite tuke koti teki"}
    rng = np.random.default_rng(0)
    rows = [(i, " ".join(rng.choice(w.split(), 60)), name) for i, (name, w) in enumerate(list(words.items()) * 30)]
    df = spark.createDataFrame([*rows, (90, None, "one"), (91, "x", None)], "doc_id bigint, text string, lang string")
    samples = language.learn_languages(df)
    assert set(samples) == set(words)
    asked = spark.createDataFrame([(0, "bulo bala lubo"), (1, "TEKI kite koti!"), (2, "123 ?!"), (3, None), (4, "")], "id int, text string")
    found = {r.id: r.found for r in asked.select("id", language.identified(F.col("text"), samples).alias("found")).collect()}
    assert [found[i].lang_pred for i in range(5)] == ["one", "two", "und", "und", "und"]
    assert not language.has_letter("½ ² 12_") and language.has_letter("½ é")
    assert found[3].score == 0 and language.learn_languages(df.limit(0)) == {}


def test_gibberish_is_no_known_language(spark):
    words = {"one": "bala bulo bilu bola lubo", "two": "kate kite tuke koti teki"}
    rng = np.random.default_rng(0)
    rows = [(i, " ".join(rng.choice(w.split(), 60)), name) for i, (name, w) in enumerate(list(words.items()) * 30)]
    samples = language.learn_languages(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    noise = ["".join(rng.choice(list("cdfghjmnpqrsvwxyz   "), 1500)) for _ in range(20)]  # made up: random letters
    asked = spark.createDataFrame([(t,) for t in [*noise, rows[0][1], "teki koti", "12 ?", None]], "text string")
    found = language.identified(F.col("text"), samples)
    kept = asked.filter(language.is_known(F.col("text"), found["score"])).collect()
    assert {r.text for r in kept} == {rows[0][1], "teki koti"}
    assert asked.filter(found["score"] >= language.LEAST_SCORE).count() > 2  # the score alone is not enough


def test_network_learns_bytes_and_reads_whole_texts():
    rng = np.random.default_rng(0)
    plain = [" ".join(rng.choice(["lo", "mi", "sa"], 80)) for _ in range(60)]
    noisy = [" ".join(rng.choice(["lo##", "mi##", "sa##"], 80)) for _ in range(60)]
    network = quality.train(plain[:50] + noisy[:50], np.repeat([1, 0], 50))
    assert min(map(network.score, plain[50:])) > 0.5 > max(map(network.score, noisy[50:]))
    assert 0 <= network.score(None) == network.score("") <= 1
    assert quality.train([], np.array([])).score("any text") == 0.5  # nothing learned, nothing rejected
    text = "x" * 700_000  # more chunks than are computed at once
    assert sum(len(c) for c in quality.cut(text.encode())) >= len(text)
    assert 0 <= network.score(text) <= 1


def test_toxic_sentences_are_found():
    clean, toxic = "Plain words go here. More of them follow.", "Plain words go here. You vilewort follow."
    texts, labels = [f"{t} n{i}" for i in range(40) for t in (clean, toxic)], np.array([0, 1] * 40)
    weights, bias = toxicity.learn_toxicity(texts, labels)
    found = toxicity.toxic_sentences("All is well. What a vilewort! Good.", weights, bias)
    assert [s for s, _ in found] == ["What a vilewort!"] and found[0][1] > 0.5
    assert toxicity.toxic_sentences(clean, weights, bias) == toxicity.toxic_sentences(None, weights, bias) == []
    assert toxicity.noisy_or([]) == 0 and toxicity.noisy_or([0.5, 0.5]) == 0.75
    assert toxicity.learn_toxicity([], np.array([])) == ({}, 0.0)


def test_long_texts_are_learned_from_in_passages(spark):
    rows = [(1, "short"), (2, "a" * 60_000 + "b" * 60_000), (3, None)]
    df = spark.createDataFrame(rows, "id int, text string").select("id", passages(F.col("text"), 50_000).alias("text"))
    got = {r.id: r.text for r in df.collect()}
    assert got[1] == "short" and got[3] is None
    assert got[2].replace("\n", "") == "a" * 25_000 + "b" * 25_000

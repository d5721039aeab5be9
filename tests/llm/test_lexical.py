"""Ranked search against a plain loop over all documents. All texts are made up for the tests."""

import math
import random
import re

from logspark.llm import lexical

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def split(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return TERM.findall(lower)


def by_hand(documents, items, k):
    words = {i: split(t) for i, t in documents}
    filled = [w for w in words.values() if w]
    n_docs, total = len(filled), sum(map(len, filled))
    for item, text in items:
        scores = []
        for doc, held in words.items():
            score = 0
            for term in set(split(text)):
                df, tf = sum(term in w for w in filled), held.count(term)
                if tf:
                    factor = 100 - 90 + (90 * len(held) * n_docs) // total
                    weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
                    score += weight * ((1000000000 * tf) // (1000 * tf + 8 * factor))
            scores.append((-score, doc))
        yield from ((item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1) if score)


def tables():
    rnd = random.Random(3)
    words = ["Alpha", "beta", "gamma", "ÉTÉ", "été", "x1", "don't", "a_b", "東京", "zeta", "rare", "İx", "the", "the", "the"]
    documents = [(i, " ".join(rnd.choices(words, k=rnd.randrange(1, 12)))) for i in range(300)]
    documents += [(i, "same words beta rare beta") for i in range(300, 340)]  # a class of many copies
    documents += [(400, None), (401, ""), (402, " .,- "), (403, "beta " * 5000), (404, "rare\x00rare\tRARE")]
    rnd.shuffle(documents)
    items = [(i, " ".join(rnd.choices(words, k=5))) for i in range(12)]
    return documents, items + [(20, "beta beta rare"), (21, None), (22, ""), (23, "unknown"), (24, "same")]


def test_search_equals_a_plain_loop(spark, tmp_path):
    documents, items = tables()
    df = spark.createDataFrame([(*d, 1, 2) for d in documents], "doc_id bigint, text string, score int, n int").repartition(5)
    df.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(*i, 1) for i in items], "item_id int, text string, terms int").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = lexical.ranked_documents(spark, str(tmp_path))
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == sorted(by_hand(documents, items, 10))


def test_small_parts_give_the_same(spark, monkeypatch):
    documents, items = tables()
    monkeypatch.setattr(lexical, "SCORES_HELD", 40)
    df = spark.createDataFrame(documents, "doc_id bigint, text string")
    asked = spark.createDataFrame(items, "item_id int, text string")
    assert sorted(map(tuple, lexical.search(df, asked, 3).collect())) == sorted(by_hand(documents, items, 3))


def test_missing_rows_and_keys(spark):
    df = spark.createDataFrame([(1, "one two"), (None, "one"), (2, "two")], "doc_id bigint, text string")
    asked = spark.createDataFrame([(7, "one"), (7, "two"), (None, "two")], "item_id int, text string")
    found = [(r.item_id, r["rank"], r.doc_id) for r in lexical.search(df, asked, 5).collect()]
    assert sorted(found, key=str) == sorted([(7, 1, 1), (7, 2, 2), (None, 1, 2), (None, 2, 1)], key=str)
    assert lexical.search(df.limit(0), asked, 5).count() == 0
    assert lexical.search(df, asked.limit(0), 5).count() == 0

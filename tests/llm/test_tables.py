"""Operators on whole tables against brute force. All rows are made up for the tests."""

import random
from itertools import combinations

import pytest

from corpus_pipeline import STAGES
from logspark.llm import fingerprints, neardup, packing, urls, vectors

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def test_vectors_equal_brute_force(spark):
    rnd = random.Random(1)
    rows = [(i, [rnd.randint(-9, 9) for _ in range(4)]) for i in range(300)]
    df = spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>")
    got = {tuple(r) for r in vectors.search(df.filter("vec_id % 50 = 0"), df, 5).collect()}
    want = set()
    for q, a in rows[::50]:
        scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in rows if i != q)[:5]
        want |= {(q, rank, i, -score) for rank, (score, i) in enumerate(scores, 1)}
    assert got == want
    assert vectors.search(df.limit(0), df, 5).count() == 0


def test_vectors_of_uneven_size_and_repeated_ids(spark):
    rnd = random.Random(5)
    rows = [(i, [rnd.randint(-(2**rnd.randrange(1, 24)), 2**20) for _ in range(3 if i % 10 else 2)]) for i in range(200)]
    rows += [(7, rows[7][1]), (7, [2**24, 0, -1]), (300, [5]), (301, [0, 0, 0])]
    df = spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>")
    asked = [r for r in rows if r[0] in (1, 50, 300, 301)]
    got = sorted(tuple(r) for r in vectors.search(df.filter("vec_id IN (1, 50, 300, 301)"), df, 4).collect())
    want = []
    for q, a in asked:
        scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in rows if i != q and len(a) == len(b))[:4]
        want += [(q, rank, i, -score) for rank, (score, i) in enumerate(scores, 1)]
    assert got == sorted(want)


def test_vectors_with_gaps_take_no_part(spark, scratch):
    rows = [(0, [1.0, 0.5]), (1, [0.5, 0.5]), (2, None), (3, []), (4, [None, 1.0]), (5, [float("nan"), 1.0]), (6, [float("inf"), 1.0]), (50, [float("nan")])]
    spark.createDataFrame(rows, "vec_id bigint, embedding array<float>").write.parquet(f"{scratch}/embeddings.parquet")
    assert [tuple(r) for r in vectors.nearest_embeddings(spark, scratch).collect()] == [(0, 1, 1, 256 * 128 + 128 * 128)]


def near_duplicates_by_hand(rows, width, percent):
    sets, name = {}, {}
    for i, text in rows:
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
        name[i] = i
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    for _ in rows:
        for a, b in links:
            name[a] = name[b] = min(name[a], name[b])
    return name


def test_near_duplicates_equal_brute_force(spark):
    rnd = random.Random(2)
    base = [f"w{i}" for i in range(80)]
    rows = [(1, None), (2, ""), (3, "One two"), (4, "one  TWO"), (5, "one two three")]
    for i in range(10, 40):  # copies with a few changed words, some linked only through others
        words = list(base)
        for _ in range(rnd.randrange(4)):
            words[rnd.randrange(80)] = f"x{rnd.randrange(6)}"
        rows.append((i, " ".join(words)))
    df = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {r.doc_id: r.component_id for r in neardup.near_duplicates(df, 3, 85).collect()}
    assert got == near_duplicates_by_hand(rows, 3, 85)


def test_links_far_from_the_least_copy_are_found(spark):
    rnd = random.Random(4)
    base, rows = [f"w{i}" for i in range(120)], []
    for group in range(40):  # made-up texts: most groups are too far from the first text to link with it
        words = list(base)
        for _ in range(group % 9):
            words[rnd.randrange(120)] = f"x{rnd.randrange(9)}"
        for _ in range(5):
            copy = words[: 120 - rnd.randrange(6)]
            for _ in range(rnd.randrange(4)):
                copy[rnd.randrange(len(copy))] = f"y{rnd.randrange(4)}"
            rows.append((len(rows), " ".join(copy)))
    df = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {r.doc_id: r.component_id for r in neardup.near_duplicates(df, 3, 85).collect()}
    want = near_duplicates_by_hand(rows, 3, 85)
    assert got == want and 5 < len(set(want.values())) < 150


def test_texts_of_one_template_link_only_where_they_are_alike(spark):
    rnd, template, rows = random.Random(6), [f"w{i}" for i in range(100)], []
    for page in range(150):  # made-up pages: most differ too much, some add little, some share a section
        own = [f"o{page}x{k}" for k in range(rnd.choice([8, 9, 11, 14, 17]))]
        section = [f"s{page % 3}x{k}" for k in range(rnd.choice([0, 0, 8, 16]))]
        rows.append((page, " ".join([*template, *section, *own])))
    df = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {r.doc_id: r.component_id for r in neardup.near_duplicates(df, 3, 85).collect()}
    want = near_duplicates_by_hand(rows, 3, 85)
    assert got == want and 10 < len(set(want.values())) < 140


def test_pages_that_only_share_a_template_are_not_compared(spark):
    template = " ".join(f"w{i}" for i in range(100))
    rows = [(i, template + "".join(f" o{i}x{k}" for k in range(12))) for i in range(200)]  # made-up pages
    texts = spark.createDataFrame(rows, "doc_id bigint, text string")
    stars = texts.selectExpr("0L AS center", "doc_id AS node", "110L AS size", "doc_id AS component")
    assert neardup._possible(stars, texts, 3, 85).count() == 0


def test_rows_without_id_hide_no_links(spark):
    words = [f"w{i}" for i in range(80)]
    text, near = " ".join(words), " ".join([*words, "more"])
    rows = [(None, text), (7, text), (5, text), (9, near), (8, near + " words"), (None, "no other copy")]
    got = neardup.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"), 3, 85).collect()
    assert {(r.doc_id, r.n_shingles > 2, r.component_id) for r in got} == {(i, True, 5) for i in (None, 5, 7, 8, 9)} | {(None, False, None)}


def test_packing_is_whole_and_free_of_conflicts(spark):
    rnd = random.Random(3)
    rows = [(i, "ab" * rnd.randrange(1, 6000), None, f"s{min(i % 7, 3)}", 0) for i in range(200)] + [(900, None, None, None, None), (901, "", None, None, 0)]
    source = {r[0]: r[3] for r in rows}
    got = packing.pack_texts(spark.createDataFrame(rows, DOCUMENTS)).collect()
    total, members = {}, {}
    for r in got:
        total[r.sequence] = total.get(r.sequence, 0) + r.length
        members.setdefault(r.sequence, []).append(source[r.doc_id])
    assert max(total.values()) <= packing.CONTEXT and sum(total.values()) == sum(len(r[1] or "") for r in rows)
    assert all(len(m) == len(set(m)) for m in members.values())


def test_near_copies_never_share_a_sequence(spark, scratch):
    texts = []
    for i in range(20):  # near copies with one changed word, and copies that differ in signs only
        words = [f"w{k}" for k in range(60)]
        texts.append(" ".join([*words[:30], f"x{i}", *words[30:]]))
    texts += ["-".join(f"v{k}" for k in range(50)), ", ".join(f"v{k}" for k in range(50))]
    rows = [(i, text, None, f"s{i}", len(text)) for i, text in enumerate(texts)]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{scratch}/documents.parquet")
    got = {r.doc_id: r.sequence for r in packing.packed_documents(spark, scratch).collect()}
    assert len(got) == len(rows)
    assert len({got[i] for i in range(20)}) == 20 and got[20] != got[21]


def test_fingerprints_recover_the_difference(spark):
    one, two = ("".join(f"{w} sentence {i}. " for i in range(300)) for w in ("First", "Other"))
    keys = [fingerprints.digests(t) for t in (one, one + "More.", two, "")]
    near = fingerprints.likeness([keys[0], keys[0], keys[0], keys[3]], [keys[0], keys[1], keys[2], keys[3]])
    assert near[0] == near[3] == 1 and 0.99 < near[1] < 1 and near[2] < 0.01
    rows = [(3, "aaa bbb"), (2, None), (1, "cccc")]
    df = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = fingerprints.beside_next(df).mapInArrow(fingerprints.compare_with_next, fingerprints.SCHEMA).collect()
    edits = ["aaa ", "", "ccaa"]
    assert {r.doc_id: r.edited_sha256 for r in got} == {i: fingerprints.hashlib.sha256(e.encode()).hexdigest() for (i, _), e in zip(rows, edits)}


def test_urls(spark):
    rows = [(1, "HTTP://A.Example.ORG/es/5?x"), (2, "https://b.com/de/1#t"), (3, "https://b.net/x"), (4, None), (5, "no url"), (6, "x://example.org/en/12")]
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judged(spark.createDataFrame(rows, "page_id bigint, url string")).collect()}
    assert got[1] == ("a.example.org", "/es/5", "example.org/es/", "block")
    assert got[2] == ("b.com", "/de/1", "com/de/", "block")
    assert got[6][2:] == ("example.org/en/1", "block")
    assert got[3][:3] == ("b.net", "/x", None) and got[4][:3] == got[5][:3] == ("", "", None)


def test_branches_deep_in_a_path_are_told_apart(spark):
    paths = [(f"/a/b/c/d/{kind}/{i}-{kind[0]}x{i * 7}", int(kind == "casino") if i % 2 else None) for kind in ("casino", "news") for i in range(60)]
    rows = [("h.example", path, bad) for path, bad in paths] + [("h.example", "/", None), ("", "", None), ("other.example", "/a/b", None)]
    found = urls.template_verdicts(spark.createDataFrame(rows, "host string, path string, blocked int")).collect()
    verdicts = {r.template: r.template_verdict for r in found if r.host == "h.example"}
    assert {v for t, v in verdicts.items() if "/casino/" in t} == {"block"}
    assert {v for t, v in verdicts.items() if "/news/" in t} == {"allow"}
    assert len(found) == len({(r.host, tuple(r.segments)) for r in found})
    assert urls.template_verdicts(spark.createDataFrame([], "host string, path string, blocked int")).count() == 0


@pytest.mark.parametrize("name,stage", STAGES[1:])
def test_stages_take_odd_and_empty_tables(spark, name, stage):
    text = "The quick words of a plain text go on and on for a while."
    df = spark.createDataFrame([(1, text, "en", "a", 9), (1, text, "en", "a", 9), (2, None, None, None, None)], DOCUMENTS)
    assert stage(spark, df, "").count() <= 3
    assert stage(spark, df.limit(0), "").count() == 0

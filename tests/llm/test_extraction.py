"""Main text of pages. All pages are made up for the tests."""

import random

from logspark.llm.extraction import LONG_RUN, main_text, page_texts, read_page

PAGE = """<!DOCTYPE html><html><head><title>Site</title><style>p{}</style><script>var t="</p><article>no";</script></head>
<body><header>Our site</header><nav><ul><li><a href="/a">Home</a></li></ul></nav><div class="cookie-notice">We use cookies</div>
<article><h1>Fish &amp; chips</h1><p><b>Bold<br>start<p>Second&nbsp; para\tgraph &lt;here&gt;<!-- not this --></p>
<div class='ad box'><p>Buy now</p></div><form><p>Your mail</p></form><blockquote>A quote, 1 < 2</blockquote>
<section id=comments><p>First!</p></section><p>Last &amp</p></article><aside>More</aside><footer>&copy; us</footer>"""


def texts(spark, rows, **names):
    df = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    return [(r.page_id, r.text) for r in main_text(df, **names).collect()]


def test_article_of_a_page():
    page = read_page(PAGE)
    assert page.article == ["Fish & chips", "Bold start", "Second para graph <here>", "A quote, 1 < 2", "Last &"]
    assert page.unmarked == []


def test_odd_markup():
    assert read_page(None).unmarked == read_page("").unmarked == read_page("<p> <br> </p>").unmarked == []
    assert read_page("plain text").unmarked == ["plain text"]
    assert read_page("<p>never <b>closed").unmarked == ["never closed"]
    assert read_page('<p title="a > b">x</p></div></article><p>y').unmarked == ["x", "y"]
    assert read_page('<p>open <a href="x>quote</a> stays').unmarked == ["open quote stays"]
    assert read_page("<script>var x = 1").unmarked == []
    assert read_page("<ARTICLE>Loud</ARTICLE>rest").article == ["Loud"]
    assert len(read_page("<article><p>" + "word " * 300_000).article[0]) == 1_499_999


def plain_loop(pages):
    """Blocks of pages without articles that runs of other pages of the host don't mostly cover."""
    words = {i: " ".join(b).split() for i, _, b in pages}
    for i, host, blocks in pages:
        others = {
            tuple(words[j][k : k + LONG_RUN])
            for j, h, _ in pages if h == host and words[j] != words[i]
            for k in range(len(words[j]) - LONG_RUN + 1)
        }
        covered = set()
        for k in range(len(words[i]) - LONG_RUN + 1):
            if tuple(words[i][k : k + LONG_RUN]) in others:
                covered.update(range(k, k + LONG_RUN))
        kept, start = [], 0
        for block in blocks:
            places = range(start, start := start + len(block.split()))
            if sum(p in covered for p in places) <= len(places) / 2:
                kept.append(block)
        yield i, "\n".join(kept)


def test_repeated_runs_of_a_host_are_removed(spark):
    rnd = random.Random(8)
    menu, foot = ["Home", "News", "About us", "Contact", "Sign in", "Help"], ["All rights reserved by the people who run this site"]
    pages = []
    for i in range(60):
        text = [" ".join(rnd.choice("abcdefghijklmnop") * 3 + str(rnd.randrange(40)) for _ in range(rnd.randrange(3, 30))) for _ in range(4)]
        pages.append((i, f"h{i % 3}.example", (menu if i % 3 else []) + text + foot))
    pages.append((100, "h1.example", pages[1][2]))  # a copy is no reason to drop its text
    rows = [(i, f"https://{h.upper()}/{i}", "".join(f"<div>{b}</div>" for b in blocks)) for i, h, blocks in pages]
    found = dict(texts(spark, rows))
    assert found == dict(plain_loop(pages))
    assert "rights" not in found[0] and "Home" not in found[1] and found[100] == found[1] != ""


def test_articles_stay_whole_and_rows_stay_apart(spark, tmp_path):
    article = "<article><p>" + "the same long passage again and again in many pages </p></article>"
    rows = [(i, "https://a.example/", article) for i in range(3)] + [(3, None, None), (3, "x", ""), (None, "http://[", "<p>hi</p>"), (7, "u", article)]
    text = "the same long passage again and again in many pages"
    want = [(0, text), (1, text), (2, text), (3, ""), (3, ""), (None, "hi"), (7, text)]
    assert sorted(texts(spark, rows), key=str) == sorted(want, key=str)
    df = spark.createDataFrame([(*r, "x") for r in rows], "page_id bigint, url string, html string, text string")
    df.write.parquet(f"{tmp_path}/pages.parquet")
    found = page_texts(spark, str(tmp_path))
    assert found.columns == ["page_id", "url", "text", "n_chars"]
    assert sorted(r.n_chars for r in found.collect()) == sorted(len(t) for _, t in want)
    assert texts(spark, []) == []

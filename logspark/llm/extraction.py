"""The main text of web pages.

A page that marks its article (``article`` or ``main``) is taken at its word: the blocks inside are
its text, whatever other pages repeat of them. On all other pages the host's own repetitions tell
boilerplate from text. The words outside articles make a stream for every page. All suffixes of a
host's streams are sorted by their first words, as in a suffix array, but spread over the cluster:
suffixes that begin alike meet as one group, and where these come from different streams, a long
run is repeated. A block that is mostly covered by such runs is boilerplate; unique ones stay.

Menus, adverts, comments and the like are dropped wherever markup or class names give them away.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logspark.session import new_folder, spread

#: Words that a run must have at least to count as repeated.
LONG_RUN = 8
#: A block is boilerplate when repeated runs cover more than this share of its words.
MOSTLY = 0.5

#: Elements whose content is no text of the page.
HIDDEN = "script|style|noscript|template|textarea|title|iframe|object|svg|math|select"
#: Elements around menus, adverts and forms.
BESIDE = {"nav", "aside", "footer", "form", "menu", "dialog", "button"}
#: Elements that hold the article.
ARTICLE = {"article", "main"}
#: Words in a class, id or role that give away what is no article.
GIVEAWAYS = set(
    "ad ads advert adverts advertisement sponsor sponsored promo banner menu nav navbar navigation breadcrumb breadcrumbs "
    "sidebar footer comment comments replies disqus cookie cookies consent gdpr notice newsletter subscribe share sharing "
    "social related popup modal pagination".split()
)
#: Elements that stand inside a line of text; all others begin a new block.
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
#: Elements whose end tag is often left out.
OPEN_ENDED = set("p li td th tr dt dd option".split())
#: Elements without an end tag.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(?P<hidden>{HIDDEN})(?=[\s/>])[^>]*+>.*?(?:</(?P=hidden)\s*+>|\Z)"
    r"""|<(?P<end>/?)(?P<name>[a-z][^\s/>]*+)(?P<rest>(?:[^>"']|"[^"]*+"|'[^']*+')*+)>"""
    r"|<[a-z/!?][^>]*+>",
    re.IGNORECASE | re.DOTALL,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.IGNORECASE)
NAME_PARTS = re.compile(r"[^a-z0-9]+")


@dataclass
class Page:
    """The blocks of a page in order: of its article, and of what lies outside without being given
    away as a menu or the like. ``outside`` holds the words of all blocks outside the article."""

    has_article: bool = False
    article: list[str] = field(default_factory=list)
    unmarked: list[str] = field(default_factory=list)
    outside: list[str] = field(default_factory=list)


def read_page(source: str | None) -> Page:
    """Cuts a page into blocks. White space in a block becomes one space, character references are
    decoded, tags that were never closed end with the element around them."""
    page, parts, start = Page(), [], 0
    source = source or ""
    opened: list[tuple[str, bool, bool]] = []  # name, inside an article, beside the text
    inside = beside = False

    def close_block() -> None:
        words = "".join(parts).split()
        parts.clear()
        if not words:
            return
        if inside and not beside:
            page.article.append(" ".join(words))
        else:
            page.outside.extend(words)
            if not beside:
                page.unmarked.append(" ".join(words))

    for tag in MARKUP.finditer(source):
        if tag.start() > start:
            parts.append(html.unescape(source[start : tag.start()]))
        start = tag.end()
        name = (tag["name"] or "").lower()
        if not name or name in INLINE:
            if name == "br":
                parts.append(" ")
            continue
        close_block()
        if tag["end"]:
            depth = next((i for i in range(len(opened) - 1, -1, -1) if opened[i][0] == name), None)
            if depth is not None:
                inside, beside = opened[depth][1:]
                del opened[depth:]
        elif name not in VOID and not tag["rest"].endswith("/"):
            is_beside = name in BESIDE or (name == "header" and not inside) or given_away(tag["rest"])
            if is_beside or name not in OPEN_ENDED:
                opened.append((name, inside, beside))
                inside, beside = inside or name in ARTICLE, beside or is_beside
                page.has_article |= inside and not beside
    parts.append(html.unescape(source[start:]))
    close_block()
    return page


def given_away(attributes: str) -> bool:
    """Whether a class, id or role names something that is no article."""
    if "=" not in attributes:
        return False
    names = (part for found in NAMES.findall(attributes) for part in NAME_PARTS.split("".join(found).lower()))
    return any(name in GIVEAWAYS for name in names)


def host_of(url: str | None) -> str:
    """The lower-case host of a url; empty if it has none."""
    try:
        return urlsplit(url or "").hostname or ""
    except ValueError:
        return ""


def run_hashes(words: list[str]) -> list[int]:
    """A 64-bit hash of the run of :data:`LONG_RUN` words at each position."""
    runs = range(len(words) - LONG_RUN + 1)
    return [np.int64(np.uint64(xxhash.xxh3_64_intdigest(" ".join(words[i : i + LONG_RUN])))).item() for i in runs]


def unique_blocks(blocks: list[str], repeated: set[int]) -> list[str]:
    """The blocks that repeated runs, given by the positions of their first words, don't mostly cover."""
    covered = np.zeros(sum(len(b.split()) for b in blocks) + 1, np.int64)
    for position in repeated:
        covered[position] += 1
        covered[min(position + LONG_RUN, len(covered) - 1)] -= 1
    covered, kept, start = np.cumsum(covered) > 0, [], 0
    for block in blocks:
        end = start + len(block.split())
        if covered[start:end].mean() <= MOSTLY:
            kept.append(block)
        start = end
    return kept


_READ = "page bigint, id {}, url string, host string, text string, blocks array<string>, stream bigint, runs array<bigint>"


def main_text(pages: DataFrame, key: str = "page_id", url: str = "url", source: str = "html") -> DataFrame:
    """The main text of every page: ``key, url, text``, blocks on lines of their own.

    A null or empty page has an empty text, and so has one whose article is empty. Pages without a
    host are compared with each other. Copies of a page don't make its text boilerplate, as equal
    streams count once. Repeated rows and rows with equal or null keys each have their own result.
    """
    spark = pages.sparkSession
    key_type = pages.select(key).schema[0].dataType.simpleString()
    schema = _READ.format(key_type)
    names = [column.split()[0] for column in schema.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for address, content in zip(batch.column(2).to_pylist(), batch.column(3)):
                page = read_page(content.as_py())
                words = page.outside if page.has_article else " ".join(page.unmarked).split()
                stream = np.int64(np.uint64(xxhash.xxh3_64_intdigest(" ".join(words)))).item()
                text = "\n".join(page.article) if page.has_article else None
                rows.append((host_of(address), text, [] if page.has_article else page.unmarked, stream, run_hashes(words)))
            kinds = [pa.string(), pa.string(), pa.list_(pa.string()), pa.int64(), pa.list_(pa.int64())]
            made = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], *made], names)

    numbered = spread(pages.select(key, url, source)).select(F.monotonically_increasing_id(), key, url, source)
    written = new_folder(spark, "page-blocks")
    numbered.mapInArrow(read, schema).write.option("compression", "zstd").parquet(written)
    blocks = spark.read.schema(schema).parquet(written)

    runs = blocks.select("host", "stream", F.explode("runs").alias("run"))
    streams = runs.groupBy("host", "run").agg(F.min("stream").alias("least"), F.max("stream").alias("largest"))
    repeated = streams.filter("least != largest").select("host", "run")
    unmarked = blocks.filter("text IS NULL")
    places = unmarked.select("page", "host", F.posexplode("runs").alias("position", "run"))
    covered = places.join(repeated, ["host", "run"], "left_semi").groupBy("page").agg(F.collect_list("position").alias("covered"))

    @F.arrow_udf("string")
    def keep_unique(lists: pa.Array, positions: pa.Array) -> pa.Array:
        pairs = zip(lists.to_pylist(), positions.to_pylist())
        return pa.array(["\n".join(unique_blocks(b, set(p or ()))) for b, p in pairs], pa.string())

    judged = unmarked.join(covered, "page", "left").select("id", "url", keep_unique("blocks", "covered").alias("text"))
    found = blocks.filter("text IS NOT NULL").select("id", "url", "text").unionByName(judged)
    return found.select(F.col("id").alias(key), F.col("url").alias(url), "text")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page with its length: ``page_id, url, text, n_chars``."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    return main_text(pages).withColumn("n_chars", F.char_length("text").cast("bigint"))

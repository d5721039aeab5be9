"""URL filter: path templates that are learned from labelled urls.

Each host has a tree of path templates. Segments that vary, such as numbers or names that
hardly repeat, become wildcards, so a few templates cover many pages. A branch whose share of
blocked pages does not differ from its parent's by more than chance is merged with it. The
share, smoothed by that of the parent, then decides whether a template is rejected.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logspark.session import materialize

#: Different names under one parent, and their share of its pages, that make a level vary.
MANY_NAMES = 20
NAMES_A_PAGE = 0.5
#: Pages that the parent's share counts as, and the share from which a template is rejected.
PRIOR_PAGES = 5.0
REJECTED = 0.5
#: Standard errors within which a branch is like its parent.
ALIKE = 2.0


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with its subdomains and all paths that start alike."""

    verdict: str
    prefix: str

    def fits(self) -> Column:
        host, slash, path = self.prefix.partition("/")
        inside = (F.col("host") == host) | F.col("host").endswith("." + host)
        return inside & F.col("path").startswith(slash + path)


RULES = (
    Rule("allow", "org/"),
    Rule("block", "example.org/es/"),
    Rule("block", "example.org/en/1"),
    Rule("allow", "com/fr/"),
    Rule("block", "com/de/"),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in ASCII lower case and path; both empty for null and for a url without ``://``."""
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def longest_rule(rules: tuple[Rule, ...]) -> Column:
    """Struct ``rule, verdict`` of the longest rule that fits ``host`` and ``path``, or null."""
    ordered = sorted(rules, key=lambda r: -len(r.prefix))
    found = [F.when(r.fits(), F.struct(F.lit(r.prefix).alias("rule"), F.lit(r.verdict).alias("verdict"))) for r in ordered]
    return F.coalesce(*found)


def segments(path: Column) -> Column:
    """All segments of a path, with a wildcard for every number and long hex text."""
    general = F.regexp_replace(F.regexp_replace(path, r"[0-9a-fA-F-]{16,}", "*"), r"[0-9]+", "*")
    return F.split(F.regexp_replace(general, "^/", ""), "/")


def template_verdicts(pages: DataFrame) -> DataFrame:
    """``host, segments, template, purity, template_verdict`` for ``host, path, blocked``.

    ``blocked`` is 1 or 0 for labelled pages and null for others. Without any label nothing
    is rejected. Pages are first counted by their segments; all later steps work on these counts.

    The tree grows by one level at a time, down to the deepest path. A branch that holds a single
    path has nothing more to tell apart, and is left as it is.
    """
    counts = (
        pages.select("host", segments(F.col("path")).alias("segments"), "blocked")
        .groupBy("host", "segments")
        .agg(F.count("*").alias("pages"), F.count("blocked").alias("labelled"), F.coalesce(F.sum("blocked"), F.lit(0)).alias("bad"))
    )
    counts = materialize(counts)
    totals = counts.agg(F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad")).first()
    overall = F.lit((totals["bad"] or 0) / max(totals["labelled"] or 0, 1))
    growing = counts.withColumns({"shape": F.array().cast("array<string>"), "purity": overall})
    done, depth = [], 0
    while True:
        name = F.coalesce(F.get("segments", F.lit(depth)), F.lit(""))
        branches = growing.groupBy("host", "shape").agg(
            F.sum("labelled").alias("n"), F.sum("bad").alias("k"), F.sum("pages").alias("all"),
            F.count("*").alias("paths"), F.count_distinct(name).alias("names"),
        )
        n, k, parent = F.col("n"), F.col("k"), F.col("purity")
        error = F.sqrt(F.greatest(parent * (1 - parent), F.lit(0.01)) / n)
        alike = (n == 0) | (F.abs(k / F.greatest(n, F.lit(1)) - parent) <= ALIKE * error)
        own = (k + PRIOR_PAGES * parent) / (n + PRIOR_PAGES)
        varies = (F.col("names") >= MANY_NAMES) & (F.col("names") >= NAMES_A_PAGE * F.col("all"))
        judged = growing.join(branches, ["host", "shape"]).withColumns(
            {
                "purity": F.when(alike, parent).otherwise(own),
                "ends": (F.col("paths") == 1) | (F.size("segments") <= depth),
                "next": F.when(varies, "*").otherwise(name),
            }
        )
        judged = materialize(judged.select(*counts.columns, "shape", "purity", "ends", "next"))
        done.append(judged.filter("ends"))
        growing = judged.filter("NOT ends").withColumn("shape", F.array_append("shape", F.col("next"))).drop("ends", "next")
        if growing.isEmpty():
            break
        depth += 1
    found = reduce(DataFrame.unionByName, done)
    rest = F.when(F.size("segments") > F.size("shape"), F.slice("segments", F.size("shape") + 1, F.size("segments")))
    template = F.concat(F.lit("/"), F.array_join(F.concat("shape", F.coalesce(rest, F.array().cast("array<string>"))), "/"))
    verdict = F.when(F.col("purity") >= REJECTED, "block").otherwise("allow")
    return found.select("host", "segments", template.alias("template"), "purity", verdict.alias("template_verdict"))


def judged(pages: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Judges every url of ``page_id, url`` by the longest rule that fits, else by its template.

    The pages that a rule decides are the labelled ones. Returns ``page_id, host, path, rule,
    verdict`` and, for every page, its ``template`` and that template's ``purity``, the
    smoothed share of blocked pages.
    """
    host, path = host_and_path(F.col("url"))
    pages = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn("found", longest_rule(rules))
    found = F.col("found")
    blocked = F.when(found.isNotNull(), (found["verdict"] == "block").cast("int"))
    templates = template_verdicts(pages.select("host", "path", blocked.alias("blocked")))
    pages = pages.withColumn("segments", segments(F.col("path")))
    return pages.join(templates, ["host", "segments"], "left").select(
        "page_id", "host", "path", found["rule"].alias("rule"),
        F.coalesce(found["verdict"], F.col("template_verdict")).alias("verdict"), "template", "purity",
    )


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on the url of every row of ``pages``."""
    return judged(spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url"))

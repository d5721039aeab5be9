"""Visits: what one client reads without a long break, and where it goes next.

A visit is a run of a client's page views with no more than ``gap`` seconds between neighbours.
Visits are put together from pieces (see :mod:`logspark.operators.sequences`), so that a client
with very many requests is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logspark.functions.times import utc_date
from logspark.operators.sequences import pieces, steps, within_slice

#: Seconds without a request after which a client's next page view begins a new visit.
VISIT_GAP = 1800
#: Log2 of the registers in a day's visitor summary: 16 KB at most, and an error of about 0.8 %.
SUMMARY_SIZE = 14
#: Numbers of days over which visitors are counted.
VISITOR_RANGES = (1, 7, 30)
#: Next pages that are listed for each page.
NEXT_PAGES = 5


def visit_sessions(views: DataFrame, gap: int = VISIT_GAP, order: tuple[str, ...] = ("t", "id")) -> DataFrame:
    """One row per visit: ``ipnr, t_start, t_end, hits, pages, entry_path, exit_path, referrer``.

    ``views`` are the page views to group; ``order`` must tell a client's rows apart. ``hits``
    counts rows, ``pages`` distinct paths; ``referrer`` is that of the first row. A break of
    exactly ``gap`` seconds does not end a visit.
    """
    return visits_from_parts(visit_parts(views, gap, list(order)), gap)


def visit_parts(views: DataFrame, gap: int, order: list[str]) -> DataFrame:
    """What each client and slice of time holds of visits, summed per page.

    One row per ``ipnr, slice, piece, path``: ``hits`` and the ``first`` and ``last`` row.
    """
    longer = F.col("t") - F.lag("t").over(within_slice(order)) > gap
    return pieces(views.select("ipnr", *order, "path", "referrer"), longer, order).groupBy("ipnr", "slice", "piece", "path").agg(
        F.count(F.lit(1)).alias("hits"),
        F.min(F.struct(*order, "path", "referrer")).alias("first"),
        F.max(F.struct(*order, "path")).alias("last"),
    )


def visits_from_parts(parts: DataFrame, gap: int, piece: tuple[str, ...] | list[str] = ("slice", "piece")) -> DataFrame:
    """Puts parts of visits together, in whatever order they were made.

    ``piece`` names the columns that, with the client, tell pieces apart. Pieces may overlap.
    """
    key = ["ipnr", *piece]
    ends = parts.groupBy(*key).agg(F.min("first.t").alias("t_start"), F.max("last.t").alias("t_end"))
    by_start = Window.partitionBy("ipnr").orderBy("t_start", *piece)  # a client has few pieces per slice
    reached = F.max("t_end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(F.col("t_start") - reached <= gap, 0).otherwise(1)
    runs = ends.withColumn("starts", starts).withColumn("run", F.sum("starts").over(by_start)).select(*key, "run")
    visits = parts.join(runs, key).groupBy("ipnr", "run").agg(
        F.sum("hits").alias("hits"), F.count_distinct("path").alias("pages"),
        F.min("first").alias("first"), F.max("last").alias("last"),
    )
    return visits.select(
        "ipnr", F.col("first.t").alias("t_start"), F.col("last.t").alias("t_end"), "hits", "pages",
        F.col("first.path").alias("entry_path"), F.col("last.path").alias("exit_path"), "first.referrer",
    )


def next_pages(views: DataFrame, gap: int = VISIT_GAP, places: int = NEXT_PAGES) -> DataFrame:
    """The pages most often opened right after each page within a visit.

    One row per ``path`` and ``place`` (from 1): ``next_path``, how often it followed (``cnt``) and
    its ``share`` of all steps from the page. A reload is no step. Equal counts are in the order of
    ``next_path``.
    """
    taken = steps(views.select("ipnr", "t", "id", "path"), gap, ["t", "id"]).filter("path != next_path")
    counts = taken.groupBy("path", "next_path").agg(F.count(F.lit(1)).alias("cnt"))
    totals = counts.groupBy("path").agg(F.sum("cnt").alias("steps"))
    by_count = Window.partitionBy("path").orderBy(F.col("cnt").desc(), "next_path")
    # Spark cuts each page's list to its first places before it shuffles it
    leading = counts.withColumn("place", F.row_number().over(by_count)).filter(F.col("place") <= places)
    return leading.join(totals, "path").select(
        "path", "place", "next_path", "cnt", (F.col("cnt") / F.col("steps")).alias("share")
    )


def write_daily_visitors(views: DataFrame, dest: str) -> None:
    """Writes one small summary of the visitors of each day: ``day, visitors``.

    Summaries of any days can be merged, so later counts need no requests.
    """
    summaries = views.groupBy(utc_date(F.col("t")).alias("day")).agg(F.hll_sketch_agg("ipnr", SUMMARY_SIZE).alias("visitors"))
    summaries.write.mode("errorifexists").parquet(dest)


def unique_visitors(summaries: DataFrame, ranges: tuple[int, ...] = VISITOR_RANGES) -> DataFrame:
    """Different visitors in the days up to each day that has any: ``dt``, ``visitors_1`` and so on.

    Someone who comes on several days of a range counts once. Each summary is sent to every day
    whose longest range holds it.
    """
    ahead = F.sequence("day", F.date_add("day", max(ranges) - 1))
    seen = summaries.select("day", "visitors", F.explode(ahead).alias("until"))
    seen = seen.join(summaries.select(F.col("day").alias("until")), "until", "left_semi")
    counts = [
        F.hll_sketch_estimate(F.hll_union_agg(F.when(F.date_diff("until", "day") < n, F.col("visitors")))).cast("double").alias(f"visitors_{n}")
        for n in ranges
    ]
    return seen.groupBy("until").agg(*counts).select(F.date_format("until", "yyyy-MM-dd").alias("dt"), *[f"visitors_{n}" for n in ranges])

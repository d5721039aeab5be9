"""What single addresses and address blocks do: peaks, host names over time, rogue networks.

Requests are always counted per address (and second, or host name) before addresses are compared,
and a busy address is cut into slices of time, so that no task has to hold it whole.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logspark.functions.net import ipv4_number
from logspark.operators.filters import human_condition
from logspark.operators.sequences import joined_pieces, of_client, pieces, within_slice
from logspark.profile import SiteProfile
from logspark.session import materialize

#: Length of the stretch of time whose requests count towards a peak.
PEAK_SPAN = 3600
DAY = 86400

#: Sizes of address blocks in leading bits, smallest block first.
BLOCK_BITS = (32, 24, 16, 8)
#: A block is reported when it sends at least one of so many rogue requests.
ROGUE_PART = 100


def client_peak_rates(log: DataFrame, span: int = PEAK_SPAN) -> DataFrame:
    """The busiest ``span`` seconds of every client: ``ipnr, hits, peak_hits, peak_start``.

    Such a stretch may begin at any of the client's requests. The count of requests from second
    ``s`` on is the running total at ``s + span - 1`` minus that before ``s``; both are rows of one
    ordered list. The list is cut by days, with the first ``span`` seconds of the next day repeated
    at the end of each, so a client has one short list per day.
    """
    seconds = log.groupBy("ipnr", "t").agg(F.count(F.lit(1)).alias("n"))
    day = F.floor(F.col("t") / DAY)
    reaches = F.floor((F.col("t") - span + 1) / DAY)
    own = [
        F.struct(day.alias("day"), F.col("t").alias("at"), F.lit(0).alias("kind"), "n", F.col("t").alias("s")),
        F.struct(day.alias("day"), (F.col("t") + span - 1).alias("at"), F.lit(1).alias("kind"), F.lit(0).cast("bigint").alias("n"), F.col("t").alias("s")),
    ]
    # seen from the days before, a second only adds to the running total
    earlier = F.transform(
        F.when(reaches < day, F.sequence(reaches, day - 1)).otherwise(F.array().cast("array<bigint>")),
        lambda d: F.struct(d.alias("day"), F.col("t").alias("at"), F.lit(0).alias("kind"), F.col("n").alias("n"), F.lit(None).cast("bigint").alias("s")),
    )
    events = seconds.select("ipnr", F.inline(F.concat(F.array(*own), earlier)))
    so_far = F.sum("n").over(Window.partitionBy("ipnr", "day").orderBy("at", "kind"))
    starts = events.withColumn("total", so_far).filter("s IS NOT NULL").groupBy("ipnr", "day", "s").agg(
        F.max(F.when(F.col("kind") == 0, F.col("n"))).alias("n"),
        (F.max(F.when(F.col("kind") == 1, F.col("total"))) - F.max(F.when(F.col("kind") == 0, F.col("total") - F.col("n")))).alias("held"),
    )
    peaks = starts.groupBy("ipnr").agg(F.sum("n").alias("hits"), F.max(F.struct("held", (-F.col("s")).alias("back"))).alias("peak"))
    return peaks.select("ipnr", "hits", F.col("peak.held").alias("peak_hits"), (-F.col("peak.back")).alias("peak_start"))


def host_name_periods(log: DataFrame) -> DataFrame:
    """How the host name recorded for each address changed: ``ipnr, period, fqn, t_start, t_end, hits``.

    A period is a longest run of an address's requests, by ``t`` and ``id``, with the same name; a
    name that comes back begins a new one. Periods of an address count from 1.
    """
    order, key = ["t", "id"], ["ipnr", "slice", "piece"]
    changed = ~F.col("fqn").eqNullSafe(F.lag("fqn").over(within_slice(order)))
    runs = pieces(log.select("ipnr", *order, "fqn"), changed, order).groupBy(*key).agg(
        F.first("fqn").alias("fqn"), F.min("t").alias("t_start"), F.max("t").alias("t_end"), F.count(F.lit(1)).alias("hits")
    )
    is_first = F.row_number().over(of_client()) == 1
    periods = joined_pieces(runs, is_first | ~F.col("fqn").eqNullSafe(F.lag("fqn").over(of_client())))
    return periods.groupBy("ipnr", F.col("run").alias("period")).agg(
        F.first("fqn").alias("fqn"), F.min("t_start").alias("t_start"), F.max("t_end").alias("t_end"), F.sum("hits").alias("hits")
    )


def rogue_networks(log: DataFrame, profile: SiteProfile, part: int = ROGUE_PART) -> DataFrame:
    """Address blocks that send much rogue traffic, and what blocking them would cost.

    Columns: ``block`` (as ``10.1.0.0/16``), ``cnt``, ``total``, ``clients``, ``human_hits``. Single
    addresses are judged first, then ever larger blocks. A block is reported when at least one of
    ``part`` rogue requests comes from it and from no smaller reported block (``cnt``). ``total``
    counts all its rogue requests, ``clients`` their addresses, ``human_hits`` the page views of
    people in the block.
    """
    is_human = human_condition(profile)
    counts = log.groupBy("ipnr").agg(
        F.count_if(F.col("rogue") == 1).alias("rogue"), F.count_if(is_human).alias("human")
    )
    addresses = materialize(
        counts.select(ipv4_number(F.col("ipnr")).alias("address"), "ipnr", "rogue", "human").filter("address IS NOT NULL AND rogue + human > 0")
    )
    least = F.lit((addresses.agg(F.sum("rogue")).first()[0] or 0) / part)
    rest, found = addresses.filter("rogue > 0").select("address", "rogue"), []
    for bits in BLOCK_BITS:
        lowest = _lowest_address(bits)
        blocks = rest.groupBy(lowest.alias("lowest")).agg(F.sum("rogue").alias("cnt")).filter(F.col("cnt") >= least)
        found.append(materialize(blocks.withColumn("bits", F.lit(bits))))
        rest = rest.withColumn("lowest", lowest).join(found[-1], "lowest", "left_anti").drop("lowest")
    reported = reduce(DataFrame.unionByName, found)
    # every address lies in one block of each size
    inside = addresses.select(
        "ipnr", "rogue", "human", F.explode(F.array(*[F.struct(F.lit(b).alias("bits"), _lowest_address(b).alias("lowest")) for b in BLOCK_BITS])).alias("block")
    ).select("ipnr", "rogue", "human", "block.*")
    totals = inside.join(reported, ["bits", "lowest"]).groupBy("bits", "lowest", "cnt").agg(
        F.sum("rogue").alias("total"), F.count_if(F.col("rogue") > 0).alias("clients"), F.sum("human").alias("human_hits")
    )
    dotted = [F.shiftright("lowest", shift).bitwiseAND(F.lit(255)).cast("string") for shift in (24, 16, 8, 0)]
    block = F.concat(F.concat_ws(".", *dotted), F.lit("/"), F.col("bits").cast("string"))
    return totals.select(block.alias("block"), "cnt", "total", "clients", "human_hits")


def _lowest_address(bits: int):
    """The lowest address of the block of that size that holds ``address``."""
    size = 1 << (32 - bits)
    return F.col("address") - F.pmod(F.col("address"), F.lit(size))

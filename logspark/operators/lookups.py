"""Lookups that enrich requests: reverse-DNS names and locations.

Host names are an equi-join on the address against a table that grows with the traffic. Both
sides are dealt by address, and each task keeps its share of the host names, one row per address,
in a hash table. Requests stream past it and are never sorted, so a client that sends a large part
of them needs no more memory; adaptive execution splits its requests over several tasks.

Locations are a range lookup: the address number must fall inside ``ip_lo..ip_hi``. A
plain ``between`` join is a nested loop over every range; instead each range is spread
over the /16 blocks it touches and the lookup becomes an equi-join on the block plus the
``between`` test. Ranges never overlap, so the spread table has at most 65,536 rows plus
one per range, whatever the traffic. Spark picks the join from the table's size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logspark.functions.net import ipv4_number

UNRESOLVED_NAME = "NXDOMAIN"
BLOCK_BITS = 16


def with_hostname(df: DataFrame, hosts: DataFrame, fallback: str | Column = UNRESOLVED_NAME) -> DataFrame:
    """Adds ``fqn``: the host-name table's answer for ``ipnr``, else ``fallback``.

    ``hosts`` has one row per address, so no request multiplies.
    """
    answers = hosts.select(F.col("ipnr").alias("_h_ipnr"), F.col("fqn").alias("_h_fqn")).hint("shuffle_hash")
    base = df.drop("fqn") if "fqn" in df.columns else df
    joined = base.join(answers, base["ipnr"] == answers["_h_ipnr"], "left")
    return joined.withColumn("fqn", F.coalesce(F.col("_h_fqn"), F.lit(fallback))).drop("_h_ipnr", "_h_fqn")


def unresolved_addresses(df: DataFrame, hosts: DataFrame) -> DataFrame:
    """Distinct addresses of ``df`` with no host-name row, with their line counts.

    The count is aggregated per address before the anti-join, so a hot address shuffles
    one partial count per task instead of every line.
    """
    per_address = df.groupBy("ipnr").agg(F.count(F.lit(1)).alias("hits"))
    return per_address.join(hosts.select("ipnr"), "ipnr", "left_anti")


def _range_blocks(geo: DataFrame) -> DataFrame:
    return geo.select(
        F.explode(F.sequence(F.shiftright("ip_lo", BLOCK_BITS), F.shiftright("ip_hi", BLOCK_BITS))).alias("_g_block"),
        F.col("ip_lo").alias("_g_lo"),
        F.col("ip_hi").alias("_g_hi"),
        F.col("country_code").alias("_g_country"),
        F.col("country_code3").alias("_g_country3"),
        F.col("city").alias("_g_city"),
    )


def with_range(df: DataFrame, geo: DataFrame, how: str = "inner", address: str = "ipnr") -> DataFrame:
    """Like :func:`with_location`, with ``_g_lo``: the start of the range, NULL when none holds
    the address."""
    blocks = _range_blocks(geo)
    keyed = df.withColumn("_ipnum", ipv4_number(F.col(address))).withColumn(
        "_block", F.shiftright("_ipnum", BLOCK_BITS)
    )
    cond = (
        (keyed["_block"] == blocks["_g_block"])
        & (keyed["_ipnum"] >= blocks["_g_lo"])
        & (keyed["_ipnum"] <= blocks["_g_hi"])
    )
    return keyed.join(blocks, cond, how).drop("_ipnum", "_block", "_g_block", "_g_hi")


def with_location(df: DataFrame, geo: DataFrame, how: str = "inner", address: str = "ipnr") -> DataFrame:
    """Adds ``_g_country``, ``_g_country3`` and ``_g_city`` of the range holding the address.

    ``how='inner'`` drops requests with no range (or an address that is not a valid dotted
    quad); ``how='left'`` keeps them with NULLs.
    """
    return with_range(df, geo, how, address).drop("_g_lo")


def locate(df: DataFrame, geo: DataFrame, how: str = "inner", **kw) -> DataFrame:
    """Adds ``country_code``, ``country_code3`` and ``city`` of the address range."""
    return (
        with_location(df, geo, how, **kw)
        .withColumnRenamed("_g_country", "country_code")
        .withColumnRenamed("_g_country3", "country_code3")
        .withColumnRenamed("_g_city", "city")
    )


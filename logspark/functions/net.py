"""Numeric form of dotted IPv4 addresses, for range lookups."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# four runs of ASCII digits separated by dots, nothing else
DOTTED_QUAD = r"^[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+\z"


def ipv4_number(addr: Column) -> Column:
    """``a*2^24 + b*2^16 + c*2^8 + d`` for ``a.b.c.d`` with each group 0-255, else NULL."""
    parts = F.split(addr, r"\.")
    # try_element_at: a text with fewer groups gives NULL instead of an index error
    octets = [F.try_element_at(parts, F.lit(i + 1)).try_cast("bigint") for i in range(4)]
    in_range = None
    for o in octets:
        ok = o.isNotNull() & (o <= 255)
        in_range = ok if in_range is None else (in_range & ok)
    number = octets[0] * 16777216 + octets[1] * 65536 + octets[2] * 256 + octets[3]
    return F.when(addr.rlike(DOTTED_QUAD) & in_range, number)

"""The two shortened host-name forms shown by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# resolver answers that name no host; the short form shows the address instead
RESOLVER_ERRORS = ("SERVFAIL", "NXDOMAIN", "NOERROR")

# top-level domains under which a registered name has three labels
THREE_LABEL_TLDS = ("tr", "br", "uk", "cn")

HOST_DOMAIN_WIDTH = 30

# a fully qualified name that goes on before its last two labels: capture these two
_LAST_LABELS = r"\.([^.]+)\.([^.]+)\.\z"


def short_host(fqn: Column, ipnr: Column) -> Column:
    """Short host: the address for resolver errors, the last two labels of a name that ends in
    ``.a.b.`` (whatever stands before, even nothing), else the name unchanged."""
    last_two = F.concat(
        F.regexp_extract(fqn, _LAST_LABELS, 1), F.lit("."), F.regexp_extract(fqn, _LAST_LABELS, 2)
    )
    return (
        F.when(fqn.isin(*RESOLVER_ERRORS), ipnr)
        .when(fqn.rlike(_LAST_LABELS), last_two)
        .otherwise(fqn)
    )


def host_domain(fqn: Column) -> Column:
    """Registered-domain style name: trailing dots dropped, last two labels (three under
    tr, br, uk, cn), a single label kept as it is; cut to 30 characters."""
    trimmed = F.regexp_replace(fqn, r"\.+\z", "")
    last = F.substring_index(trimmed, ".", -1)
    domain = (
        F.when(~trimmed.contains("."), fqn)
        .when(last.isin(*THREE_LABEL_TLDS), F.substring_index(trimmed, ".", -3))
        .otherwise(F.substring_index(trimmed, ".", -2))
    )
    return F.substring(domain, 1, HOST_DOMAIN_WIDTH)

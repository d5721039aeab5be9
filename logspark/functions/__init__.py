"""Column expressions shared by operators and reports.

Everything here returns a ``pyspark.sql.Column`` built from Spark's own functions, so it
stays inside whole-stage code generation and never calls back into Python.
"""

from logspark.functions.hosts import host_domain, short_host
from logspark.functions.methods import METHOD_CODES, encode_method
from logspark.functions.net import ipv4_number
from logspark.functions.text import (
    ascii_lower,
    ascii_lower_text,
    clip,
    contains_any_ascii_ci,
    like_pattern_regex,
    quote_regex,
    starts_with_any_ascii_ci,
)
from logspark.functions.times import (
    days_from_civil,
    epoch_from_fields,
    utc_date,
    utc_date_text,
    utc_datetime_text,
    utc_time_text,
)

__all__ = [
    "host_domain",
    "short_host",
    "METHOD_CODES",
    "encode_method",
    "ipv4_number",
    "ascii_lower",
    "ascii_lower_text",
    "clip",
    "contains_any_ascii_ci",
    "like_pattern_regex",
    "quote_regex",
    "starts_with_any_ascii_ci",
    "days_from_civil",
    "epoch_from_fields",
    "utc_date",
    "utc_date_text",
    "utc_datetime_text",
    "utc_time_text",
]

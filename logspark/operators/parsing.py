"""Line grammars of the three log text forms.

Input lines are DataFrames with ``file``, ``line_no`` and ``value``. Each grammar is one
Java regular expression anchored at the start only (trailing text is ignored). Every
line goes through the regex once: ``regexp_replace`` rewrites a matching line into a
record of its fields (a line that does not match becomes an empty record), and ``split``
cuts the record apart. The free-text fields (referrer, agent and the path, which may hold
anything) come last, so a limited split keeps them whole.

Raw combined form::

    ADDR - - [DD/Mon/YYYY:HH:MM:SS +ZZZZ] "METHOD PATH HTTP/d.d" STATUS SIZE "REF" "AGENT"

Normalised archive form::

    YYYY-MM-DD HH:MM:SS ADDR "METHOD PATH HTTP/d.d" STATUS SIZE "REF" "AGENT"

Legacy archive form: the normalised form with one extra ``[...] `` field after the time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logspark.functions.times import epoch_from_fields

# English month abbreviations, case-sensitive, in calendar order
MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

# (?d): only \n ends a line, so '.' matches every other character, as in line-oriented tools
_REQUEST = r'"(\w+) (.*) (HTTP/\d\.\d)" (\d+) (\d+) "([^"]*)" "([^"]*)"'
_COMBINED = (
    r"(\d+\.\d+\.\d+\.\d+) - - \[(\d{1,2})/(\w\w\w)/(\d\d\d\d):(\d\d):(\d\d):(\d\d) "
    r"\+(\d\d\d\d)\] " + _REQUEST
)
_NORMALIZED = r"(\d\d\d\d)-(\d\d)-(\d\d) (\d\d):(\d\d):(\d\d) (\d+\.\d+\.\d+\.\d+) " + _REQUEST
COMBINED_LINE = "(?d)^" + _COMBINED
NORMALIZED_LINE = "(?d)^" + _NORMALIZED
# the first non-empty bracketed field and the space after it
LEGACY_FIELD = r"(?d)^(.*?)\[[^\]]+\] "

# Rewritten record: the fixed fields (digits, word characters, the protocol; never a
# space or a double quote) separated by spaces, then referrer, agent and path separated by
# double quotes. Referrer and agent hold no double quote and the path comes last, so a
# limited split keeps the path whole whatever it holds.
_COMBINED_RECORD = "$1 $2 $3 $4 $5 $6 $7 $9 $11 $12 $13\"$14\"$15\"$10"
_NORMALIZED_RECORD = "$7 $3 $2 $1 $4 $5 $6 $8 $10 $11 $12\"$13\"$14\"$9"

PARSED_COLUMNS = [
    "file", "line_no", "ipnr", "t", "method", "path", "protocol", "status", "size", "referrer", "agent",
]


def _month_number(name: Column) -> Column:
    expr = None
    for i, m in enumerate(MONTHS, start=1):
        expr = F.when(name == m, i) if expr is None else expr.when(name == m, i)
    return expr


def _split_record(value: Column, grammar: str, record: str) -> Column:
    """Array of the 14 fields of a line, all empty when the line does not match.

    Order: address, day, month, year, hour, minute, second, method, protocol, status,
    size, referrer, agent, path. The pattern always matches the whole line (the second
    alternative takes any line the grammar rejects), so one regex pass decides and splits.
    """
    everything = "(?s:.*)"
    rewritten = F.regexp_replace(value, "(?d)^(?:" + grammar + everything + "|" + everything + ")", record)
    parts = F.split(rewritten, '"', 4)
    return F.concat(F.split(parts.getItem(0), " "), F.slice(parts, 2, 3))


def _typed_fields(rec: Column) -> Column:
    """Struct of the typed request fields of one split record (``t`` NULL when rejected).

    Date and time parts come from the integer columns ``_y, _mo, _d, _h, _mi, _s``.
    """
    y, mo, d, h, mi, s = (F.col(c) for c in ("_y", "_mo", "_d", "_h", "_mi", "_s"))
    return F.struct(
        rec.getItem(0).alias("ipnr"),
        epoch_from_fields(y, mo, d, h, mi, s).alias("t"),
        rec.getItem(7).alias("method"),
        rec.getItem(13).alias("path"),
        rec.getItem(8).alias("protocol"),
        rec.getItem(9).try_cast("int").alias("status"),
        rec.getItem(10).try_cast("bigint").alias("size"),
        rec.getItem(11).alias("referrer"),
        rec.getItem(12).alias("agent"),
        mo.alias("_month"),
    )


def _parsed(
    lines: DataFrame, grammar: str, record: str, month_of, strict: bool = False, text: Column | None = None
) -> DataFrame:
    """Every line with a ``_p`` struct of typed fields (``_p.t`` NULL when rejected).

    ``text`` is what the grammar reads, by default the line itself.

    The fields come out of a one-element ``inline`` generator. Catalyst otherwise
    substitutes a projected expression into each filter and column that uses it, which
    would run the line regex once per field; behind the generator it runs once per line.
    """
    rec = _split_record(F.col("value") if text is None else text, grammar, record)
    # the record and its integer date parts are separate projections: each part is then
    # computed once per line and referenced by name in the date arithmetic
    r = F.col("_rec")
    with_rec = lines.withColumn("_rec", rec).select(
        "file", "line_no", "value", "_rec",
        r.getItem(1).try_cast("int").alias("_d"),
        month_of(r.getItem(2)).alias("_mo"),
        r.getItem(3).try_cast("int").alias("_y"),
        r.getItem(4).try_cast("int").alias("_h"),
        r.getItem(5).try_cast("int").alias("_mi"),
        r.getItem(6).try_cast("int").alias("_s"),
    )
    fields = _typed_fields(F.col("_rec"))
    empty = F.struct(*[F.lit(None).cast(t).alias(n) for n, t in _FIELD_TYPES])
    parsed = F.when(F.col("_rec").getItem(0) != "", fields).otherwise(empty)
    if strict:
        # inside the generator, so no filter can drop the line before the check runs
        failure = F.raise_error(
            F.concat(F.lit("unparsable line "), F.col("file"), F.lit(":"), F.col("line_no").cast("string"))
        )
        parsed = F.when(parsed["t"].isNull(), failure).otherwise(parsed)
    return with_rec.select("file", "line_no", "value", "_rec", F.inline(F.array(parsed.alias("_p")))).select(
        "file", "line_no", "value", "_rec", F.struct(*[F.col(n) for n, _ in _FIELD_TYPES]).alias("_p")
    )


_FIELD_TYPES = [
    ("ipnr", "string"), ("t", "bigint"), ("method", "string"), ("path", "string"),
    ("protocol", "string"), ("status", "int"), ("size", "bigint"), ("referrer", "string"),
    ("agent", "string"), ("_month", "int"),
]


def _combined(lines: DataFrame) -> DataFrame:
    return _parsed(lines, _COMBINED, _COMBINED_RECORD, _month_number)


def _normalized(lines: DataFrame, strict: bool = False, text: Column | None = None) -> DataFrame:
    return _parsed(lines, _NORMALIZED, _NORMALIZED_RECORD, lambda c: c.try_cast("int"), strict, text)


def _accepted(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("_p.t").isNotNull()).select(
        "file", "line_no", *[F.col("_p." + c).alias(c) for c in PARSED_COLUMNS[2:]]
    )


def _rejected(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("_p.t").isNull()).select("file", "line_no", "value")


def parse_combined(lines: DataFrame) -> DataFrame:
    """Accepted raw combined-format lines as typed request fields.

    A line is accepted when it matches the grammar and its date and time exist; the zone
    offset is ignored, so ``t`` is the wall-clock time read as UTC.
    """
    return _accepted(_combined(lines))


def rejected_combined(lines: DataFrame) -> DataFrame:
    """Raw lines the combined grammar does not accept, unchanged, for quarantine."""
    return _rejected(_combined(lines))


def _judged(parsed: DataFrame) -> DataFrame:
    text = F.when(F.col("_p.t").isNull(), F.col("value")).alias("value")
    return parsed.select("file", "line_no", *[F.col("_p." + c).alias(c) for c in PARSED_COLUMNS[2:]], text)


def judged_combined(lines: DataFrame) -> DataFrame:
    """Every raw line, parsed once: an accepted one has its typed fields and a NULL ``value``,
    a rejected one has only its text. :func:`accepted` and :func:`rejected` part them."""
    return _judged(_combined(lines))


def judged_normalized(lines: DataFrame) -> DataFrame:
    """Normalised archive lines, judged as :func:`judged_combined` judges raw ones."""
    return _judged(_normalized(lines))


def judged_legacy(lines: DataFrame) -> DataFrame:
    """Legacy archive lines, judged likewise; a rejected one keeps its original text."""
    return _judged(_normalized(lines, text=_upgraded(F.col("value"))))


def accepted(lines: DataFrame) -> DataFrame:
    """The accepted ones of judged lines, as :func:`parse_combined` returns them."""
    return lines.filter(F.col("t").isNotNull()).select(*PARSED_COLUMNS)


def rejected(lines: DataFrame) -> DataFrame:
    """The rejected ones of judged lines, unchanged."""
    return lines.filter(F.col("t").isNull()).select("file", "line_no", "value")


def normalize_combined(lines: DataFrame) -> DataFrame:
    """Accepted raw lines rewritten in the normalised archive form, with their month."""
    return normalize_or_keep(lines).filter(F.col("month").isNotNull())


def normalize_or_keep(lines: DataFrame) -> DataFrame:
    """Every raw line: an accepted one in the normalised archive form with its ``month``, a
    rejected one unchanged with a NULL month.

    The one- or two-digit day is padded, the month name becomes its number and the zone
    offset is dropped; every other field is copied byte for byte.
    """
    rec = F.col("_rec")
    month = F.lpad(F.col("_p._month").cast("string"), 2, "0")
    day = F.lpad(rec.getItem(1), 2, "0")
    year_month = F.concat(rec.getItem(3), F.lit("-"), month)
    value = F.concat(
        year_month, F.lit("-"), day, F.lit(" "), rec.getItem(4), F.lit(":"), rec.getItem(5), F.lit(":"),
        rec.getItem(6), F.lit(" "), rec.getItem(0), F.lit(' "'), rec.getItem(7), F.lit(" "), rec.getItem(13),
        F.lit(" "), rec.getItem(8), F.lit('" '), rec.getItem(9), F.lit(" "), rec.getItem(10), F.lit(' "'),
        rec.getItem(11), F.lit('" "'), rec.getItem(12), F.lit('"'),
    )
    is_accepted = F.col("_p.t").isNotNull()
    return _combined(lines).select(
        "file", "line_no",
        F.when(is_accepted, year_month).alias("month"),
        F.when(is_accepted, value).otherwise(F.col("value")).alias("value"),
    )


def parse_normalized(lines: DataFrame) -> DataFrame:
    """Accepted normalised archive lines as typed request fields; other lines are left out."""
    return _accepted(_normalized(lines))


def parse_normalized_strict(lines: DataFrame) -> DataFrame:
    """Like :func:`parse_normalized`, but the first line that does not match fails the job.

    The loader of normalised archives is all or nothing: one bad line aborts the load.
    """
    return _accepted(_normalized(lines, strict=True))


def rejected_normalized(lines: DataFrame) -> DataFrame:
    """Normalised lines that do not match their grammar, unchanged."""
    return _rejected(_normalized(lines))


def _upgraded(value: Column) -> Column:
    return F.regexp_replace(value, LEGACY_FIELD + r"(?s:(.*))", "$1$2")


def upgrade_legacy(lines: DataFrame) -> DataFrame:
    """Legacy archive lines with their first non-empty ``[...] `` field removed.

    Only the first occurrence goes; later bracketed text and lines without such a field
    are kept unchanged.
    """
    return lines.withColumn("value", _upgraded(F.col("value")))


def parse_legacy(lines: DataFrame) -> DataFrame:
    """Legacy archive lines upgraded to the normalised form, then parsed."""
    return parse_normalized(upgrade_legacy(lines))

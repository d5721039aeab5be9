"""Text helpers with the exact case rules the reports need."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(col: Column) -> Column:
    """Lower-case ASCII letters only; other characters, accented ones included, stay."""
    return F.translate(col, _UPPER, _LOWER)


def ascii_lower_text(text: str) -> str:
    """Python twin of :func:`ascii_lower` for literal rule values."""
    return text.translate(str.maketrans(_UPPER, _LOWER))


def quote_regex(text: str) -> str:
    """A Java regex matching ``text`` literally."""
    return "\\Q" + text.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def starts_with_any_ascii_ci(col: Column, prefixes: Iterable[str]) -> Column:
    """True when ``col`` starts with one of ``prefixes``, ignoring ASCII case.

    One anchored pattern with Java's default case folding, which folds ASCII letters
    only, so a row is tested once whatever the number of prefixes. NULL input gives NULL;
    an empty prefix list gives false.
    """
    prefixes = sorted(set(prefixes))
    if not prefixes:
        return F.lit(False)
    return col.rlike("(?i)^(?:" + "|".join(quote_regex(p) for p in prefixes) + ")")


def contains_any_ascii_ci(col: Column, texts: Iterable[str]) -> Column:
    """True when ``col`` contains one of ``texts``, ignoring ASCII case."""
    texts = sorted(set(texts))
    if not texts:
        return F.lit(False)
    return col.rlike("(?i)(?:" + "|".join(quote_regex(t) for t in texts) + ")")


def like_pattern_regex(pattern: str) -> str:
    """Java regex for a SQL LIKE pattern with ``%`` and ``_`` wildcards and no escape.

    Used with ``(?i)`` to reproduce a LIKE that ignores ASCII case only.
    """
    out = []
    for ch in pattern:
        if ch == "%":
            out.append(".*")
        elif ch == "_":
            out.append(".")
        else:
            # a backslash makes any non-alphanumeric character literal in a Java regex
            out.append(ch if ch.isalnum() else "\\" + ch)
    return "".join(out)


def clip(col: Column, width: int) -> Column:
    """The first ``width`` characters, for printing long values after grouping."""
    return F.substring(col, 1, width)

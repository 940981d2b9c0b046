"""Column expressions for cleaning text.

Java regular expressions treat ``\\s`` and ``\\b`` as ASCII-only and ignore
case only for ASCII unless asked otherwise; publisher pages carry no-break
spaces and accented capitals, so the helpers here switch on Unicode classes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space of any kind, no-break spaces included.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(c: Column | str) -> Column:
    """Trim white space at both ends, including no-break and other Unicode spaces."""
    return F.regexp_replace(col_of(c), _EDGE_SPACE, "")


def clean_code(c: Column | str) -> Column:
    """A publisher code as the collector compares it: trimmed and upper-cased."""
    return F.upper(trim_space(c))


def unicode_pattern(pattern: Column | str, ignore_case: bool = False) -> Column:
    """Prefix a pattern (literal or column) with Unicode-aware flags."""
    flags = "(?iU)" if ignore_case else "(?U)"
    p = F.lit(pattern) if isinstance(pattern, str) else pattern
    return F.concat(F.lit(flags), p)


def split_lines(text: Column | str) -> Column:
    """Split page text on LF, dropping one trailing CR from each piece."""
    return F.transform(F.split(col_of(text), "\n", -1), lambda s: F.regexp_replace(s, "\r$", ""))


def order_key(major: Column | str, minor: Column | str) -> Column:
    """Pack two non-negative ints into one long, so ``min_by`` stays a hash aggregate."""
    return col_of(major).cast("long") * F.lit(4294967296) + col_of(minor).cast("long")

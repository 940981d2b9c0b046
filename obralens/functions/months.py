"""Portuguese month names and reference periods."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from obralens.functions.text import col_of, trim_space

# Full Portuguese month names, January to December, lower case with accents.
MONTH_NAMES = [
    "janeiro", "fevereiro", "março", "abril", "maio", "junho",
    "julho", "agosto", "setembro", "outubro", "novembro", "dezembro",
]


def _names() -> Column:
    return F.array(*[F.lit(m) for m in MONTH_NAMES])


def month_number(name: Column | str) -> Column:
    """Month name to 1..12 (trimmed, any case, accent required); unknown is null."""
    pos = F.array_position(_names(), F.lower(trim_space(name))).cast("int")
    return F.nullif(pos, F.lit(0))


def month_name(month: Column | str) -> Column:
    """Month number to its lower-case name; unknown is ''."""
    m = col_of(month)
    return F.when(m.between(1, 12), F.element_at(_names(), m.cast("int"))).otherwise(F.lit(""))


def month_alternation() -> str:
    """A regex alternation of the month names, for building period markers."""
    return "|".join(MONTH_NAMES)


def previous_month(as_of: Column | str) -> Column:
    """First day of the calendar month before a date (January rolls back a year)."""
    return F.add_months(F.trunc(col_of(as_of), "MM"), -1)


def safe_period(year: Column | str, month: Column | str) -> Column:
    """First day of (year, month), or null when the month or year is out of range."""
    y, m = col_of(year), col_of(month)
    ok = m.between(1, 12) & y.between(1, 9999)
    return F.when(ok, F.make_date(F.when(ok, y), F.when(ok, m), F.lit(1)))

"""Reading Brazilian currency amounts as exact decimals.

Publishers print amounts as ``R$ 3.012,64``: dots group thousands and the
comma marks decimals.  Reading is strict by default (a malformed amount is
null, never an error) and lenient in :func:`salvage_brl`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from obralens.functions.text import col_of, trim_space

VALUE_TYPE = "decimal(18,4)"

# A Brazilian amount: one to three digits, dot-separated thousands groups, a
# comma and two decimals.  It has no boundaries on purpose, so '2354,47' yields
# '354,47' and '1.234,567' yields '1.234,56', as the bulletins are read.
AMOUNT_PATTERN = r"\d{1,3}(?:\.\d{3})*,\d{2}"

# An index number of the national cost index table: up to four digits, optional
# thousands groups, then a decimal separator and digits.
INDEX_PATTERN = r"\d{1,4}(?:[.,]\d{3})*[.,]\d+"

_PLAIN_DECIMAL = r"^[+-]?\d+(\.\d+)?$"
_UNSIGNED_NUMBER = r"\d+(\.\d+)?"


def clean_brl(text: Column | str) -> Column:
    """Remove 'R$', trim white space, delete dots and turn the comma into a point."""
    c = F.regexp_replace(col_of(text), r"R\$", "")
    c = trim_space(c)
    c = F.regexp_replace(c, r"\.", "")
    return F.translate(c, ",", ".")


def read_brl(text: Column | str) -> Column:
    """Amount text to decimal(18,4); null unless the cleaned text is a plain signed decimal.

    '3.012,64' reads 3012.64 and '2504.8' reads 25048 (every dot is a
    thousands separator).  'abc', '1e3', 'inf', '' and 'R$ 10,00/m²' give null.
    """
    cleaned = clean_brl(text)
    return F.when(cleaned.rlike(_PLAIN_DECIMAL), cleaned.try_cast(VALUE_TYPE))


def salvage_brl(text: Column | str) -> Column:
    """Lenient reading: the first unsigned number left after cleaning, else null."""
    found = F.regexp_extract(clean_brl(text), _UNSIGNED_NUMBER, 0)
    return F.nullif(found, F.lit("")).try_cast(VALUE_TYPE)


def read_index_number(token: Column | str) -> Column:
    """An index-table token: delete dots, turn commas into points."""
    c = F.translate(F.regexp_replace(col_of(token), r"\.", ""), ",", ".")
    return F.when(c.rlike(_PLAIN_DECIMAL), c.try_cast(VALUE_TYPE))


def all_amounts(text: Column | str, pattern: Column | str = AMOUNT_PATTERN) -> Column:
    """Every non-overlapping amount match, left to right, as an array of strings."""
    p = F.lit(pattern) if isinstance(pattern, str) else pattern
    return F.regexp_extract_all(col_of(text), p, 0)


def first_match(text: Column | str, pattern: Column | str, group: int = 0) -> Column:
    """First match (or one of its groups) of a literal or per-row pattern; null when none."""
    p = F.lit(pattern) if isinstance(pattern, str) else pattern
    if group == 0:
        return F.regexp_substr(col_of(text), p)
    return F.nullif(F.call_function("regexp_extract", col_of(text), p, F.lit(group)), F.lit(""))


def format_brl(value: Column | str) -> Column:
    """A positive decimal printed the Brazilian way, e.g. 3012.64 -> '3.012,64'."""
    return F.translate(F.format_number(col_of(value), 2), ",.", ".,")

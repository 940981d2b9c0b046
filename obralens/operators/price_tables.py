"""Whole price tables of bulletins: every building type and finish standard.

A price is a building-type label with an amount after it.  Layout bulletins
print them in columns under their finish standards; line bulletins print one a
line, under a heading or with the standard's initial at the label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from obralens.functions.amounts import AMOUNT_PATTERN, read_brl
from obralens.functions.text import trim_space
from obralens.operators import layout, lines

# Building types: numbered ones, those without a number, and the initial of a finish standard.
LABEL = r"(?:(R|PP|CSL|CAL)[\s-]*([0-9]+)|(PIS|GI))(?:[\s-]*([BNA]))?"
STANDARDS = {"B": "BAIXO", "N": "NORMAL", "A": "ALTO"}
# The last finish-standard heading of a line.
HEADING = r"(?U).*Padrão\s+(Baixo|Normal|Alto)"

_WHOLE_LABEL = rf"(?iU)^{LABEL}$"
_PRICE_LINE = rf"(?iU)^{LABEL}\s+({AMOUNT_PATTERN})"
COLUMNS = ["capture_id", "origin", "page_no", "line_no", "ordinal", "series", "standard", "value"]


def _series(text: str, pattern: str) -> F.Column:
    """'R-8' for 'r 8' and 'R8-N', 'PIS' for 'pis'."""
    part = [F.nullif(F.regexp_extract(text, pattern, i), F.lit("")) for i in (1, 2, 3)]
    return F.upper(F.concat_ws("-", *part))


def _column_over(x0: str, x1: str) -> F.Column:
    """The column header that shares most width with a word; of equals, the left one."""
    shares = []
    for initial, name in STANDARDS.items():
        left, right = F.col(f"{initial.lower()}_x0"), F.col(f"{initial.lower()}_x1")
        width = F.least(right, F.col(x1)) - F.greatest(left, F.col(x0))
        shares.append(F.when(left.isNotNull() & (width > 0), F.struct(
            width.alias("width"), (-left).alias("leftness"), F.lit(name).alias("name"))))
    return F.array_max(F.array(*shares))["name"]


def word_prices(words: DataFrame) -> DataFrame:
    """Prices of page 1 of layout bulletins: a label word with an amount as the next word of its line."""
    page = layout.page_one(words)
    line = Window.partitionBy("capture_id", "page_no", "line_no").orderBy("x0", "word_ord")
    following = F.lead(F.struct("text", "x0", "x1")).over(line)
    pairs = layout.words_on_lines(page).withColumn("_next", following).filter(
        F.col("text").rlike(_WHOLE_LABEL) & F.col("_next.text").rlike(f"^{AMOUNT_PATTERN}$"))
    numbered = pairs.select(
        "capture_id", "page_no", "line_no", F.row_number().over(line).alias("ordinal"),
        _series("text", _WHOLE_LABEL).alias("series"), read_brl("_next.text").alias("value"),
        F.col("_next.x0").alias("_x0"), F.col("_next.x1").alias("_x1"))
    return numbered.join(layout.locate_headers(words), "capture_id").withColumn(
        "standard", _column_over("_x0", "_x1")).withColumn("origin", F.lit("words")).select(*COLUMNS)


def text_prices(pages: DataFrame) -> DataFrame:
    """Prices of line bulletins: lines that start with a label and an amount."""
    heading = F.upper(F.nullif(F.regexp_extract("text", HEADING, 1), F.lit("")))
    headed = lines.carry_down(lines.text_to_lines(pages), heading, "_heading")
    found = headed.withColumn("_t", trim_space("text")).filter(F.col("_t").rlike(_PRICE_LINE))
    initial = F.upper(F.regexp_extract("_t", _PRICE_LINE, 4))
    own = F.coalesce(*[F.when(initial == i, F.lit(name)) for i, name in STANDARDS.items()])
    return found.select(
        "capture_id", F.lit("text").alias("origin"), "page_no", "line_no", F.lit(1).alias("ordinal"),
        _series("_t", _PRICE_LINE).alias("series"), F.coalesce(own, "_heading").alias("standard"),
        read_brl(F.regexp_extract("_t", _PRICE_LINE, 5)).alias("value"))


def extract_price_tables(words: DataFrame, pages: DataFrame) -> DataFrame:
    """Every price of every bulletin, with its building type and finish standard."""
    return word_prices(words).unionByName(text_prices(pages))

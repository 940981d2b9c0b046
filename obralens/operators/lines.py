"""Line-based bulletins: page text split into lines and scanned for values.

Reading order is explicit: (capture_id, page_no, line_no).  "First line
that yields" becomes a ``min_by`` over yielding lines keyed by a packed
(page, line) long, a hash aggregate with map-side partial aggregation, so a
bulletin with a huge number of pages does not load one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from obralens.functions.amounts import (
    AMOUNT_PATTERN, INDEX_PATTERN, VALUE_TYPE, all_amounts, first_match, read_brl, read_index_number,
)
from obralens.functions.text import order_key, split_lines, trim_space

# Finish-standard section headings of sectioned bulletins (case-sensitive).
NORMAL_HEADINGS = ["Padrão Normal", "Padrão  Normal"]
OTHER_HEADINGS = ["Padrão Alto", "Padrão Baixo"]

# The R-8 series label, as a whole word with an optional dash or blank.
R8_GATE = r"\bR[-\s]?8\b"
# The first amount after the R-8 label of a sectioned bulletin.
R8_SECTION_AFTER = r"R[-\s]?8.*?(" + AMOUNT_PATTERN + ")"
# A loosely spelled R-8-N code: 'R 8 - N', 'r-8-n', 'R8N'.
LOOSE_R8N = r"R\s*[- ]?\s*8\s*[- ]?\s*N"
# Pages of the national index that hold its table 2.
INDEX_TABLE_MARKERS = ["Tabela 2", "TABELA 2"]
INDEX_LINE_PREFIX = "INCC-M"
INDEX_MIN_VALUE = 500


def distinct_pages(pages: DataFrame) -> DataFrame:
    """One row per (capture_id, page_no); copies of a page are identical."""
    return pages.dropDuplicates(["capture_id", "page_no"])


def text_to_lines(pages: DataFrame) -> DataFrame:
    """Numbered lines of every non-empty page; empty lines are kept."""
    p = distinct_pages(pages).filter(F.col("text").isNotNull() & (F.col("text") != ""))
    return p.select(
        "capture_id", "page_no", F.posexplode(split_lines("text")).alias("pos", "text")
    ).select("capture_id", "page_no", (F.col("pos") + 1).cast("int").alias("line_no"), "text")


def find_amounts(pages: DataFrame) -> DataFrame:
    """Every Brazilian amount of each page's text, numbered from 1 within the page."""
    p = distinct_pages(pages).filter(F.col("text").isNotNull())
    return p.select(
        "capture_id", "page_no", F.posexplode(all_amounts("text")).alias("pos", "amount")
    ).select("capture_id", "page_no", (F.col("pos") + 1).cast("int").alias("ordinal"), "amount",
             read_brl("amount").alias("value"))


def _section_flag(text) -> F.Column:
    on = F.lit(False)
    for h in NORMAL_HEADINGS:
        on = on | text.contains(h)
    off = F.lit(False)
    for h in OTHER_HEADINGS:
        off = off | text.contains(h)
    return F.when(on, F.lit(True)).when(off, F.lit(False))


def carry_down(lines: DataFrame, mark: F.Column, name: str) -> DataFrame:
    """Add the latest mark that is not null, down the lines and across pages.

    A segmented scan in two levels: within each page (a window per page),
    then across pages (a window over one summary row per page).  No window
    ever spans a whole long bulletin, so one huge document still spreads over
    many tasks.
    """
    marked = lines.withColumn("_mark", mark)
    page_last = marked.groupBy("capture_id", "page_no").agg(
        F.max_by("_mark", F.when(F.col("_mark").isNotNull(), F.col("line_no"))).alias("_page_state")
    )
    earlier_pages = Window.partitionBy("capture_id").orderBy("page_no").rowsBetween(Window.unboundedPreceding, -1)
    carry = page_last.select(
        "capture_id", "page_no", F.last("_page_state", ignorenulls=True).over(earlier_pages).alias("_carry")
    )
    in_page = Window.partitionBy("capture_id", "page_no").orderBy("line_no").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    tagged = marked.withColumn("_state", F.last("_mark", ignorenulls=True).over(in_page))
    return tagged.join(carry, ["capture_id", "page_no"], "left").withColumn(
        name, F.coalesce("_state", "_carry")).drop("_mark", "_state", "_carry")


def tag_sections(lines: DataFrame) -> DataFrame:
    """Mark the lines under a Normal heading."""
    tagged = carry_down(lines, _section_flag(F.col("text")), "in_normal")
    return tagged.withColumn("in_normal", F.coalesce("in_normal", F.lit(False)))


def _first_yielding(rows: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """Per key: the row with the smallest (page_no, line_no) among rows with a value."""
    k = order_key("page_no", "line_no")
    y = rows.filter(F.col("value").isNotNull()).withColumn("_k", k)
    return y.groupBy(*keys).agg(*[F.min_by(c, "_k").alias(c) for c in cols])


def section_value(lines: DataFrame) -> DataFrame:
    """R-8 amount inside the Normal section: after the label, else the line's first amount."""
    tagged = tag_sections(lines)
    gate = F.col("text").rlike("(?iU)" + R8_GATE)
    cand = tagged.filter(F.col("in_normal") & gate)
    amount = F.coalesce(first_match("text", "(?U)" + R8_SECTION_AFTER, 1), first_match("text", AMOUNT_PATTERN))
    cand = cand.withColumn("value", read_brl(amount))
    return _first_yielding(cand, ["capture_id"], ["page_no", "line_no", "value"])


def line_scan_value(lines: DataFrame) -> DataFrame:
    """First amount on the first trimmed line with a loosely spelled R-8-N code and an amount."""
    t = trim_space("text")
    q = lines.withColumn("_t", t).filter(F.col("_t").rlike("(?iU)" + LOOSE_R8N) & F.col("_t").rlike(AMOUNT_PATTERN))
    q = q.withColumn("value", read_brl(first_match("_t", AMOUNT_PATTERN)))
    return _first_yielding(q, ["capture_id"], ["page_no", "line_no", "value"])


def index_value(pages: DataFrame) -> DataFrame:
    """First index number above 500 on an 'INCC-M' line of a page naming table 2."""
    p = distinct_pages(pages).filter(F.col("text").isNotNull())
    marker = F.lit(False)
    for m in INDEX_TABLE_MARKERS:
        marker = marker | F.col("text").contains(m)
    lines = p.filter(marker).select(
        "capture_id", "page_no", F.posexplode(F.split("text", "\n", -1)).alias("line_pos", "line")
    ).filter(trim_space("line").startswith(INDEX_LINE_PREFIX))
    tokens = lines.select(
        "capture_id", "page_no", "line_pos",
        F.posexplode(F.regexp_extract_all("line", F.lit(INDEX_PATTERN), 0)).alias("tok_pos", "tok"),
    ).withColumn("value", read_index_number("tok")).filter(F.col("value") > INDEX_MIN_VALUE)
    first = F.struct("page_no", "line_pos", "tok_pos")
    return tokens.groupBy("capture_id").agg(
        F.min_by("page_no", first).alias("page_no"), F.min_by("value", first).cast(VALUE_TYPE).alias("value")
    )

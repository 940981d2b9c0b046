"""Layout bulletins: positioned words to lines, column headers, value boxes and values.

Words carry their box in points from the top left.  A page is the unit of
line building: windows are partitioned by (capture_id, page_no), so the
archive document with thousands of pages spreads over many tasks.  Value
extraction only reads page 1, which is filtered at the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from obralens.functions.amounts import AMOUNT_PATTERN, all_amounts, first_match, read_brl
from obralens.functions.months import month_name, month_number

# A word starts a new line when its top is more than this many points below
# the previous word's top.
LINE_GAP = 3.0

# Column-header markers of the three finish standards.  The low standard is
# sometimes typeset with Greek capitals after 'BA' (iota, chi, omicron).
NORMAL_MARK = "NORMAL"
LOW_MARKS = ["BAIXO", "BAΙΧΟ"]
HIGH_MARK = "ALTO"

# Middle band margins (points) when a neighbouring header is missing, and the
# wider margin used when the band collapses.
BAND_MARGIN = 80.0
BAND_FALLBACK_MARGIN = 100.0
# Right band: offset from the high column without a normal column, the
# proportional fallback box, and its height.
RIGHT_BAND_OFFSET = 50.0
RIGHT_BAND_LEFT_SHARE = 0.65
RIGHT_BAND_TOP_SHARE = 0.15
RIGHT_BAND_HEIGHT = 600.0

# Page-wide R-8 fallback: gate, and the amount after a case-sensitive label.
R8_GATE = r"\bR[-\s]?8\b"
R8_AFTER = r"R-?8.*?(" + AMOUNT_PATTERN + ")"
# R-16 label followed by an amount anywhere later in the box text.
R16_SPAN = r"(?s)R-?16.*?(" + AMOUNT_PATTERN + ")"


def page_one(words: DataFrame) -> DataFrame:
    """Words of page 1 (the filter reaches the Parquet scan)."""
    return words.filter(F.col("page_no") == 1)


def _line_flags(words: DataFrame, *apart: str) -> DataFrame:
    """Words with a new-line flag and a copy flag, in (top, x0, word_ord) order per page."""
    w = Window.partitionBy("capture_id", "page_no", *apart).orderBy("top", "x0", "word_ord")
    prev_top = F.lag("top").over(w)
    prev_ord = F.lag("word_ord").over(w)
    return words.withColumn(
        "_new", F.when(prev_top.isNull() | (F.col("top") - prev_top > LINE_GAP), 1).otherwise(0)
    ).withColumn("_copy", F.coalesce((prev_ord == F.col("word_ord")) & (prev_top == F.col("top")), F.lit(False)))


def words_on_lines(words: DataFrame, *apart: str) -> DataFrame:
    """Words with the number of their reading-order line.

    Copies of a word sit next to each other in the page order, never start a
    line, and are dropped.  Words of a page that differ in a column of
    ``apart`` don't share lines.
    """
    w = Window.partitionBy("capture_id", "page_no", *apart).orderBy("top", "x0", "word_ord").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    lined = _line_flags(words, *apart).withColumn("line_no", F.sum("_new").over(w).cast("int"))
    return lined.filter(~F.col("_copy")).drop("_new", "_copy")


def words_to_lines(words: DataFrame, *apart: str) -> DataFrame:
    """Reading-order lines per page, and per value of the columns ``apart``: line number, smallest top and the joined text."""
    grouped = words_on_lines(words, *apart).groupBy("capture_id", "page_no", *apart, "line_no").agg(
        F.min("top").alias("top"),
        F.array_sort(F.collect_list(F.struct("x0", "word_ord", "text"))).alias("_w"),
    )
    return grouped.select(
        "capture_id", "page_no", *apart, "line_no", "top",
        F.array_join(F.transform("_w", lambda e: e["text"]), " ").alias("text"),
    )


def document_page_stats(words: DataFrame) -> DataFrame:
    """Per bulletin: pages, words, lines and the last page number."""
    flagged = _line_flags(words)
    return flagged.groupBy("capture_id").agg(
        F.count_distinct("page_no").alias("n_pages"),
        F.count_if(~F.col("_copy")).alias("n_words"),
        F.sum("_new").cast("long").alias("n_lines"),
        F.max("page_no").alias("max_page"),
    )


def locate_headers(words: DataFrame) -> DataFrame:
    """First NORMAL, BAIXO and ALTO headers in the top half of page 1, one row per document."""
    p1 = page_one(words)
    u = F.upper("text")
    is_n = u.contains(NORMAL_MARK)
    is_b = u.contains(LOW_MARKS[0]) | u.contains(LOW_MARKS[1])
    is_a = u.contains(HIGH_MARK)
    top_half = F.col("top") <= F.col("page_height") / 2
    cand = F.when(top_half & (is_n | is_b | is_a), F.struct(
        F.col("word_ord").alias("o"), "x0", "x1", "top", is_n.alias("n"), is_b.alias("b"), is_a.alias("a")))
    agg = p1.groupBy("capture_id").agg(
        F.array_sort(F.collect_list(cand)).alias("_c"),
        F.max("page_width").alias("page_width"), F.max("page_height").alias("page_height"),
    )
    n = F.get(F.filter("_c", lambda e: e["n"]), 0)
    with_n = agg.withColumn("_n", n)
    b = F.get(F.filter("_c", lambda e: e["b"] & F.coalesce(e["o"] != F.col("_n.o"), F.lit(True))), 0)
    with_b = with_n.withColumn("_b", b)
    a = F.get(F.filter("_c", lambda e: e["a"] & F.coalesce(e["o"] != F.col("_n.o"), F.lit(True))
                       & F.coalesce(e["o"] != F.col("_b.o"), F.lit(True))), 0)
    return with_b.withColumn("_a", a).select(
        "capture_id", F.col("_n.x0").alias("n_x0"), F.col("_n.x1").alias("n_x1"),
        F.col("_n.top").alias("n_top"), F.col("_b.x0").alias("b_x0"), F.col("_b.x1").alias("b_x1"), F.col("_a.x0").alias("a_x0"),
        F.col("_a.top").alias("a_top"), F.col("_a.x1").alias("a_x1"), "page_width", "page_height",
    )


def _clamp(c, hi):
    return F.least(F.greatest(c, F.lit(0.0)), hi)


def middle_band(headers: DataFrame) -> DataFrame:
    """Box around the NORMAL column from neighbour midpoints or fixed margins.

    ``headers`` carries ``band_height`` per capture; rows without an N header
    give no box.
    """
    h = headers.filter(F.col("n_x0").isNotNull())
    W, H = F.col("page_width"), F.col("page_height")
    left = F.when(F.col("b_x1").isNotNull() & (F.col("b_x1") < F.col("n_x0")),
                  (F.col("b_x1") + F.col("n_x0")) / 2).otherwise(F.col("n_x0") - BAND_MARGIN)
    right = F.when(F.col("a_x0").isNotNull() & (F.col("a_x0") > F.col("n_x1")),
                   (F.col("n_x1") + F.col("a_x0")) / 2).otherwise(F.col("n_x1") + BAND_MARGIN)
    top = F.col("n_top")
    boxed = h.select(
        "capture_id", _clamp(left, W).alias("_l"), _clamp(right, W).alias("_r"),
        _clamp(top, H).alias("top"), _clamp(top + F.col("band_height"), H).alias("bottom"),
        _clamp(F.col("n_x0") - BAND_FALLBACK_MARGIN, W).alias("_fl"),
        _clamp(F.col("n_x1") + BAND_FALLBACK_MARGIN, W).alias("_fr"),
    )
    collapsed = F.col("_l") >= F.col("_r")
    return boxed.select(
        "capture_id", F.when(collapsed, F.col("_fl")).otherwise(F.col("_l")).alias("left"), "top",
        F.when(collapsed, F.col("_fr")).otherwise(F.col("_r")).alias("right"), "bottom",
    )


def right_band(headers: DataFrame) -> DataFrame:
    """Box from the ALTO column to the page edge, or a proportional box without it."""
    W, H = F.col("page_width"), F.col("page_height")
    has_a = F.col("a_x0").isNotNull()
    left = F.when(has_a, F.when(F.col("n_x1").isNotNull(), (F.col("n_x1") + F.col("a_x0")) / 2)
                  .otherwise(F.col("a_x0") - RIGHT_BAND_OFFSET)).otherwise(W * RIGHT_BAND_LEFT_SHARE)
    top = F.when(has_a, F.col("a_top")).otherwise(H * RIGHT_BAND_TOP_SHARE)
    return headers.select(
        "capture_id", _clamp(left, W).alias("left"), _clamp(top, H).alias("top"),
        _clamp(W, W).alias("right"), _clamp(top + RIGHT_BAND_HEIGHT, H).alias("bottom"),
    )


def whole_page(captures: DataFrame) -> DataFrame:
    """For each capture a box without edges, which holds all words of page 1."""
    edges = [F.lit(None).cast("double").alias(edge) for edge in ("left", "top", "right", "bottom")]
    return captures.select("capture_id", *edges).distinct()


def crop_words(words: DataFrame, boxes: DataFrame) -> DataFrame:
    """Page-1 words whose rectangle overlaps their document's box with positive area.

    Words keep further columns of ``boxes``, and a box without edges holds them all.
    """
    b = boxes.withColumnsRenamed({"left": "_bl", "top": "_bt", "right": "_br", "bottom": "_bb"})
    inside = (
        (F.col("x0") < F.col("_br")) & (F.col("x1") > F.col("_bl"))
        & (F.col("top") < F.col("_bb")) & (F.col("bottom") > F.col("_bt"))
    )
    return page_one(words).join(b, "capture_id").filter(F.col("_bl").isNull() | inside).drop("_bl", "_bt", "_br", "_bb")


def gate_lines(lines: DataFrame, rules: DataFrame) -> DataFrame:
    """Lines with the publisher's gate, scored by its line rule.

    ``rules`` has one row per capture: gate_pattern, after_pattern,
    amount_pattern and line_mode.
    """
    r = lines.join(rules, "capture_id")
    gate = F.regexp_like(F.col("text"), F.concat(F.lit("(?iU)"), F.col("gate_pattern")))
    after = first_match("text", F.concat(F.lit("(?U)"), F.col("after_pattern")), 1)
    first = F.regexp_substr(F.col("text"), F.col("amount_pattern"))
    amount = (
        F.when(F.col("line_mode") == "after", after)
        .when(F.col("line_mode") == "after_then_first", F.coalesce(after, first))
        .when(F.col("line_mode") == "first_amount", first)
    )
    return r.filter(F.col("gate_pattern").isNotNull() & gate).withColumn("value", read_brl(amount))


def first_line_value(scored: DataFrame) -> DataFrame:
    """Per capture, the first line (by line_no) whose rule yields a value."""
    y = scored.filter(F.col("value").isNotNull())
    return y.groupBy("capture_id").agg(
        F.min("line_no").alias("line_no"), F.min_by("value", "line_no").alias("value"))


def labelled_value(cropped_lines: DataFrame, rules: DataFrame) -> DataFrame:
    """First cropped line carrying the series label that yields an amount."""
    return first_line_value(gate_lines(cropped_lines, rules))


def page_fallback_value(page_lines: DataFrame) -> DataFrame:
    """Whole page 1: amount after R-8, else the line's second amount, else its only one."""
    gated = page_lines.filter(F.col("text").rlike("(?iU)" + R8_GATE))
    amounts = all_amounts("text")
    amount = F.coalesce(first_match("text", "(?U)" + R8_AFTER, 1), F.get(amounts, 1), F.get(amounts, 0))
    return first_line_value(gated.withColumn("value", read_brl(amount)))


def multiline_value(cropped_lines: DataFrame) -> DataFrame:
    """First amount after the first R-16 label, across line breaks of the cropped box."""
    joined = cropped_lines.groupBy("capture_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("line_no", "text"))),
                                 lambda e: e["text"]), "\n").alias("_box"))
    found = joined.select("capture_id", read_brl(first_match("_box", R16_SPAN, 1)).alias("value"))
    return found.filter(F.col("value").isNotNull())


def normalize_months(words: DataFrame) -> DataFrame:
    """Distinct digit-free word texts with the month number and name they spell."""
    texts = words.select("text").filter(~F.col("text").rlike(r"\d")).distinct()
    m = month_number("text")
    return texts.select("text", m.alias("month"), month_name(m).alias("name"))

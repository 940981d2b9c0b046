"""Jobs over bulletin text: positioned words (layout bulletins) and page text.

Each job takes a SparkSession and the folder holding the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obralens.operators import layout, lines, price_tables, stated_months
from obralens.operators.profiles import capture_rules, uses
from obralens.sources.tables import Tables


def _rules(t: Tables) -> DataFrame:
    return capture_rules(t.captures, t.publishers)


def words_to_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return layout.words_to_lines(Tables(spark, tables_dir).pdf_words)


def locate_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    h = layout.locate_headers(Tables(spark, tables_dir).pdf_words)
    return h.select("capture_id", "n_x0", "n_x1", "n_top", "b_x1", "a_x0", "a_top")


def _headers_for(t: Tables, strategy: str) -> DataFrame:
    rules = _rules(t).filter(uses(strategy)).select("capture_id", "band_height")
    return layout.locate_headers(t.pdf_words).join(rules, "capture_id")


def middle_band_boxes(t: Tables) -> DataFrame:
    return layout.middle_band(_headers_for(t, "middle_band"))


def right_band_boxes(t: Tables) -> DataFrame:
    return layout.right_band(_headers_for(t, "right_band"))


def middle_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    return middle_band_boxes(Tables(spark, tables_dir))


def right_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    return right_band_boxes(Tables(spark, tables_dir))


def cropped_words(t: Tables, boxes: DataFrame | None = None) -> DataFrame:
    if boxes is None:
        boxes = middle_band_boxes(t).unionByName(right_band_boxes(t))
    return layout.crop_words(t.pdf_words, boxes)


def crop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = cropped_words(Tables(spark, tables_dir))
    return c.select("capture_id", "word_ord", "text", "x0", "top").dropDuplicates(["capture_id", "word_ord"])


def labelled_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    rules = _rules(t).filter(uses("labelled_value")).select(
        "capture_id", "gate_pattern", "after_pattern", "amount_pattern", "line_mode")
    return layout.labelled_value(layout.words_to_lines(cropped_words(t)), rules)


def page_fallback_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    ids = _rules(t).filter(uses("page_fallback_value")).select("capture_id")
    words = layout.page_one(t.pdf_words).join(ids, "capture_id", "left_semi")
    return layout.page_fallback_value(layout.words_to_lines(words))


def multiline_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    ids = _rules(t).filter(uses("multiline_value")).select("capture_id")
    boxes = right_band_boxes(t).join(ids, "capture_id", "left_semi")
    return layout.multiline_value(layout.words_to_lines(cropped_words(t, boxes)))


def document_page_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return layout.document_page_stats(Tables(spark, tables_dir).pdf_words)


def normalize_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    return layout.normalize_months(Tables(spark, tables_dir).pdf_words)


def text_to_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lines.text_to_lines(Tables(spark, tables_dir).pdf_text)


def find_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lines.find_amounts(Tables(spark, tables_dir).pdf_text)


def tag_sections(spark: SparkSession, tables_dir: str) -> DataFrame:
    tagged = lines.tag_sections(lines.text_to_lines(Tables(spark, tables_dir).pdf_text))
    return tagged.select("capture_id", "page_no", "line_no", "in_normal")


def _pages_of(t: Tables, source_id: str) -> DataFrame:
    ids = t.captures.filter(F.col("source_id") == source_id).select("capture_id")
    return t.pdf_text.join(ids, "capture_id", "left_semi")


def section_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return lines.section_value(lines.text_to_lines(_pages_of(t, "PA")))


def line_scan_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return lines.line_scan_value(lines.text_to_lines(_pages_of(t, "RS")))


def index_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return lines.index_value(_pages_of(t, "BR"))


def extract_price_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every price of every bulletin, with its building type and finish standard."""
    t = Tables(spark, tables_dir)
    return price_tables.extract_price_tables(t.pdf_words, t.pdf_text)


def verify_bulletin_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Does each downloaded bulletin state the month it was fetched for?"""
    t = Tables(spark, tables_dir)
    return stated_months.verify_bulletin_months(t.captures, t.pdf_words, t.pdf_text)

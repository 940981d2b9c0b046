"""Jobs over the element table of captured pages.

The element table is parsed once per job and written to the session's
checkpoint folder, because several joins read it and parsing is the one
Python step.  Each job takes a SparkSession and the folder of input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obralens.operators import pages as text_pages
from obralens.operators import structure
from obralens.session import materialize, unpacked
from obralens.sources.html_nodes import html_to_nodes as parse_nodes
from obralens.sources.html_nodes import page_elements, parse_pages
from obralens.sources.html_nodes import page_text_lines as reader_lines
from obralens.sources.tables import Tables


# Characters that the elements of one part of the pages hold, roughly.
PART_CHARS = 1 << 23


def _parts(pages: DataFrame) -> int:
    """Into how many parts to deal parsed pages, by what their elements hold once they are listed.

    An element holds the text of all elements within it, so text counts at every depth.
    The planner goes by the compressed size, in which markup that recurs takes next to no room.
    """
    chars = F.length(F.array_join("parts", "")) * (F.array_max("depths") + 1) + 200 * F.size("ends")
    return 1 + (pages.agg(F.sum(chars.cast("long"))).first()[0] or 0) // PART_CHARS


def page_nodes(captures: DataFrame) -> DataFrame:
    """The element table of these captures, whose parsed pages are written once to the checkpoint folder.

    Pages are dealt out by capture before their elements are listed, so a join on
    ``capture_id`` moves a page's text once and not once for each element around it.
    """
    pages = materialize(parse_pages(captures))
    return unpacked(page_elements(pages.repartition(_parts(pages), "capture_id")))


def page_checks(t: Tables) -> DataFrame:
    """All page captures with their publisher's availability rules."""
    pubs = t.publishers.select("source_id", "availability_rule", "marker_template", "link_rule",
                                           "base_url", "labels", "container_classes", "value_rules")
    caps = t.captures.filter(F.col("html").isNotNull()).select(
        "capture_id", "run_id", "source_id", "period", "url", "fetched_at")
    return caps.join(pubs, "source_id")


def month_checks(t: Tables) -> DataFrame:
    """Page captures of a requested month with their publisher's availability rules."""
    return page_checks(t).filter(F.col("period").isNotNull())


def page_text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text of every captured page as a reader sees it, line by line."""
    return reader_lines(Tables(spark, tables_dir).captures)


def html_to_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Element table of every captured page (tag, attributes, text, depth, visibility, intervals)."""
    nodes = parse_nodes(Tables(spark, tables_dir).captures)
    return nodes.select("capture_id", "node_id", "end_id", "parent_id", "depth", "tag",
                        F.to_json("attrs").alias("attrs"), "own_text", "text", "visible")


def _markers(spark: SparkSession, t: Tables) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Pages of requested months, their elements, and the markers found, written once so that later plans don't repeat the search."""
    checks = month_checks(t)
    nodes = page_nodes(t.captures.join(checks.select("capture_id"), "capture_id", "left_semi"))
    return checks, nodes, materialize(structure.match_marker(nodes, checks))


def match_period_marker(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page of a requested month: is the marker found, and is its first match visible?"""
    t = Tables(spark, tables_dir)
    checks, _, found = _markers(spark, t)
    return checks.select("capture_id", "source_id", "period", "availability_rule").join(
        found, ["capture_id", "period"]).select(
        "capture_id", "source_id", "period", "availability_rule", "found", "visible", "published", "node_id")


def _label_rows(checks: DataFrame) -> tuple[DataFrame, DataFrame]:
    with_cls = checks.filter(F.size("container_classes") > 0)
    labels = with_cls.select("capture_id", F.posexplode("labels").alias("label_ord", "label"))
    classes = with_cls.select("capture_id", F.explode("container_classes").alias("fragment"))
    return labels, classes


def _containers(spark: SparkSession, t: Tables) -> tuple[DataFrame, DataFrame, DataFrame]:
    checks = page_checks(t).filter(F.size("container_classes") > 0)
    nodes = page_nodes(t.captures.join(checks.select("capture_id"), "capture_id", "left_semi"))
    labels, classes = _label_rows(checks)
    return checks, nodes, structure.enclosing_container(nodes, labels, classes)


def enclosing_container(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page with card rules: the label found and the card that encloses it."""
    _, _, cont = _containers(spark, Tables(spark, tables_dir))
    return cont.select("capture_id", "label", "label_node_id", "container_node_id", "container_tag",
                       "container_class", "via")


def card_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price of the labelled card on card publishers' pages, with page-wide fallbacks."""
    t = Tables(spark, tables_dir)
    checks, nodes, cont = _containers(spark, t)
    checks = checks.filter(F.array_contains("value_rules", "card_value"))
    text_first = checks.select("capture_id", F.col("source_id").isin(*structure.CARD_TEXT_FIRST).alias("text_first"))
    v = structure.card_value(nodes, cont, text_first)
    return checks.select("capture_id", "source_id", "period").join(v, "capture_id").filter(
        F.col("value").isNotNull())


def table_cell_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Second cell of the last table row naming the requested month, per table page."""
    t = Tables(spark, tables_dir)
    checks = month_checks(t).filter(F.col("availability_rule") == "row_marker")
    nodes = page_nodes(t.captures.join(checks.select("capture_id"), "capture_id", "left_semi"))
    return structure.table_cell_value(nodes, checks).join(checks.select("capture_id", "source_id"), "capture_id")


def ranked_link(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bulletin link picked around the month marker by each publisher's link rule."""
    t = Tables(spark, tables_dir)
    checks, nodes, found = _markers(spark, t)
    rules = ["container_link", "marker_href", "marker_link", "marker_link_wide", "release_link"]
    markers = found.filter("found").join(checks.select("capture_id", "period", "link_rule", "base_url", "source_id"),
                                         ["capture_id", "period"]).filter(F.col("link_rule").isin(*rules))
    listing = structure.ranked_link(nodes, markers)
    release_pages = checks.filter(F.col("link_rule") == "release_link").select("capture_id", "base_url")
    release = structure.release_document_link(nodes, release_pages).join(
        checks.select("capture_id", "period"), "capture_id")
    out = listing.withColumn("hop", F.lit("listing")).unionByName(release.withColumn("hop", F.lit("release")))
    return out.join(checks.select("capture_id", "source_id"), "capture_id")


def following_link(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First bulletin link after the month heading on heading-list pages."""
    t = Tables(spark, tables_dir)
    checks, nodes, found = _markers(spark, t)
    heads = found.filter("found").join(checks.filter(F.col("link_rule") == "following_link")
                                       .select("capture_id", "period", "base_url", "source_id"), ["capture_id", "period"])
    return structure.following_link(nodes, heads).join(checks.select("capture_id", "source_id"), "capture_id")


def period_link(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bulletin link of the requested month on card-list pages: by file name, else the last card."""
    t = Tables(spark, tables_dir)
    checks = month_checks(t).filter(F.col("link_rule") == "period_link")
    nodes = page_nodes(t.captures.join(checks.select("capture_id"), "capture_id", "left_semi"))
    return structure.period_link(nodes, checks.select("capture_id", "period", "base_url")).join(
        checks.select("capture_id", "source_id"), "capture_id")


def pick_text_container(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page: the container used to diagnose a miss and the one used for discovery."""
    caps = Tables(spark, tables_dir).captures
    nodes = page_nodes(caps)
    both = structure.pick_text_container(nodes, "diagnosis").unionByName(
        structure.pick_text_container(nodes, "discovery"))
    return both.select("capture_id", "mode", "selector", "node_id", "n_chars")


def diagnose_miss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For pages whose month marker was not visible: layout changed, not published, or no dates."""
    t = Tables(spark, tables_dir)
    checks, nodes, found = _markers(spark, t)
    misses = found.filter(~F.col("published")).join(
        checks.filter(F.col("availability_rule") == "visible_marker").select("capture_id", "period", "source_id"),
        ["capture_id", "period"])
    mentions = text_pages.text_mentions(structure.pick_text_container(nodes, "diagnosis").select("capture_id", "text"))
    return structure.diagnose_miss(misses.select("capture_id", "period"), mentions).join(
        misses.select("capture_id", "source_id"), "capture_id")

"""Jobs over the element table of captured pages.

Every "first element containing X" is the first *deepest* match in
document order: among matching elements, one whose next match (by
``node_id``) lies outside its interval has no matching descendant.
Ancestor and descendant lookups are interval joins that always carry
``capture_id`` as an equality key, so they stay within one page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from obralens.functions.amounts import read_brl, salvage_brl
from obralens.functions.months import MONTH_NAMES, month_name
from obralens.functions.text import trim_space
from obralens.functions.urls import resolve_url
from obralens.sources.html_nodes import class_contains, has_class

# Container selectors tried in order: for diagnosing a marker miss, and for
# discovering the newest month mentioned on a page.
DIAGNOSIS_SELECTORS = [
    ("class", "card"), ("class", "box"), ("class", "elementor-widget-container"),
    ("class", "elementor-element"), ("class_contains", "cub"), ("class_contains", "referencia"),
    ("tag", "main"), ("tag", "article"), ("tag", "body"),
]
DISCOVERY_SELECTORS = [("tag", "main"), ("class", "elementor-widget-container"), ("tag", "article"), ("tag", "body")]
# Minimum trimmed text length of a usable container.
DIAGNOSIS_MIN_CHARS = 50
DISCOVERY_MIN_CHARS = 100

# A price element of a card, and a price inside card text.  Pages put no-break
# spaces after 'R$', so white space is matched in the Unicode sense.
PRICE_ELEMENT = r"(?U)R\$\s*[\d.]+,\d+"
PRICE_IN_TEXT = r"(?U)R?\$?\s*([\d.]+,\d{2})"

# Publishers whose card is searched as text before looking for a price element.
CARD_TEXT_FIRST = ["SP"]

# Link texts of the line-bulletin publisher, tried in order after the month heading.
FOLLOWING_LINK_TEXTS = ["Preço e Custos da Construção", "Composição"]
FOLLOWING_LINK_WORDS = ["Preço", "Custos"]


def marker_pattern(template: F.Column, period: F.Column) -> F.Column:
    """A publisher's month marker for one period, ignoring case ({M} month name, {Y} year)."""
    name = month_name(F.month(period))
    p = F.regexp_replace(template, r"\{M\}", name)
    p = F.regexp_replace(p, r"\{Y\}", F.year(period).cast("string"))
    return F.concat(F.lit("(?iU)"), p)


def first_deepest(matches: DataFrame, keys: list[str]) -> DataFrame:
    """Per key: the first element in document order that has no matching descendant."""
    w = Window.partitionBy(*keys).orderBy("node_id")
    nxt = F.lead("node_id").over(w)
    deepest = matches.withColumn("_deepest", nxt.isNull() | (nxt > F.col("end_id"))).filter("_deepest")
    return deepest.withColumn("_first", F.min("node_id").over(w)).filter("node_id = _first").drop("_deepest", "_first")


def months_named(nodes: DataFrame) -> DataFrame:
    """Index of pages by the months they name: (capture_id, month, text), with a blank month for every page.

    A page is searched once, whatever number of months is asked for.  ``text``
    is that of an outermost element.
    """
    pages = nodes.filter(F.col("parent_id").isNull()).select("capture_id", "text", F.lower("text").alias("_lower"))
    named = F.filter(F.array(*map(F.lit, ["", *MONTH_NAMES])), lambda m: F.col("_lower").contains(m))
    return pages.select("capture_id", F.explode(named).alias("month"), "text")


def _pages_with_marker(nodes: DataFrame, checks: DataFrame) -> DataFrame:
    """The checks whose page holds the marker anywhere; what an element's text matches, its page's text does too."""
    index = months_named(nodes).withColumnRenamed("month", "_month")
    return index.join(checks.select("capture_id", "period", "availability_rule", "_pat", "_month"),
                      ["capture_id", "_month"]).filter(F.regexp_like(F.col("text"), F.col("_pat"))).drop("text").distinct()


def match_marker(nodes: DataFrame, checks: DataFrame) -> DataFrame:
    """Test pages for their month marker.

    ``checks`` has one row per (capture_id, period) to test with
    ``availability_rule`` and ``marker_template``.  Visible-marker pages need
    the first deepest match to be visible; row-marker pages need a table row
    or cell naming the month.  Only pages whose whole text holds the marker have
    their elements searched for it.  Returns (capture_id, period, found,
    visible, published, node_id).
    """
    c = checks.withColumn("_pat", F.when(
        F.col("availability_rule") == "row_marker",
        F.concat(F.lit("(?iU)"), month_name(F.month("period")), F.lit("/"), F.year("period").cast("string")),
    ).otherwise(marker_pattern(F.col("marker_template"), F.col("period"))))
    c = c.filter(F.col("availability_rule").isin("visible_marker", "row_marker") & F.col("_pat").isNotNull())
    names_month = (F.col("availability_rule") == "row_marker") | F.col("marker_template").contains("{M}")
    c = c.withColumn("_month", F.when(names_month, month_name(F.month("period"))).otherwise(""))
    likely = _pages_with_marker(nodes, c)
    n = nodes.select("capture_id", "node_id", "end_id", "tag", "text", "visible")
    joined = n.join(likely, "capture_id").filter(F.lower("text").contains(F.col("_month"))).drop("_month")
    hits = joined.filter(F.regexp_like(F.col("text"), F.col("_pat")))
    row = F.col("availability_rule") == "row_marker"
    # The first row or cell counts, though elements within it name the month too.
    hits = hits.filter(~row | F.col("tag").isin("tr", "td")).withColumn("end_id", F.when(row, F.col("node_id")).otherwise(F.col("end_id")))
    found = first_deepest(hits, ["capture_id", "period"]).select(
        "capture_id", "period", "node_id", (row | F.col("visible")).alias("visible"))
    out = c.select("capture_id", "period").join(found, ["capture_id", "period"], "left")
    return out.select(
        "capture_id", "period", F.col("node_id").isNotNull().alias("found"),
        F.coalesce("visible", F.lit(False)).alias("visible"),
        F.coalesce("visible", F.lit(False)).alias("published"), "node_id",
    )


def _selector_hits(selectors: list[tuple[str, str]]) -> F.Column:
    hits = []
    for i, (kind, value) in enumerate(selectors):
        if kind == "tag":
            cond = F.col("tag") == value
        elif kind == "class":
            cond = has_class(value)
        else:
            cond = class_contains(value)
        hits.append(F.when(cond, F.lit(i)))
    return F.array_compact(F.array(*hits))


def pick_text_container(nodes: DataFrame, mode: str = "diagnosis") -> DataFrame:
    """Per page: the first container, in selector order, with enough text; else the last found."""
    selectors = DIAGNOSIS_SELECTORS if mode == "diagnosis" else DISCOVERY_SELECTORS
    min_chars = DIAGNOSIS_MIN_CHARS if mode == "diagnosis" else DISCOVERY_MIN_CHARS
    names = F.array(*[F.lit(f"{k}:{v}") for k, v in selectors])
    per_sel = nodes.filter("visible").select("capture_id", "node_id", F.col("reader_text").alias("text"), F.explode(_selector_hits(selectors)).alias("sel"))
    first = per_sel.groupBy("capture_id", "sel").agg(
        F.min("node_id").alias("node_id"), F.min_by("text", "node_id").alias("text"))
    first = first.withColumn("n_chars", F.length(trim_space("text")))
    good = first.filter(F.col("n_chars") > min_chars)
    chosen_good = good.groupBy("capture_id").agg(F.min("sel").alias("sel"))
    chosen_last = first.groupBy("capture_id").agg(F.max("sel").alias("_last"))
    pick = chosen_last.join(chosen_good, "capture_id", "left").select(
        "capture_id", F.coalesce("sel", "_last").alias("sel"))
    return pick.join(first, ["capture_id", "sel"]).select(
        "capture_id", F.lit(mode).alias("mode"), F.element_at(names, F.col("sel") + 1).alias("selector"),
        "node_id", "n_chars", "text",
    )


def label_nodes(nodes: DataFrame, labels: DataFrame) -> DataFrame:
    """Per page: the first listed label that is visible, and its first deepest element.

    ``labels`` has (capture_id, label_ord, label).
    """
    n = nodes.filter("visible").select("capture_id", "node_id", "end_id", "text")
    hits = n.join(labels, "capture_id").filter(F.col("text").contains(F.col("label")))
    firsts = first_deepest(hits, ["capture_id", "label_ord"])
    return firsts.groupBy("capture_id").agg(F.min(F.struct("label_ord", "label", "node_id")).alias("_l")).select("capture_id", "_l.*")


def with_ancestors(nodes: DataFrame, targets: DataFrame) -> DataFrame:
    """Every target element itself and each of its ancestors (an interval join within the page).

    ``targets`` has (capture_id, target_id) and columns to keep.
    """
    return nodes.join(targets, "capture_id").filter(
        (F.col("node_id") <= F.col("target_id")) & (F.col("target_id") <= F.col("end_id")))


def _lineage() -> F.Column:
    """Of a target's rows in :func:`with_ancestors`: the element, its parent, its grandparent and so on."""
    return F.sort_array(F.collect_set(F.struct("node_id", "end_id")), asc=False)


def descendants(nodes: DataFrame, targets: DataFrame) -> DataFrame:
    """Every descendant of each target element."""
    t = targets.select("capture_id", F.col("node_id").alias("_root"), F.col("end_id").alias("_root_end"))
    return nodes.join(t, "capture_id").filter(
        (F.col("node_id") > F.col("_root")) & (F.col("node_id") <= F.col("_root_end")))


def enclosing_container(nodes: DataFrame, labels: DataFrame, classes: DataFrame) -> DataFrame:
    """Nearest ancestor of each page's label element whose class contains a listed fragment,
    else the label's grandparent.

    ``classes`` has (capture_id, fragment).
    """
    lab = label_nodes(nodes, labels).select("capture_id", "label", F.col("node_id").alias("target_id"))
    up = with_ancestors(nodes.select("capture_id", "node_id", "end_id", F.col("attrs").getItem("class").alias("_class")), lab)
    listed = (F.col("node_id") < F.col("target_id")) & F.col("_class").contains(F.col("fragment"))
    out = up.join(classes, "capture_id", "left").groupBy("capture_id", "label", "target_id").agg(
        F.max(F.when(listed, F.col("node_id"))).alias("container_id"), _lineage().alias("_up")).select(
        "capture_id", "label", F.col("target_id").alias("label_node_id"),
        F.coalesce("container_id", F.get("_up", F.lit(2))["node_id"]).alias("container_node_id"),
        F.when(F.col("container_id").isNotNull(), F.lit("class")).otherwise(F.lit("grandparent")).alias("via"),
    )
    info = nodes.select("capture_id", F.col("node_id").alias("container_node_id"),
                        F.col("end_id").alias("container_end_id"), F.col("tag").alias("container_tag"),
                        F.col("attrs").getItem("class").alias("container_class"),
                        F.col("reader_text").alias("container_text"))
    return out.join(info, ["capture_id", "container_node_id"], "left")


def card_value(nodes: DataFrame, containers: DataFrame, text_first: DataFrame) -> DataFrame:
    """Price of the card holding the label, with page-wide and card-text fallbacks.

    Only what a reader sees counts, and a page without the label has no value.
    ``containers`` comes from :func:`enclosing_container`; ``text_first`` has
    (capture_id, text_first) choosing whether the card text is searched first.
    """
    prices = nodes.filter(F.col("visible") & F.col("reader_text").rlike(PRICE_ELEMENT)).select(
        "capture_id", "node_id", "end_id", F.regexp_extract("reader_text", PRICE_ELEMENT, 0).alias("text"))
    held = (F.col("node_id") > F.col("container_node_id")) & (F.col("node_id") <= F.col("container_end_id"))
    # A price in the card counts for the card and for the page.
    places = F.array_compact(F.array(F.lit("page"), F.when(held, F.lit("card"))))
    placed = prices.join(containers.select("capture_id", "container_node_id", "container_end_id"), "capture_id").select(
        "capture_id", "node_id", "end_id", "text", F.explode(places).alias("place"))
    price = read_brl(trim_space("text"))
    elements = first_deepest(placed, ["capture_id", "place"]).groupBy("capture_id").agg(
        F.max(F.when(F.col("place") == "card", price)).alias("card_element"),
        F.max(F.when(F.col("place") == "page", price)).alias("page_element"))
    card_txt = containers.select("capture_id", read_brl(
        F.regexp_extract(F.col("container_text"), PRICE_IN_TEXT, 1)).alias("card_text"))
    both = card_txt.join(elements, "capture_id", "left").join(text_first, "capture_id", "left")
    tf = F.coalesce(F.col("text_first"), F.lit(False))
    order_default = [("card_element", F.col("card_element")), ("page_element", F.col("page_element")),
                     ("card_text", F.col("card_text"))]
    order_text = [("card_text", F.col("card_text")), ("card_element", F.col("card_element")),
                  ("page_element", F.col("page_element"))]

    def pick(order):
        value = F.coalesce(*[c for _, c in order])
        how = F.lit(None).cast("string")
        for name, c in reversed(order):
            how = F.when(c.isNotNull(), F.lit(name)).otherwise(how)
        return value, how

    v_def, s_def = pick(order_default)
    v_txt, s_txt = pick(order_text)
    return both.select(
        "capture_id", F.when(tf, v_txt).otherwise(v_def).alias("value"),
        F.when(tf, s_txt).otherwise(s_def).alias("strategy"),
    )


def table_cell_value(nodes: DataFrame, checks: DataFrame) -> DataFrame:
    """Second cell of the last table row naming the month; fewer than two cells is an error.

    ``checks`` has (capture_id, period).
    """
    pat = F.concat(F.lit("(?iU)"), month_name(F.month("period")), F.lit("/"), F.year("period").cast("string"))
    rows = nodes.filter(F.col("tag") == "tr").join(checks.select("capture_id", "period"), "capture_id").filter(
        F.regexp_like(F.col("text"), pat))
    last = rows.groupBy("capture_id", "period").agg(F.max("node_id").alias("row_id"))
    cells = nodes.filter(F.col("tag").isin("td", "th")).select(
        "capture_id", F.col("parent_id").alias("row_id"), "node_id", "text")
    ranked = last.join(cells, ["capture_id", "row_id"], "left").groupBy("capture_id", "period", "row_id").agg(
        F.count("node_id").alias("n_cells"),
        F.get(F.array_sort(F.collect_list(F.struct("node_id", "text"))), 1).alias("_second"))
    return ranked.select(
        "capture_id", "period", "row_id", "n_cells",
        F.when(F.col("n_cells") >= 2, salvage_brl(F.col("_second.text"))).alias("value"),
        F.when(F.col("n_cells") < 2, F.lit("too_few_cells")).alias("error"),
    )


def _links(nodes: DataFrame) -> DataFrame:
    return nodes.filter(F.col("tag") == "a").select(
        "capture_id", "node_id", "end_id", "parent_id", "text", "visible",
        F.col("attrs").getItem("href").alias("href"), F.col("attrs").getItem("class").alias("cls"),
        F.col("attrs").getItem("download").isNotNull().alias("has_download"))


def ranked_link(nodes: DataFrame, markers: DataFrame) -> DataFrame:
    """Pick the bulletin link around each page's month marker by its publisher's link rule.

    ``markers`` has (capture_id, period, node_id, link_rule, base_url) for the
    marker element found on the page.  Every link gets the priority of the
    first rule that it meets, and the best (priority, node_id) wins.
    """
    m = markers.select("capture_id", "period", "link_rule", "base_url", F.col("node_id").alias("target_id"))
    n = nodes.select("capture_id", "node_id", "end_id", "depth", "tag", "text",
                     F.col("attrs").getItem("href").alias("href"), F.col("attrs").getItem("class").alias("cls"),
                     F.col("attrs").getItem("download").isNotNull().alias("has_download"))
    node, marker, rule, tag, href = (F.col(c) for c in ("node_id", "target_id", "link_rule", "tag", "href"))
    in_row = (node < marker) & (tag.isin("tr", "li") | F.coalesce(F.col("cls"), F.lit("")).rlike("row|item"))
    around = with_ancestors(n, m).groupBy("capture_id", "period", "link_rule", "base_url", "target_id").agg(
        _lineage().alias("_up"), F.max(F.when(in_row, F.struct("node_id", "end_id"))).alias("_row")).select(
        "capture_id", "period", "link_rule", "base_url", "target_id", F.get("_up", F.lit(0))["end_id"].alias("_end"),
        F.get("_up", F.lit(1))["node_id"].alias("_parent"), F.coalesce("_row", F.get("_up", F.lit(2))).alias("_box"))
    # A button may download without a link, and then has no URL.
    links = n.filter(href.isNotNull() | (tag == "button")).join(around, "capture_id")
    link, wide = href.isNotNull() & (tag == "a"), rule == "marker_link_wide"
    # Inside the marker's row or item container, else its grandparent: download texts, PDF hrefs,
    # download attributes, buttons.
    boxed = (F.when(F.lower("text").contains("download"), 7).when(F.lower("text").contains("baixar"), 8)
             .when(F.lower("href").contains(".pdf"), 9).when(F.col("has_download"), 10).when(tag == "button", 11))
    priority = F.least(
        # The marker itself, or its parent, carries the link.
        F.when(href.isNotNull() & (node == marker) & rule.isin("marker_href", "marker_link", "marker_link_wide", "release_link"), F.lit(1.0)),
        F.when(href.isNotNull() & (node == F.col("_parent")) & (rule == "marker_href"), F.lit(2.0)),
        # Nearest link ancestor, then a link inside the marker.  A container's own link comes before its label's.
        F.when(link & (rule != "marker_href") & (node <= marker) & (marker <= F.col("end_id")),
               F.when(rule == "container_link", 13).otherwise(3) - F.col("depth") / F.lit(10000.0)),
        F.when(link & wide & (node > marker) & (node <= F.col("_end")), F.lit(4.0)),
        # Anywhere on the page.
        F.when(link & wide & href.contains(".pdf"), F.lit(5.0)),
        F.when(link & wide & href.rlike("download|cub|CUB"), F.lit(6.0)),
        F.when((rule == "container_link") & (node > F.col("_box.node_id")) & (node <= F.col("_box.end_id")), boxed.cast("double")))
    best = links.withColumn("priority", priority).filter("priority is not null").groupBy("capture_id", "period").agg(
        F.min_by(F.struct("href", "base_url", "priority", "node_id"), F.struct("priority", "node_id")).alias("_b"))
    return best.select("capture_id", "period", F.col("_b.node_id").alias("node_id"), F.col("_b.href").alias("href"),
                       resolve_url(F.col("_b.href"), F.col("_b.base_url")).alias("url"),
                       F.col("_b.priority").alias("priority"))


def release_document_link(nodes: DataFrame, pages: DataFrame) -> DataFrame:
    """On release pages: an href ending '.pdf', else a 'Download' link, else an 'Íntegra' link.

    ``pages`` has (capture_id, base_url).
    """
    links = _links(nodes).join(pages, "capture_id")
    prio = (F.when(F.col("href").endswith(".pdf"), 1).when(F.col("text").contains("Download"), 2)
            .when(F.col("text").contains("Íntegra"), 3))
    c = links.withColumn("priority", prio).filter(F.col("priority").isNotNull() & F.col("href").isNotNull())
    best = c.groupBy("capture_id").agg(F.min_by(F.struct("href", "base_url", "priority", "node_id"),
                                                F.struct("priority", "node_id")).alias("_b"))
    return best.select("capture_id", F.col("_b.node_id").alias("node_id"), F.col("_b.href").alias("href"),
                       resolve_url(F.col("_b.href"), F.col("_b.base_url")).alias("url"),
                       F.col("_b.priority").cast("double").alias("priority"))


def following_link(nodes: DataFrame, markers: DataFrame) -> DataFrame:
    """First link after the month heading, by three link-text rules tried in order.

    The second rule serves pages without a link of the first; if the link so
    found is missing or hidden, the third must give a visible one.
    ``markers`` has (capture_id, period, node_id, base_url) of the heading.
    """
    h = nodes.join(markers.select("capture_id", "period", "base_url", F.col("node_id").alias("_h")), "capture_id") \
        .filter(F.col("node_id") == F.col("_h")).select("capture_id", "period", "base_url", F.col("end_id").alias("_h_end"))
    after = _links(nodes).join(h, "capture_id").filter(F.col("node_id") > F.col("_h_end"))
    text = F.col("text")
    rules = [text.contains(t) for t in FOLLOWING_LINK_TEXTS] + [
        text.contains(FOLLOWING_LINK_WORDS[0]) & text.contains(FOLLOWING_LINK_WORDS[1])]
    firsts = after.groupBy("capture_id", "period").agg(*[
        F.min(F.when(rule, F.struct("node_id", "href", "base_url", "visible", F.lit(i).alias("rule")))).alias(f"_r{i}")
        for i, rule in enumerate(rules, 1)])
    target = F.coalesce("_r1", "_r2")
    best = firsts.withColumn("_b", F.when(target["visible"], target).otherwise(F.col("_r3"))).filter("_b.visible and _b.href is not null")
    return best.select("capture_id", "period", F.col("_b.rule").alias("rule"), F.col("_b.node_id").alias("node_id"),
                       F.col("_b.href").alias("href"), resolve_url(F.col("_b.href"), F.col("_b.base_url")).alias("url"))


def period_link(nodes: DataFrame, checks: DataFrame, card_class: str = "box-boletim") -> DataFrame:
    """First href naming the month's bulletin file, else a PDF link in the last card naming the month.

    ``checks`` has (capture_id, period, base_url).  The file name is
    'CUB_<year><month>' with a '.pdf' suffix in any case; the card fallback
    looks only for the month name, as the publisher's cards do.
    """
    stem = F.concat(F.lit("CUB_"), F.date_format("period", "yyyyMM"))
    cards = nodes.filter(has_class(card_class)).join(checks, "capture_id").filter(
        F.regexp_like(F.col("reader_text"), F.concat(F.lit(r"(?iU)\b"), month_name(F.month("period")), F.lit(r"\b"))))
    last_card = cards.groupBy("capture_id", "period").agg(F.max(F.struct("node_id", "end_id")).alias("_card"))
    pdfs = _links(nodes).filter(F.lower("href").contains(".pdf")).join(checks, "capture_id").join(
        last_card, ["capture_id", "period"], "left")
    named = F.col("href").contains(stem)
    in_card = (F.col("node_id") > F.col("_card.node_id")) & (F.col("node_id") <= F.col("_card.end_id"))
    prio = F.when(F.coalesce(F.col("cls"), F.lit("")).contains("btn"), 2).otherwise(1)
    link = F.struct("node_id", "href", "base_url")
    best = pdfs.groupBy("capture_id", "period").agg(
        F.min_by(link, F.when(named, F.col("node_id"))).alias("_n"),
        F.min_by(link, F.when(in_card, F.struct(prio.alias("_p"), "node_id"))).alias("_k"))
    out = checks.select("capture_id", "period").join(best, ["capture_id", "period"])
    pick = F.coalesce("_n", "_k")
    return out.filter(pick.isNotNull()).select(
        "capture_id", "period", pick["node_id"].alias("node_id"), pick["href"].alias("href"),
        resolve_url(pick["href"], pick["base_url"]).alias("url"),
        F.when(F.col("_n").isNotNull(), F.lit("file_name")).otherwise(F.lit("last_card")).alias("via"),
    )


def diagnose_miss(misses: DataFrame, mentions: DataFrame) -> DataFrame:
    """Why a page showed no marker: the month is mentioned, only others are, or none are.

    ``misses`` has (capture_id, period); ``mentions`` has (capture_id, word, year).
    """
    m = mentions.select("capture_id", F.lower("word").alias("_w"), "year")
    j = misses.join(m, "capture_id", "left").withColumn(
        "_target", (F.col("_w") == month_name(F.month("period"))) & (F.col("year") == F.year("period")))
    agg = j.groupBy("capture_id", "period").agg(
        F.bool_or(F.coalesce("_target", F.lit(False))).alias("_hit"), F.count("_w").alias("n_mentions"))
    return agg.select("capture_id", "period", "n_mentions", F.when(F.col("_hit"), F.lit("layout_changed"))
                      .when(F.col("n_mentions") > 0, F.lit("not_published")).otherwise(F.lit("no_dates")).alias("diagnosis"))

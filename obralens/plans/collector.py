"""Whole collector runs over the landed tables.

A month-mode run asks every selected publisher whether month M is published
and, if so, for its value; a latest-mode run asks each publisher for its
newest month and that month's value.  Here all runs, publishers and months
are answered at once:

* every capture is routed to its publisher's value strategies, and the first
  strategy (in the publisher's order) that yields wins (``extract_values``);
* each run target gets a status from the availability evidence of its
  captures and the extracted value (``audit_availability``);
* latest mode looks for the newest published month among the as-of month
  and the five before it (``latest_available``) and takes its value
  (``extract_latest``);
* the successes are upserted into the compiled table (``compile_month``) and
  each run is summarised and graded (``run_summary``, ``run_outcome``).

Publishers are a small rule table, which the planner broadcasts after checking its
size against the broadcast threshold (a shuffle join beyond it); everything that
grows (captures, words, lines, elements) is joined on ``capture_id`` or on
(run, publisher, month) keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obralens.operators import layout, lines, merge, pages as text_pages, requests, structure
from obralens.operators.captures import document_period, fetch_failed, is_document
from obralens.operators.profiles import uses
from obralens.plans.pages import page_nodes
from obralens.session import materialize, new_output_dir
from obralens.sinks.versions import VersionedTable
from obralens.sources.compiled import compiled_rows
from obralens.sources.tables import Tables

# Value strategies that read a page rather than a bulletin.
PAGE_STRATEGIES = ["card_value", "table_cell_value"]
# Statuses of a run target.
SUCCESS, DELAYED, FAILED, ERROR = "success", "delayed", "failed", "error"
# How far back latest mode looks, in months before the as-of month.
LOOKBACK_MONTHS = 5
UNKNOWN_SOURCE_MESSAGE = "Scraper not found"


# --------------------------------------------------------------------------- captures and rules

def _with_rules(t: Tables) -> DataFrame:
    """Captures (without their markup) joined to their publisher's rules."""
    caps = t.captures.select("capture_id", "run_id", "source_id", "period", "url", "fetched_at", "http_status",
                             "content_type", "fetch_error", F.col("html").isNotNull().alias("has_html"))
    return caps.join(t.publishers, "source_id").withColumn("doc_period", document_period())


def _captures(t: Tables) -> DataFrame:
    """All captures with rules, written once because many branches of a job read them."""
    return materialize(_with_rules(t))


def _page_strategy() -> F.Column:
    return F.arrays_overlap(F.col("value_rules"), F.array(*[F.lit(s) for s in PAGE_STRATEGIES]))


def _own_strategy(t: Tables) -> F.Column:
    """Whether a publisher uses a value strategy that came with the tables rather than with the library."""
    return F.arrays_overlap(F.col("value_rules"), F.array(*map(F.lit, t.strategies)).cast("array<string>"))


def _period_checked() -> F.Column:
    """False for publishers whose month marker names no year, so any month's page passes it."""
    no_year = (F.col("availability_rule") == "visible_marker") & ~F.coalesce(
        F.col("marker_template").contains("{Y}"), F.lit(False))
    return ~no_year


def _no_value_reason(otherwise: str) -> F.Column:
    """Why a capture has no value: a failed fetch, an error answer, or what ``otherwise`` says."""
    return (F.when(fetch_failed(), F.lit("fetch_error"))
            .when(F.col("http_status") != 200, F.concat(F.lit("http_"), F.col("http_status").cast("string")))
            .otherwise(F.lit(otherwise)))


def value_bearing(t: Tables, caps: DataFrame) -> DataFrame:
    """Captures that can carry a value: pages of page publishers, documents of the others, all for own strategies."""
    looks_like_doc = F.lower("url").contains(".pdf") | (F.col("availability_rule") == "document_response")
    page_pub = _page_strategy()
    keep = (page_pub & F.col("has_html")) | (~page_pub & (is_document() | (
        (fetch_failed() | (F.col("http_status") != 200)) & looks_like_doc)))
    return caps.filter(keep | _own_strategy(t))


def _nodes_of(t: Tables, caps: DataFrame) -> DataFrame:
    """Element table of the pages among ``caps``, parsed once for all steps of a job.

    Pages name the rules that read them, so that each step deals out only its own (:func:`_read_by`).
    """
    rules = F.array_compact(F.concat(F.coalesce("value_rules", F.array()), F.array("availability_rule")))
    pages = caps.filter("has_html").groupBy("capture_id", "source_id").agg(F.flatten(F.collect_set(rules)).alias("read_by"))
    return page_nodes(t.captures.join(pages, ["capture_id", "source_id"]))


def _read_by(nodes: DataFrame, *rules: str) -> DataFrame:
    """Elements of the pages that one of these rules reads."""
    return nodes.filter(F.arrays_overlap("read_by", F.array(*map(F.lit, rules))))


# --------------------------------------------------------------------------- value extraction

def _by_strategy(**found: DataFrame) -> DataFrame:
    """(capture_id, value, strategy) of what each strategy found, each written by itself.

    One plan for all strategies would take much memory in the driver.
    """
    return materialize(*[values.select("capture_id", "value", F.lit(name).alias("strategy")) for name, values in found.items()])


def _layout_values(t: Tables, rules: DataFrame) -> DataFrame:
    words = t.pdf_words
    r = rules.select("capture_id", "value_rules", "band_height", "gate_pattern", "after_pattern",
                     "amount_pattern", "line_mode")
    # Boxes and cropped lines are written, since several rules read them and each would repeat their plans.
    headers = materialize(layout.locate_headers(words).join(r.select("capture_id", "value_rules", "band_height"), "capture_id"))
    mid = layout.middle_band(headers.filter(uses("middle_band")))
    right = layout.right_band(headers.filter(uses("right_band")))
    # The fallback reads whole pages.  They are boxes too, so that words are read and dealt out once for both.
    pages = layout.whole_page(r.filter(uses("page_fallback_value")))
    boxes = mid.unionByName(right).withColumn("whole", F.lit(False)).unionByName(pages.withColumn("whole", F.lit(True)))
    text_lines = materialize(layout.words_to_lines(layout.crop_words(words, boxes), "whole"))
    cropped = text_lines.filter("not whole")
    labelled = layout.labelled_value(cropped, r.filter(uses("labelled_value")).drop("value_rules", "band_height"))
    fallback = layout.page_fallback_value(text_lines.filter("whole"))
    multi_ids = headers.groupBy("capture_id").agg(F.bool_or(uses("right_band")).alias("right"), F.bool_or(uses("multiline_value")).alias("multi"))
    multi = layout.multiline_value(cropped.join(multi_ids.filter("right and multi"), "capture_id", "left_semi"))
    return _by_strategy(labelled_value=labelled, page_fallback_value=fallback, multiline_value=multi)


def _text_values(t: Tables, rules: DataFrame) -> DataFrame:
    # Pages are written with the rules that read them, so that no rule joins them to their captures again.
    readers = ["line_scan_value", "section_value", "index_value"]
    read_by = rules.groupBy("capture_id").agg(*[F.bool_or(uses(rule)).alias(rule) for rule in readers])
    pages = materialize(t.pdf_text.join(read_by.filter(" or ".join(readers)), "capture_id"))
    scan = lines.line_scan_value(lines.text_to_lines(pages.filter("line_scan_value")))
    section = lines.section_value(lines.text_to_lines(pages.filter("section_value")))
    index = lines.index_value(pages.filter("index_value"))
    return _by_strategy(line_scan_value=scan, section_value=section, index_value=index)


def _page_values(nodes: DataFrame, caps: DataFrame, checks: DataFrame | None = None) -> DataFrame:
    """Card and table values of page captures; ``checks`` (capture_id, period) sets table months."""
    page_caps = caps.filter(_page_strategy() & F.col("has_html"))
    cards = page_caps.filter(uses("card_value"))
    labels = cards.select("capture_id", F.posexplode("labels").alias("label_ord", "label"))
    classes = cards.select("capture_id", F.explode("container_classes").alias("fragment"))
    card_nodes = _read_by(nodes, "card_value")
    cont = materialize(structure.enclosing_container(card_nodes, labels, classes))
    text_first = cards.select("capture_id", F.col("source_id").isin(*structure.CARD_TEXT_FIRST).alias("text_first"))
    card = structure.card_value(card_nodes, cont, text_first)
    if checks is None:
        checks = page_caps.filter(uses("table_cell_value") & F.col("period").isNotNull()).select("capture_id", "period")
    return _by_strategy(card_value=card, table_cell_value=structure.table_cell_value(_read_by(nodes, "table_cell_value"), checks))


def _own_values(t: Tables, caps: DataFrame) -> list[DataFrame]:
    """Values of the strategies that came with the tables, each from the captures of publishers that use it."""
    return [_by_strategy(**{name: find(t, caps.filter(uses(name)))}) for name, find in t.strategies.items()]


def _best_value(caps: DataFrame, *candidates: DataFrame) -> DataFrame:
    """Per capture: the yielding strategy that comes first in its publisher's order."""
    found = reduce(DataFrame.unionByName, candidates)
    ranked = found.filter(F.col("value").isNotNull()).join(
        caps.select("capture_id", "source_id", "value_rules"), "capture_id").withColumn(
        "_rank", F.array_position("value_rules", F.col("strategy"))).filter("_rank > 0")
    return ranked.groupBy("capture_id", "source_id").agg(
        F.min_by(F.struct("value", "strategy"), "_rank").alias("_b")).select(
        "capture_id", "source_id", F.col("_b.value").alias("value"), F.col("_b.strategy").alias("strategy"))


def extracted_values(t: Tables, caps: DataFrame, nodes: DataFrame) -> DataFrame:
    """Every value-bearing capture of ``caps`` with its value and strategy, or the reason it has none."""
    caps = value_bearing(t, caps)
    best = materialize(_best_value(caps, _layout_values(t, caps), _text_values(t, caps), _page_values(nodes, caps), *_own_values(t, caps)))
    out = caps.join(best, ["capture_id", "source_id"], "left")
    reason = F.when(F.col("value").isNull(), _no_value_reason("no_value"))
    return out.select("capture_id", "run_id", "source_id", F.col("doc_period").alias("period"), "fetched_at",
                      "series", "unit", "value", "strategy", reason.alias("reason"))


def capture_values(t: Tables) -> DataFrame:
    """Every capture of ``t`` with the value of its publisher's first strategy that yields, else the reason why none did.

    Publishers may use strategies of their own, given to ``t`` by name.
    """
    caps = _captures(t)
    found = extracted_values(t, caps, _nodes_of(t, caps.filter(_page_strategy()))).drop("fetched_at")
    others = caps.join(found.select("capture_id", "source_id"), ["capture_id", "source_id"], "left_anti")
    return found.unionByName(others.select(
        "capture_id", "run_id", "source_id", F.col("doc_period").alias("period"), "series", "unit",
        F.lit(None).cast(found.schema["value"].dataType).alias("value"), F.lit(None).cast("string").alias("strategy"),
        _no_value_reason("not_a_value_page").alias("reason")))


def extract_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every capture with the value that its publisher's strategies find, else the reason why none did."""
    return capture_values(Tables(spark, tables_dir))


# --------------------------------------------------------------------------- availability evidence

def _evidence(nodes: DataFrame, caps: DataFrame, checks: DataFrame) -> DataFrame:
    """Is the month published, per (capture_id, period) to check, and does the evidence name its year?"""
    # Every rule reads the checks several times, and would join them to their captures each time.
    c = materialize(checks.join(caps.select("capture_id", "availability_rule", "marker_template", "base_url", "has_html",
                                            "doc_period", "http_status", "content_type", "fetch_error"), "capture_id"))
    pages = c.filter("has_html")
    markers = ["visible_marker", "row_marker"]
    marker = materialize(structure.match_marker(_read_by(nodes, *markers), pages.filter(F.col("availability_rule").isin(markers)))) \
        .select("capture_id", "period", "published", F.lit(True).alias("names_year"))
    link = materialize(structure.period_link(_read_by(nodes, "link_found"), pages.filter(F.col("availability_rule") == "link_found")
                                             .select("capture_id", "period", "base_url"))) \
        .select("capture_id", "period", F.lit(True).alias("published"), (F.col("via") == "file_name").alias("names_year"))
    docs = c.filter(F.col("availability_rule") == "document_response").select(
        "capture_id", "period", (is_document() & (F.col("doc_period") == F.col("period"))).alias("published"),
        F.lit(True).alias("names_year"))
    out = c.join(marker.unionByName(link).unionByName(docs), ["capture_id", "period"], "left")
    return out.select("capture_id", "period", F.coalesce("published", F.lit(False)).alias("published"),
                      (_period_checked() & F.coalesce("names_year", F.lit(False))).alias("names_year"),
                      (fetch_failed() | (F.col("http_status") != 200)).alias("errored"))


# --------------------------------------------------------------------------- month mode

def run_targets(t: Tables) -> DataFrame:
    """(run, publisher, month) targets of month-mode runs, with request and registry order."""
    runs = requests.resolve_requests(t.run_requests).filter((F.col("mode") == "month") & F.col("valid"))
    chosen = requests.select_sources(t.run_requests, t.publishers)
    return chosen.join(runs.select("run_id", "target_month", "target_year"), "run_id").select(
        "run_id", "source_id", "source_ord", F.make_date("target_year", "target_month", F.lit(1)).alias("period"))


def audited_targets(t: Tables) -> DataFrame:
    """Every month-mode target with status, reason, value and evidence.

    ``marker_missed`` marks a month whose bulletin was fetched though its page
    doesn't name it in the expected way.
    """
    targets = materialize(run_targets(t))
    caps = materialize(_with_rules(t).join(targets.select("run_id", "source_id", "period"), ["run_id", "source_id", "period"], "left_semi"))
    nodes = _nodes_of(t, caps)
    ev = _evidence(nodes, caps, caps.select("capture_id", "period")).join(
        caps.select("capture_id", "run_id", "source_id"), "capture_id")
    ev_agg = materialize(ev.groupBy("run_id", "source_id", "period").agg(
        F.bool_or("published").alias("published"), F.bool_or(F.col("published") & F.col("names_year")).alias("period_verified"),
        F.bool_and("errored").alias("all_errored"), F.count("*").alias("n_captures")))
    vals = extracted_values(t, caps, nodes).filter(F.col("value").isNotNull())
    best = vals.groupBy("run_id", "source_id", "period").agg(F.min_by(
        F.struct("value", "strategy", "series", "unit", "fetched_at"), "fetched_at").alias("_v"))
    pubs = t.publishers.select("source_id", "series", "unit")
    out = targets.join(ev_agg, ["run_id", "source_id", "period"], "left").join(
        best, ["run_id", "source_id", "period"], "left").join(pubs, "source_id")
    published = F.coalesce("published", F.lit(False))
    valid_value = F.coalesce(F.col("_v.value") > 0, F.lit(False))
    status = F.when(~published, F.lit(DELAYED)).when(~valid_value, F.lit(FAILED)).otherwise(F.lit(SUCCESS))
    reason = (F.when(F.col("n_captures").isNull(), F.lit("no_capture"))
              .when(~published & F.col("all_errored"), F.lit("fetch_error"))
              .when(~published & valid_value & ~F.col("_v.strategy").isin(*PAGE_STRATEGIES), F.lit("marker_missed"))
              .when(~published, F.lit("not_published"))
              .when(~valid_value, F.lit("no_value")))
    return materialize(out.select(
        "run_id", "source_id", "source_ord", "period", status.alias("status"), reason.alias("reason"),
        F.when(valid_value, F.col("_v.value")).alias("value"), F.col("series"), F.col("unit"),
        F.col("_v.strategy").alias("strategy"), F.col("_v.fetched_at").alias("extracted_at"),
        F.coalesce("period_verified", F.lit(False)).alias("period_verified"), F.when(status == SUCCESS, 1).otherwise(0).cast("long").alias("n_rows"),
    ))


def audit_availability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every run target: delayed if unpublished, failed if published without a valid value, else success."""
    return audited_targets(Tables(spark, tables_dir))


def _new_rows(audit: DataFrame, t: Tables) -> DataFrame:
    runs = t.run_requests.select("run_id", "started_at")
    return audit.filter(F.col("status") == SUCCESS).join(runs, "run_id").select(
        "source_id", F.month("period").alias("ref_month"), F.year("period").alias("ref_year"), "series",
        F.col("value").cast("double").alias("value"), "unit", "extracted_at", "period_verified",
        F.struct(F.lit(1).alias("src"), F.col("started_at").alias("t"), F.col("run_id").alias("a"),
                 F.col("source_ord").cast("long").alias("b")).alias("_arrival"))


def compile_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The compiled table after every month-mode run: earlier rows, then run results, last per key.

    The table is stored as one version under ``compiled-table`` in the checkpoint folder and read from
    there; the runs' summaries are written beside it, under ``run-summaries``.
    """
    t = Tables(spark, tables_dir)
    audit = audited_targets(t)
    runs = run_summaries(run_reports(t, audit.select(*STATUS_COLUMNS))).filter(F.col("mode") == "month")
    runs.write.mode("overwrite").parquet(new_output_dir(spark, "run-summaries"))
    new = _new_rows(audit, t)
    existing = compiled_rows(t.compiled_files).select(
        *merge.KEY, "value", "unit", "extracted_at", F.lit(None).cast("boolean").alias("period_verified"),
        F.struct(F.lit(0).alias("src"), F.col("modified_at").alias("t"), F.col("file_id").alias("a"),
                 F.col("line_no").cast("long").alias("b")).alias("_arrival"))
    merged = merge.keep_last(existing.unionByName(new), ["_arrival"],
                             ["value", "unit", "extracted_at", "period_verified", "_arrival"])
    compiled = merged.select(*merge.KEY, F.make_date("ref_year", "ref_month", F.lit(1)).alias("period"), "value", "unit",
                             "extracted_at", "period_verified", (F.col("_arrival.src") == 1).alias("is_new"))
    return VersionedTable(spark, new_output_dir(spark, "compiled-table")).commit(compiled, "all month runs")


# --------------------------------------------------------------------------- latest mode

def _latest_runs(t: Tables) -> DataFrame:
    """(run, publisher) pairs of latest-mode runs, written once for the steps that read them."""
    chosen = requests.select_sources(t.run_requests, t.publishers)
    runs = t.run_requests.filter(F.col("mode") == "latest").select("run_id", "as_of")
    return materialize(chosen.join(runs, "run_id"))


def _latest_captures(t: Tables, runs: DataFrame) -> DataFrame:
    """Captures of latest-mode ``runs`` with their publisher's rules and the run's as-of date."""
    return materialize(_with_rules(t).join(runs.select("run_id", "source_id", "as_of"), ["run_id", "source_id"]))


def latest_periods(t: Tables, runs: DataFrame, caps: DataFrame, nodes: DataFrame) -> DataFrame:
    """Per run and publisher of ``runs``: the newest published month in the lookback window."""
    window_caps = caps.filter(F.coalesce(F.col("latest_rule"), F.lit("")) != "mentions")
    candidates = window_caps.select(
        "capture_id", "as_of",
        F.explode(F.sequence(F.lit(0), F.lit(LOOKBACK_MONTHS))).alias("_k")).select(
        "capture_id", F.add_months(F.trunc("as_of", "MM"), -F.col("_k")).alias("period"))
    ev = _evidence(nodes, caps, candidates).filter("published").join(
        caps.select("capture_id", "run_id", "source_id"), "capture_id")
    windowed = ev.groupBy("run_id", "source_id").agg(F.max("period").alias("latest_period"))
    mention_caps = caps.filter((F.col("latest_rule") == "mentions") & F.col("has_html"))
    mentioned = text_pages.latest_mentioned_period(
        t.captures.join(mention_caps.select("capture_id"), "capture_id", "left_semi")).join(
        mention_caps.select("capture_id", "run_id", "source_id"), "capture_id").groupBy("run_id", "source_id").agg(
        F.max("period").alias("latest_period"))
    return materialize(runs.join(materialize(windowed, mentioned), ["run_id", "source_id"], "left").select(
        "run_id", "source_id", "source_ord", "as_of", "latest_period"))


def latest_available(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest month each publisher has published among the as-of month and the five before it."""
    t = Tables(spark, tables_dir)
    runs = _latest_runs(t)
    caps = _latest_captures(t, runs)
    return latest_periods(t, runs, caps, _nodes_of(t, caps)).select(
        "run_id", "source_id", "as_of", "latest_period", F.month("latest_period").alias("ref_month"),
        F.year("latest_period").alias("ref_year"))


def latest_results(t: Tables) -> DataFrame:
    """Per latest-mode run and requested code: status, month, series, value or message."""
    runs = _latest_runs(t)
    caps = _latest_captures(t, runs)
    nodes = _nodes_of(t, caps)
    found = latest_periods(t, runs, caps, nodes)
    caps = materialize(value_bearing(t, caps).join(found.select("run_id", "source_id", "latest_period"),
                                                        ["run_id", "source_id"])
                       .withColumn("period_checked", _period_checked()))
    doc_vals = materialize(_best_value(caps, _layout_values(t, caps), _text_values(t, caps), *_own_values(t, caps)))
    # A publisher whose marker names no year cannot tell months apart: as the collector
    # does, its current bulletin is labelled with the discovered month, flagged unverified.
    doc_vals = doc_vals.join(caps.select("capture_id", "run_id", "source_id", "doc_period", "latest_period",
                                         "fetched_at", "period_checked"), ["capture_id", "source_id"]).filter(
        (F.col("doc_period") == F.col("latest_period")) | ~F.col("period_checked")).withColumn(
        "period_verified", F.coalesce(F.col("doc_period") == F.col("latest_period"), F.lit(False)))
    table_checks = caps.filter(uses("table_cell_value")).select("capture_id", F.col("latest_period").alias("period")) \
        .filter(F.col("period").isNotNull())
    page_vals = materialize(_best_value(caps, _page_values(nodes, caps, table_checks))).join(
        caps.select("capture_id", "run_id", "source_id", "fetched_at", "period_checked"), ["capture_id", "source_id"])
    vals = doc_vals.select("run_id", "source_id", "value", "strategy", "fetched_at", "period_verified").unionByName(
        page_vals.select("run_id", "source_id", "value", "strategy", "fetched_at",
                         F.col("period_checked").alias("period_verified")))
    best = materialize(vals.groupBy("run_id", "source_id").agg(F.min_by(
        F.struct("value", "strategy", "fetched_at", "period_verified"), "fetched_at").alias("_v")))
    pubs = t.publishers.select("source_id", "series", "unit")
    known = found.join(best, ["run_id", "source_id"], "left").join(pubs, "source_id")
    ok = F.coalesce(F.col("_v.value") > 0, F.lit(False))
    status = F.when(F.col("latest_period").isNull() | ~ok, F.lit(FAILED)).otherwise(F.lit(SUCCESS))
    message = (F.when(F.col("latest_period").isNull(), F.lit("no published month in the lookback window"))
               .when(~ok, F.lit("no value extracted")))
    known_rows = known.select(
        "run_id", F.col("source_id").alias("estado"), "source_ord", status.alias("status"),
        F.when(ok, F.month("latest_period")).alias("ref_month"), F.when(ok, F.year("latest_period")).alias("ref_year"),
        F.when(ok, F.col("series")).alias("series"), F.when(ok, F.col("unit")).alias("unit"), F.when(ok, F.col("_v.value").cast("double")).alias("value"),
        F.when(ok, F.col("_v.fetched_at")).alias("extracted_at"), message.alias("message"),
        F.when(ok, F.col("_v.period_verified")).alias("period_verified"))
    unknown = requests.unknown_sources(t.run_requests.filter(F.col("mode") == "latest"), t.publishers).select(
        "run_id", F.col("code").alias("estado"), F.lit(None).cast("int").alias("source_ord"), F.lit(ERROR).alias("status"),
        F.lit(None).cast("int").alias("ref_month"), F.lit(None).cast("int").alias("ref_year"),
        F.lit(None).cast("string").alias("series"), F.lit(None).cast("string").alias("unit"), F.lit(None).cast("double").alias("value"),
        F.lit(None).cast("timestamp_ntz").alias("extracted_at"), F.lit(UNKNOWN_SOURCE_MESSAGE).alias("message"),
        F.lit(None).cast("boolean").alias("period_verified"))
    out = known_rows.unionByName(unknown)
    order = t.run_requests.filter(F.col("mode") == "latest").select(
        "run_id", F.transform("source_ids", lambda c: F.upper(c)).alias("_codes"))
    return out.join(order, "run_id").withColumn(
        "request_ord", F.coalesce(F.nullif(F.array_position("_codes", F.col("estado")), F.lit(0)),
                                  F.col("source_ord").cast("long"))).drop("_codes")


def extract_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Value at each publisher's newest month; no month or no value is failed, unknown code is error."""
    return latest_results(Tables(spark, tables_dir))


def latest_snapshot(results: DataFrame) -> DataFrame:
    """Successful latest results labelled with their run's most frequent period (ties: first requested)."""
    ok = results.filter(F.col("status") == SUCCESS).withColumn(
        "period", F.make_date("ref_year", "ref_month", F.lit(1)))
    per = ok.groupBy("run_id", "period").agg(F.count("*").alias("n"), F.min("request_ord").alias("first"))
    modal = per.groupBy("run_id").agg(F.max_by("period", F.struct("n", -F.col("first"))).alias("snapshot_period"))
    return ok.join(modal, "run_id").drop("period")


def latest_from_every_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest mode end to end: per run and publisher the status, month and value, with the label of the snapshot written."""
    results = materialize(latest_results(Tables(spark, tables_dir)))
    label = _written_snapshot(spark, results).select("run_id", "snapshot_period").distinct()
    return results.join(label, "run_id", "left")


def write_latest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write each run's successful latest results, sorted by publisher, under its snapshot period."""
    return _written_snapshot(spark, materialize(latest_results(Tables(spark, tables_dir))))


def _written_snapshot(spark: SparkSession, results: DataFrame) -> DataFrame:
    """The snapshot table written from latest results: one folder per period, runs told apart by ``run_id``."""
    snap = latest_snapshot(results)
    out = new_output_dir(spark, "latest-snapshots")
    rows = snap.select("snapshot_period", "run_id", F.col("estado").alias("Estado"),
                       F.col("ref_month").alias("Mes_Referencia"), F.col("ref_year").alias("Ano_Referencia"),
                       F.col("series").alias("Projeto"), F.col("value").alias("Valor"), F.col("unit").alias("Unidade"),
                       F.date_format("extracted_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("Data_Extracao"))
    (rows.repartition("snapshot_period").sortWithinPartitions("snapshot_period", "run_id", "Estado")
     .write.mode("overwrite").option("header", True).partitionBy("snapshot_period").csv(out))
    schema = ("run_id bigint, Estado string, Mes_Referencia int, Ano_Referencia int, Projeto string, Valor double, "
              "Unidade string, Data_Extracao string, snapshot_period date")
    return spark.read.schema(schema).option("header", True).csv(out)


# --------------------------------------------------------------------------- run reports

STATUS_COLUMNS = ["run_id", "source_id", "source_ord", "status", "n_rows"]


def run_statuses(t: Tables) -> DataFrame:
    """(run, publisher, status, rows) of every run of either mode."""
    month = audited_targets(t).select(*STATUS_COLUMNS)
    latest = latest_results(t).filter(F.col("status") != ERROR).select(
        "run_id", F.col("estado").alias("source_id"), "source_ord", "status",
        F.when(F.col("status") == SUCCESS, 1).otherwise(0).cast("long").alias("n_rows"))
    return materialize(month, latest)


def _ordered_codes(status: str) -> F.Column:
    picked = F.filter("_s", lambda e: e["status"] == status)
    return F.transform(picked, lambda e: e["source_id"])


def run_reports(t: Tables, statuses: DataFrame) -> DataFrame:
    """Per run: its request, and publishers and rows counted by status."""
    per_run = statuses.groupBy("run_id").agg(
        F.array_sort(F.collect_list(F.struct("source_ord", "source_id", "status"))).alias("_s"),
        F.sum("n_rows").alias("new_rows"), F.count("*").alias("n_selected"),
        F.count_if(F.col("status") == SUCCESS).alias("n_success"),
        F.count_if(F.col("status") == DELAYED).alias("n_delayed"),
        F.count_if(F.col("status") == FAILED).alias("n_failed"))
    runs = requests.resolve_requests(t.run_requests).join(
        t.run_requests.select("run_id", "auto", "started_at", "ended_at"), "run_id")
    return runs.join(per_run, "run_id", "left").select(
        "run_id", "mode", "target_month", "target_year", F.col("auto").alias("auto_mode"), "valid",
        F.coalesce(_ordered_codes(SUCCESS), F.array().cast("array<string>")).alias("successful"),
        F.coalesce(_ordered_codes(DELAYED), F.array().cast("array<string>")).alias("delayed"),
        F.coalesce(_ordered_codes(FAILED), F.array().cast("array<string>")).alias("failed"),
        F.coalesce("new_rows", F.lit(0)).cast("long").alias("new_rows"),
        F.coalesce("n_selected", F.lit(0)).alias("n_selected"),
        F.coalesce("n_success", F.lit(0)).alias("n_success"), F.coalesce("n_delayed", F.lit(0)).alias("n_delayed"),
        F.coalesce("n_failed", F.lit(0)).alias("n_failed"),
        ((F.unix_micros(F.col("ended_at").cast("timestamp")) - F.unix_micros(F.col("started_at").cast("timestamp")))
         / 1e6).alias("duration_seconds"),
        F.col("ended_at").alias("timestamp"))


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: target, mode, publishers by status in registry order, new rows, duration, end time and JSON."""
    t = Tables(spark, tables_dir)
    return run_summaries(run_reports(t, run_statuses(t)))


def run_summaries(r: DataFrame) -> DataFrame:
    """The summary of each run, also as one JSON text."""
    body = F.struct("target_month", "target_year", "mode", "auto_mode", "successful", "delayed", "failed",
                    "new_rows", "duration_seconds", F.date_format("timestamp", "yyyy-MM-dd'T'HH:mm:ss").alias("timestamp"))
    return r.select("run_id", "target_month", "target_year", "mode", "auto_mode", "successful", "delayed", "failed",
                    "new_rows", "duration_seconds", "timestamp", F.to_json(body).alias("summary_json"))


def run_grades(reports: DataFrame) -> DataFrame:
    """Exit code per run: 2 for nothing selected or only failures, 1 for rows with failures, else 0."""
    rows, failed, delayed = F.col("new_rows"), F.col("n_failed"), F.col("n_delayed")
    code = (F.when(F.col("n_selected") == 0, 2)
            .when((rows == 0) & (failed > 0) & (delayed == 0), 2)
            .when(rows == 0, 0)
            .when(failed > 0, 1)
            .otherwise(0))
    return reports.select("run_id", "mode", "new_rows", "n_success", "n_delayed", "n_failed", code.alias("exit_code"))


def run_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grade each run by what it selected, failed and brought in."""
    t = Tables(spark, tables_dir)
    return run_grades(run_reports(t, run_statuses(t)))


def publication_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per publisher and month: the first month-mode run that found it published, and the runs before it
    that saw it delayed."""
    t = Tables(spark, tables_dir)
    audit = materialize(audited_targets(t).join(t.run_requests.select("run_id", "started_at"), "run_id"))
    order = F.struct("started_at", "run_id")
    first = audit.filter(F.col("status") != DELAYED).groupBy("source_id", "period").agg(
        F.min_by("run_id", order).alias("first_published_run"), F.min(order).alias("_first"))
    j = audit.join(first, ["source_id", "period"], "left")
    before = F.col("_first").isNull() | (order < F.col("_first"))
    return j.groupBy("source_id", "period").agg(
        F.first("first_published_run", ignorenulls=True).alias("first_published_run"),
        F.first(F.col("_first.started_at"), ignorenulls=True).alias("first_published_at"),
        F.count_if((F.col("status") == DELAYED) & before).alias("n_delayed_before"),
        F.count("*").alias("n_runs"))


# --------------------------------------------------------------------------- backfill

def missing_months(observations: DataFrame, publishers: DataFrame, until: F.Column) -> DataFrame:
    """Per publisher: months without a value of its series, from the first observed month to ``until``."""
    had = observations.select("source_id", "series", F.make_date("ref_year", "ref_month", F.lit(1)).alias("period"))
    first = had.agg(F.min("period")).scalar()
    months = F.when(first <= until, F.sequence(first, until, F.expr("interval 1 month")))
    return publishers.select("source_id", "series", F.explode(months).alias("period")).join(
        had, ["source_id", "series", "period"], "left_anti").select("source_id", "period")


def last_tries(audit: DataFrame, runs: DataFrame) -> DataFrame:
    """Per publisher and month: how often runs tried it, and how the latest run ended."""
    latest = F.max_by(F.struct("status", "reason"), F.struct("started_at", "run_id"))
    return audit.join(runs.select("run_id", "started_at"), "run_id").groupBy("source_id", "period").agg(
        F.count("*").alias("n_runs"), latest.alias("_last"))


def plan_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months still to be collected per publisher, with the tries so far and why the last gave nothing."""
    t = Tables(spark, tables_dir)
    until = t.run_requests.agg(F.add_months(F.trunc(F.max("as_of"), "MM"), -1)).scalar()
    missing = materialize(missing_months(materialize(merge.upsert_observations(t.compiled_files, t.scraped_values)), t.publishers, until))
    return missing.join(last_tries(audited_targets(t), t.run_requests), ["source_id", "period"], "left").select(
        "source_id", "period", F.coalesce("n_runs", F.lit(0)).cast("long").alias("n_runs"),
        F.col("_last.status").alias("last_status"), F.col("_last.reason").alias("last_reason"))

"""Plan checks: no Python outside page parsing, no Cartesian products, pruned and pushed-down scans."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from obralens.operators import structure
from obralens.plans import bulletins, collector, pages, runs, scraped
from obralens.plans.pages import page_nodes
from obralens.session import materialize
from obralens.sources.html_nodes import has_class
from obralens.sources.tables import SCHEMAS, Tables

NATIVE_JOBS = [
    bulletins.words_to_lines, bulletins.locate_headers, bulletins.middle_band, bulletins.crop_words,
    bulletins.labelled_value, bulletins.page_fallback_value, bulletins.multiline_value,
    bulletins.document_page_stats, bulletins.tag_sections, bulletins.section_value, bulletins.line_scan_value,
    bulletins.index_value, scraped.parse_amounts, scraped.flatten_values, scraped.dedupe_keep_last,
    scraped.upsert_observations, scraped.reconcile_outputs, scraped.merge_stats, scraped.status_report,
    runs.select_sources, runs.unknown_sources, runs.capture_coverage, runs.period_mentions, runs.resolve_urls,
]
PYTHON_NODES = ["BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas"]
PAIR_NODES = ["CartesianProduct", "BroadcastNestedLoopJoin"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", NATIVE_JOBS, ids=lambda f: f.__name__)
def test_native_jobs_stay_in_the_jvm(spark, data_dir, job):
    plan = plan_text(job(spark, f"{data_dir}/sf0.001"))
    for node in PYTHON_NODES + PAIR_NODES:
        assert node not in plan, f"{job.__name__} plans {node}"


def test_scans_read_only_needed_columns(spark, data_dir):
    plan = plan_text(scraped.parse_amounts(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<row_seq:bigint,amount_text:string>" in plan


def test_page_one_filter_reaches_the_scan(spark, data_dir):
    plan = plan_text(bulletins.locate_headers(spark, f"{data_dir}/sf0.001"))
    assert "PushedFilters: [IsNotNull(page_no), EqualTo(page_no,1)" in plan


def test_elements_of_pages_are_not_gathered_for_joins(spark):
    page = F.lit("<body>" + "<div><p>Custo do mês</p></div>" * 50 + "</body>")
    nodes = page_nodes(spark.range(100).select(F.col("id").alias("capture_id"), page.alias("html")))
    texts = nodes.select("capture_id", "text").join(nodes.select("capture_id", "tag"), "capture_id")
    assert "Broadcast" not in plan_text(texts)


def test_written_copies_with_recurring_text_are_not_gathered_for_joins(spark):
    rules = materialize(spark.range(1000).select("id", F.repeat(F.lit("rule"), 1000).alias("rule")))
    assert "Broadcast" not in plan_text(rules.join(rules.select("id"), "id"))


def test_a_pages_lists_are_not_copied_for_every_element(spark):
    page = F.lit("<body><div class=' box  card '>a</div><div class='cards'>b</div><p>c</p></body>")
    nodes = page_nodes(spark.range(1).select(F.col("id").alias("capture_id"), page.alias("html")))
    cards = nodes.filter(has_class("card")).select("text")
    assert [r.text for r in cards.collect()] == ["a"]
    # Spark marks with a star what it computes in one go with the listing of elements.
    filters = [line for line in plan_text(cards).split("== Initial Plan ==")[0].splitlines() if " Filter " in line]
    assert filters and all("* Filter" in line or "*(" in line for line in filters)


def made_up_page(spark):
    page = F.lit("<body><div class='card'><p>dezembro/2025</p><a href='/a.pdf'>Download</a></div></body>")
    return page_nodes(spark.range(1).select(F.col("id").alias("capture_id"), page.alias("html")))


def test_links_around_markers_take_few_joins(spark):
    nodes = made_up_page(spark)
    markers = nodes.filter("tag = 'p'").selectExpr(
        "capture_id", "node_id", "date'2025-12-01' as period", "'container_link' as link_rule", "'https://example.org' as base_url")
    links = structure.ranked_link(nodes, markers)
    # The driver's memory grows with the plan: one join finds what is around the markers, one the links.
    assert plan_text(links).count("Join") <= 2
    assert [(r.url, r.priority) for r in links.collect()] == [("https://example.org/a.pdf", 7)]


def test_markers_are_not_searched_again_by_each_reader(spark, tmp_path):
    captured = dict(capture_id=1, source_id="XX", period=dt.date(2025, 12, 1), html="<body><p>Ref. novembro/2025</p></body>")
    rules = dict(source_id="XX", availability_rule="visible_marker", marker_template="{M}/{Y}")
    for name, row in (("captures", captured), ("publishers", rules)):
        made_up = [tuple(row.get(column) for column in SCHEMAS[name].names)]
        spark.createDataFrame(made_up, SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    misses = pages.diagnose_miss(spark, str(tmp_path))
    assert plan_text(misses).count("Join") <= 10
    assert [r.diagnosis for r in misses.collect()] == ["not_published"]


def test_value_boxes_are_not_searched_again_by_each_rule(spark):
    t = Tables(spark, "", pdf_words=spark.createDataFrame([], SCHEMAS["pdf_words"]))
    rules = spark.createDataFrame([], SCHEMAS["publishers"]).withColumn("capture_id", F.lit(1).cast("long"))
    assert plan_text(collector._layout_values(t, rules)).count("Join") <= 6


def test_boxes_and_whole_pages_share_one_reading_of_the_words(spark, tmp_path, monkeypatch):
    # A made-up bulletin.  Its word without a place lies in no box, but the whole page has it; copies of captures change nothing.
    words = [("NORMAL", 250.0, 300.0, 120.0), ("R-8", 250.0, 270.0, 140.0), ("2.200,50", 280.0, 330.0, 140.0), ("R-8 1.900,40", None, None, 130.0)]
    made_up = [(1, 1, i, text, x0, x1, top, top + 10, 595.0, 842.0) for i, (text, x0, x1, top) in enumerate(words)]
    spark.createDataFrame(made_up, SCHEMAS["pdf_words"]).write.parquet(f"{tmp_path}/pdf_words.parquet")
    amount = r"\d{1,3}(?:\.\d{3})*,\d{2}"
    rule = dict(value_rules=["middle_band", "labelled_value", "page_fallback_value"], band_height=400.0, gate_pattern="R-8",
                after_pattern=f"R-8.*?({amount})", amount_pattern=amount, line_mode="after")
    rules = spark.createDataFrame([tuple(rule.get(c) for c in SCHEMAS["publishers"].names)] * 2, SCHEMAS["publishers"])
    plans = []
    monkeypatch.setattr(collector, "materialize", lambda *parts: plans.extend(map(plan_text, parts)) or materialize(*parts))
    found = collector._layout_values(Tables(spark, str(tmp_path)), rules.withColumn("capture_id", F.lit(1).cast("long")))
    assert sum(plan.count("EqualTo(page_no,1)") for plan in plans) == 2
    assert sorted((r.strategy, float(r.value)) for r in found.collect()) == [("labelled_value", 2200.5), ("page_fallback_value", 1900.4)]


def test_pages_are_dealt_out_by_what_its_elements_hold(spark):
    # Made-up pages that compress to nearly nothing, but whose elements each hold the whole text again.
    long_page = "<body>" + "<div>" * 30 + "price " * 20_000 + "</div>" * 30 + "</body>"
    captures = spark.createDataFrame([(i, long_page) for i in range(8)], "capture_id long, html string")
    nodes = pages.page_nodes(captures)
    assert nodes.select("text").rdd.getNumPartitions() >= 3
    assert nodes.count() == 8 * 31


def test_links_of_a_month_are_found_in_few_joins(spark):
    markup = '<body><div class="box-boletim">dezembro <a href="/x.pdf" class="btn">a</a><a href="/y.PDF">b</a></div></body>'
    nodes = pages.page_nodes(spark.createDataFrame([(1, markup)], "capture_id long, html string"))
    checks = spark.createDataFrame([(1, dt.date(2025, 12, 1), "https://example.org")], "capture_id long, period date, base_url string")
    links = structure.period_link(nodes, checks)
    assert plan_text(links).count("Join") <= 4
    assert [(r.url, r.via) for r in links.collect()] == [("https://example.org/y.PDF", "last_card")]


def test_steps_deal_out_only_the_pages_that_their_rules_read(spark, monkeypatch):
    page = "<body><div class='card'><b>Label</b><i>R$ 2,00</i></div></body>"
    publishers = [("SC", ["card_value"], "visible_marker"), ("ES", ["table_cell_value"], "row_marker"), ("PA", None, "link_found")]
    rows = [dict(capture_id=i, source_id=source, html=page, value_rules=values, availability_rule=rule, labels=["Label"],
                 container_classes=["card"], has_html=True) for i, (source, values, rule) in enumerate(publishers, 1)]
    captures = spark.createDataFrame([tuple(row.get(c) for c in SCHEMAS["captures"].names) for row in rows], SCHEMAS["captures"])
    caps = spark.createDataFrame(rows * 2, "capture_id long, source_id string, period date, value_rules array<string>, availability_rule string, "
                                           "labels array<string>, container_classes array<string>, has_html boolean")
    read = {}
    for step in ("enclosing_container", "card_value", "table_cell_value"):
        monkeypatch.setattr(structure, step, lambda nodes, *more, step=step, run=getattr(structure, step): read.update({step: nodes}) or run(nodes, *more))
    nodes = collector._nodes_of(Tables(spark, "", captures=captures), caps)
    found = collector._page_values(nodes, caps.distinct())
    assert [(r.capture_id, float(r.value)) for r in found.collect()] == [(1, 2.0)]
    assert {step: [r[0] for r in pages.select("capture_id").distinct().collect()] for step, pages in read.items()} == {
        "enclosing_container": [1], "card_value": [1], "table_cell_value": [2]}
    # Other pages are left out before the rest is dealt out.
    plan = plan_text(read["card_value"].select("text"))
    assert plan.index("Exchange") < plan.index("arrays_overlap")
    assert {r[0] for r in nodes.select("capture_id").collect()} == {1, 2, 3}


def test_card_prices_are_searched_once_for_card_and_page(spark):
    markup = "<body><p>R$ 1,00</p><div class='card'><b>Label</b><i>R$ 2,00</i></div></body>"
    nodes = pages.page_nodes(spark.createDataFrame([(1, markup)], "capture_id long, html string"))
    cards = materialize(structure.enclosing_container(nodes, spark.createDataFrame([(1, 0, "Label")], "capture_id long, label_ord int, label string"),
                                                      spark.createDataFrame([(1, "card")], "capture_id long, fragment string")))
    values = structure.card_value(nodes, cards, spark.createDataFrame([(1, False)], "capture_id long, text_first boolean"))
    assert plan_text(values).count("Join") <= 3
    assert [(float(r.value), r.strategy) for r in values.collect()] == [(2.0, "card_element")]


def test_parts_are_written_apart_and_read_at_once(spark):
    parts = [spark.sql("select 1L as id, 1.5 as value"), spark.sql("select 22.25 as value, 2L as id"), spark.sql("select 3L as id, null as value")]
    kept = materialize(*parts)
    assert plan_text(kept).count("FileScan") == 1
    assert sorted((r.id, r.value and float(r.value)) for r in kept.collect()) == [(1, 1.5), (2, 22.25), (3, None)]


def test_values_found_in_text_are_not_searched_for_again(spark):
    t = Tables(spark, "", pdf_text=spark.createDataFrame([], SCHEMAS["pdf_text"]))
    rules = spark.createDataFrame([], SCHEMAS["publishers"]).withColumn("capture_id", F.lit(1).cast("long"))
    plan = plan_text(collector._text_values(t, rules))
    assert plan.count("FileScan") == 1 and "Exchange" not in plan


RUN = dict(run_id=1, mode="month", started_at=dt.datetime(2026, 1, 5), as_of=dt.date(2026, 1, 5))
AUDIT = "select 1L as run_id, 'XX' as source_id, 1 as source_ord, date'2025-12-01' as period, 'success' as status, 's' as series, 2.5 as value, null as reason, 1L as n_rows"

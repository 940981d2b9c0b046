"""What a reader sees of a page, and the values and links taken from it, on pages made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from obralens.operators import captures, requests, structure
from obralens.sources.html_nodes import html_to_nodes, page_text_lines
from obralens.sources.tables import SCHEMAS

LABEL = "R8-N"


def pages(spark, *html):
    return spark.createDataFrame(list(enumerate(html)), "capture_id long, html string")


def prices(spark, *html):
    nodes = html_to_nodes(pages(spark, *html))
    ids = spark.range(len(html)).selectExpr("id as capture_id")
    labels = ids.selectExpr("capture_id", "0 as label_ord", f"'{LABEL}' as label")
    cards = structure.enclosing_container(nodes, labels, ids.selectExpr("capture_id", "'card' as fragment"))
    found = structure.card_value(nodes, cards, ids.selectExpr("capture_id", "true as text_first"))
    return {r["capture_id"]: r["value"] for r in found.collect()}


def test_lines_part_blocks_but_not_inline_elements(spark):
    found = page_text_lines(pages(
        spark, "<head><title>t</title></head><p>Maio&nbsp;2025</p><b>2.1</b>23,87<br>x<div hidden>no<p>no</p></div>y",
        "<table><tr><td>a<td>b<tr><td>c</table>", None, "")).orderBy("capture_id", "line_no").collect()
    assert [tuple(r) for r in found] == [(0, 1, "Maio 2025"), (0, 2, "2.123,87"), (0, 3, "xy"), (1, 1, "a b"), (1, 2, "c")]


def test_card_prices_come_from_the_visible_labelled_card(spark):
    found = prices(
        spark,
        f"<div class=card><span>{LABEL}</span><p>Dezembro 2025</p><b>2.123,87</b></div>",
        f"<div class=card hidden><span>{LABEL}</span> <b>R$ 1.111,11</b></div><div class=card><span>{LABEL}</span> <b>R$ 2.222,22</b></div>",
        "<div class=card>other <b>R$ 3.333,33</b></div>")
    assert found == {0: Decimal("2123.87"), 1: Decimal("2222.22")}


def test_unclosed_cells_are_siblings(spark):
    nodes = html_to_nodes(pages(spark, "<table><tr><td>Maio/2025<td>2.000,10<tr><td>x</table>"))
    checks = spark.createDataFrame([(0, dt.date(2025, 5, 1))], "capture_id long, period date")
    assert structure.table_cell_value(nodes, checks).first()["value"] == Decimal("2000.10")


def test_a_month_name_inside_a_word_is_no_month(spark):
    card = '<div class="box-boletim">O {} custo <a href="/b.pdf">boletim</a></div>'
    nodes = html_to_nodes(pages(spark, card.format("maior"), card.format("de maio,")))
    checks = spark.createDataFrame([(i, dt.date(2025, 5, 1), "https://example.org") for i in range(2)],
                                   "capture_id long, period date, base_url string")
    assert [r["capture_id"] for r in structure.period_link(nodes, checks).collect()] == [1]


def test_container_links_fall_back_to_buttons_labels_and_the_grandparent(spark):
    label = "<b>Maio 2025</b>"
    html = [f'<div class=row>{label}<a href=/news>x</a><a href=/a.PDF>y</a><a href=/b>BAIXAR</a></div><a href=/c.pdf>z</a>',
            f"<li>{label}<a href=/news>x</a><button>ok</button></li>",
            f"<section><p>{label}</p><p><a href=/far.pdf>x</a></p></section>",
            f"<section><div><p>{label}</p><a href=/near.pdf>x</a></div><a href=/far.pdf>Download</a></section>",
            f"<li><a href=/label>{label}</a><a href=/news>x</a></li>",
            f"<li>{label}<a href=/news>x</a></li>"]
    nodes = html_to_nodes(pages(spark, *html))
    month = dt.date(2025, 5, 1)
    markers = nodes.filter("tag = 'b'").selectExpr(
        "capture_id", "date'2025-05-01' as period", "node_id", "'container_link' as link_rule", "'https://example.org' as base_url")
    found = {r["capture_id"]: r["href"] for r in structure.ranked_link(nodes, markers).filter(F.col("period") == month).collect()}
    assert found == {0: "/b", 1: None, 2: "/far.pdf", 3: "/near.pdf", 4: "/label"}


def test_a_star_is_an_unknown_code_and_a_query_no_part_of_a_file_name(spark):
    at = dt.datetime(2025, 6, 1)
    runs = spark.createDataFrame([(1, "month", at.date(), False, 5, 2025, ["*"], at, at), (2, "month", at.date(), False, 5, 2025, None, at, at)],
                                 SCHEMAS["run_requests"])
    publishers = spark.createDataFrame([("PA", 1), ("SC", 2)], "source_id string, source_ord int")
    assert sorted(map(tuple, requests.select_sources(runs, publishers).collect())) == [(2, "PA", 1), (2, "SC", 2)]
    landed = spark.createDataFrame([(1, None, "PA", dt.date(2025, 5, 1), "/docs/cub_pa_2025_05.pdf?next=/a/b", at, 200, None, None, None)],
                                   SCHEMAS["captures"])
    assert captures.catalogue_raw_documents(landed).first()["file_name"] == "cub_pa_2025_05.pdf"


def test_every_capture_has_a_value_or_a_reason(spark, data_dir):
    from obralens.plans.collector import extract_values
    from obralens.sources.tables import read_table

    found = extract_values(spark, f"{data_dir}/sf0.001").select("capture_id", "value", "reason").collect()
    assert len(found) == read_table(spark, f"{data_dir}/sf0.001", "captures").count() == len({r[0] for r in found})
    assert all((r["value"] is None) != (r["reason"] is None) for r in found)

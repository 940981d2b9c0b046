"""The element table: pre-order intervals, descendant text, visibility and skipped script text."""

from __future__ import annotations

import datetime as dt

from obralens.operators.structure import match_marker, months_named
from obralens.sources.html_nodes import html_to_nodes, page_elements, parse_page, parse_pages

# A made-up publisher page with a hidden card, a script, a void tag and an unclosed paragraph.
PAGE = (
    "<html><body><div class='card'><h3>Residencial M&eacute;dio</h3><b>R$&nbsp;2.480,71</b></div>"
    "<div style='display: none'><p>Janeiro/2026</div><script>var x = '<p>no</p>';</script>"
    "<p>one<br>two<p>three</body></html>"
)


def by_tag(nodes, tag):
    return [n for n in nodes if n["tag"] == tag]


def test_intervals_nest():
    nodes = parse_page(PAGE)
    for n in nodes:
        assert n["id"] <= n["end"]
        if n["parent"] is not None:
            p = nodes[n["parent"]]
            assert p["id"] < n["id"] <= p["end"] and n["depth"] == p["depth"] + 1


def test_text_and_visibility():
    nodes = parse_page(PAGE)
    card = by_tag(nodes, "div")[0]
    assert card["attrs"]["class"] == "card" and not card["hidden"]
    h3 = by_tag(nodes, "h3")[0]
    assert "".join(h3["own"]) == "Residencial Médio"
    hidden_p = [n for n in by_tag(nodes, "p") if "".join(n["own"]) == "Janeiro/2026"][0]
    assert hidden_p["hidden"]
    script = by_tag(nodes, "script")[0]
    assert script["own"] == []


def test_void_tags_close_themselves():
    nodes = parse_page(PAGE)
    br = by_tag(nodes, "br")[0]
    assert br["id"] == br["end"]


def test_a_page_keeps_its_text_once_whatever_its_depth(spark):
    html = "<div>" * 60 + "<p>Maio  2025</p> x" + "</div>" * 60
    pages = parse_pages(spark.createDataFrame([(1, html), (2, ""), (3, None), (4, "no element")], "capture_id long, html string"))
    stored = {r["capture_id"]: r for r in pages.collect()}
    assert stored[1]["parts"] == ["Maio  2025", " x"] and len(stored[1]["ends"]) == 61 and sorted(stored) == [1, 2, 4]
    found = page_elements(pages).collect()
    assert {r["text"] for r in found if r["tag"] == "div"} == {"Maio  2025 x"} and len(found) == 61
    assert {r["reader_text"] for r in found} == {"Maio 2025\nx", "Maio 2025"}


def test_markers_are_searched_only_on_pages_that_hold_them(spark):
    # Made-up pages: two outermost elements, a hidden month, another month, and a marker without a month.
    html = ["<p>CUB abril/2025</p><div><b>CUB MAIO/2025</b></div>", "<p hidden>CUB maio/2025</p>", "<p>CUB maio</p><p>/2025</p>", "<p>Custo</p>"]
    nodes = html_to_nodes(spark.createDataFrame(list(enumerate(html)), "capture_id long, html string"))
    checks = spark.createDataFrame(
        [(i, dt.date(2025, m, 1), "visible_marker", "Custo" if i == 3 else "CUB {M}/{Y}") for i in range(4) for m in (4, 5, 6)],
        "capture_id long, period date, availability_rule string, marker_template string")
    found = {(r["capture_id"], r["period"].month): (r["node_id"], r["published"])
             for r in match_marker(nodes, checks).collect() if r["found"]}
    assert found == {(0, 4): (0, True), (0, 5): (2, True), (1, 5): (0, False)} | {(3, m): (0, True) for m in (4, 5, 6)}
    named = {(r["capture_id"], r["month"]) for r in months_named(nodes).collect() if r["month"]}
    assert named == {(0, "abril"), (0, "maio"), (1, "maio"), (2, "maio")}

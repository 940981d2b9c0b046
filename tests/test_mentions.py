"""Months named in plain text, and markers that are tested only where their month is named."""

from __future__ import annotations

import datetime as dt

from obralens.operators import pages, structure
from obralens.sources.html_nodes import html_to_nodes


def test_signs_around_a_month_are_no_tags(spark):
    # A page navigation as publishers write it, decoded.
    texts = spark.createDataFrame([(1, "< Dezembro/2025 > and Janeiro / 2026"), (2, "no date"), (3, None)], "capture_id long, text string")
    found = pages.text_mentions(texts).collect()
    assert sorted((r["capture_id"], r["ordinal"], r["month"], r["year"]) for r in found) == [(1, 1, 12, 2025), (1, 2, 1, 2026)]


def test_markers_with_and_without_a_month_name(spark):
    html = "<body><p>CUB MARÇO&nbsp;2025</p><div hidden>Abril 2025</div><table><tr><td>Maio/2025</td></tr></table><b>Custo</b></body>"
    captures = spark.createDataFrame([(1, html)], "capture_id long, html string")
    month = lambda m: dt.date(2025, m, 1)
    checks = spark.createDataFrame(
        [(1, month(3), "visible_marker", r"CUB.*{M}\s+{Y}"), (1, month(4), "visible_marker", r"{M}\s+{Y}"), (1, month(5), "row_marker", None),
         (1, month(6), "visible_marker", r"Custo"), (1, month(7), "visible_marker", r"{M}\s+{Y}")],
        "capture_id long, period date, availability_rule string, marker_template string")
    found = structure.match_marker(html_to_nodes(captures), checks).collect()
    assert {r["period"].month: (r["found"], r["published"]) for r in found} == {
        3: (True, True), 4: (True, False), 5: (True, True), 6: (True, True), 7: (False, False)}

"""Lines, pages, snapshots and runs made up for the test, with the values a reader would take from them."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from obralens.operators import layout, lines, pages, reports, structure
from obralens.plans.collector import run_grades
from obralens.sources.html_nodes import html_to_nodes
from obralens.sources.tables import SCHEMAS

AMOUNT = r"\d{1,3}(?:\.\d{3})*,\d{2}"
DECEMBER = dt.date(2025, 12, 1)


def bulletin(spark, *texts):
    return spark.createDataFrame([(1, i, text) for i, text in enumerate(texts, 1)], SCHEMAS["pdf_text"])


def values(found):
    return [float(r["value"]) for r in found.collect()]


def captured(spark, *html):
    return spark.createDataFrame(list(enumerate(html)), "capture_id long, html string")


def checks(spark, n, **columns):
    found = spark.range(n).select(F.col("id").alias("capture_id"), F.lit(DECEMBER).alias("period"))
    return found.withColumns({name: F.lit(value) for name, value in columns.items()})


@pytest.mark.parametrize("line, mode, expected", [
    ("189,56 R-8 2.200,50", "after", [2200.5]), ("2.200,50 R-8", "after", []), ("2.200,50 R-8", "after_then_first", [2200.5])])
def test_labelled_lines(spark, line, mode, expected):
    rules = spark.createDataFrame([(1, r"\bR[-\s]?8\b", f"R-?8.*?({AMOUNT})", AMOUNT, mode)],
                                  "capture_id long, gate_pattern string, after_pattern string, amount_pattern string, line_mode string")
    assert values(layout.labelled_value(lines.text_to_lines(bulletin(spark, line)), rules)) == expected


def test_values_of_line_bulletins(spark):
    numbered = lines.text_to_lines
    assert values(layout.multiline_value(numbered(bulletin(spark, "R-16\n2.750,90")))) == [2750.9]
    assert values(lines.line_scan_value(numbered(bulletin(spark, "R 8-B 1.900,40\nR 8 - N 2.200,50 0,31")))) == [2200.5]
    assert values(lines.section_value(numbered(bulletin(spark, "Padrão Baixo\nR-8 1.900,40\nPadrão Normal", "R-8 2.200,50")))) == [2200.5]
    index = "INCC-M 0,21 1.225,633 6,10"
    assert values(lines.index_value(bulletin(spark, f"Tabela 2\n{index}"))) == [1225.633]
    assert values(lines.index_value(bulletin(spark, index))) == []


def test_a_month_is_published_when_its_first_marker_is_visible(spark):
    marker = "<p>Mês de Referência: {}/2025</p>"
    nodes = html_to_nodes(captured(spark, marker.format("DEZEMBRO"), "<div hidden>" + marker.format("dezembro") + "</div>",
                                   marker.format("Novembro")))
    found = structure.match_marker(nodes, checks(
        spark, 3, availability_rule="visible_marker", marker_template=r"Mês\s+de\s+Referência[:\s]*{M}/{Y}"))
    assert {r["capture_id"]: (r["found"], r["published"]) for r in found.collect()} == {0: (True, True), 1: (True, False), 2: (False, False)}


def test_mentions_explain_a_miss_and_give_the_latest_month(spark):
    texts = captured(spark, "Ref. dezembro / 2025", "Novembro/2025", "Em breve", "Dezembro/2025 Janeiro/2026 Lei/2030")
    found = structure.diagnose_miss(checks(spark, 3), pages.period_mentions(texts)).orderBy("capture_id")
    assert [r["diagnosis"] for r in found.collect()] == ["layout_changed", "not_published", "no_dates"]
    latest = {r["capture_id"]: r["period"] for r in pages.latest_mentioned_period(texts).collect()}
    assert latest == {0: DECEMBER, 1: dt.date(2025, 11, 1), 3: dt.date(2026, 1, 1)}


def test_the_last_row_of_a_month_has_its_value(spark):
    row = "<tr><td>dezembro/2025</td><td>{}</td></tr>"
    nodes = html_to_nodes(captured(spark, "<table>" + row.format("1,00") + row.format("2.700,20 (*)") + "</table>"))
    assert structure.table_cell_value(nodes, checks(spark, 1)).first()["value"] == Decimal("2700.20")


def test_links_after_a_heading_and_by_file_name(spark):
    nodes = html_to_nodes(captured(
        spark, "<h3>x</h3><a href=/c>Composição</a><a href=/p>Preço e Custos da Construção</a>",
        "<a href=CUB_202512.html>x</a><a href=docs/CUB_202512.PDF>x</a>",
        "<h3>x</h3><a href=/p hidden>Preço e Custos da Construção</a><a href=/c>Composição</a>",
        "<h3>x</h3><a href=/c hidden>Composição</a><a href=/q>Custos e Preço</a>", "<a href=/c>Composição</a><h3>x</h3>"))
    heading = nodes.filter("tag = 'h3'").select("capture_id", "node_id", F.lit(DECEMBER).alias("period"), F.lit("https://example.org").alias("base_url"))
    assert {r["capture_id"]: r["href"] for r in structure.following_link(nodes, heading).collect()} == {0: "/p", 3: "/q"}
    assert structure.period_link(nodes, checks(spark, 2, base_url="https://example.org")).first()["url"] == "https://example.org/docs/CUB_202512.PDF"


def test_a_snapshot_is_named_for_its_most_frequent_month(spark):
    at = dt.datetime(2026, 2, 1)

    def snapshot(*months, failed=0):
        ok = [{"estado": "SC", "status": "success", "mes_referencia": m, "ano_referencia": y, "projeto": "R8-N", "valor": 1.0,
               "data_extracao": "2026-02-01T00:00:00"} for m, y in months]
        return json.dumps(ok + [{"estado": "PR", "status": "failed", "message": "x"}] * failed)

    files = spark.createDataFrame([(1, "a/cub_latest_results.json", at, snapshot((1, 2026), (12, 2025), (12, 2025), (1, 2026))),
                                   (2, "b/cub_latest_results.json", at, snapshot((1, 2026), failed=7))], SCHEMAS["compiled_files"])
    assert [r["ref_month"] for r in reports.modal_period(files).orderBy("file_id").collect()] == [1, 1]
    assert [r["pct"] for r in reports.success_rate(files).orderBy("file_id").collect()] == [100, 12]


def test_runs_are_graded_by_rows_and_failures(spark):
    counts = [(0, 0, 2), (0, 1, 1), (1, 0, 1), (1, 1, 0), (0, 0, 0)]
    runs = spark.createDataFrame([(i, "month", s, s + d + f, s, d, f) for i, (s, d, f) in enumerate(counts)],
                                 "run_id long, mode string, new_rows long, n_selected long, n_success long, n_delayed long, n_failed long")
    assert [r["exit_code"] for r in run_grades(runs).orderBy("run_id").collect()] == [2, 0, 1, 0, 2]

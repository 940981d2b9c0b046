"""Price tables, stated months, cost changes and gaps of small bulletins made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from obralens.operators import layout, merge, price_tables, stated_months
from obralens.plans.collector import last_tries, missing_months
from obralens.sources.tables import SCHEMAS
from pyspark.sql import functions as F

HEADERS = [("PADRÃO BAIXO", 70, 150), ("PADRÃO NORMAL", 250, 340), ("PADRÃO ALTO", 440, 515)]
ROWS = [(140, ["R-1", "2.100,10", "R-1", "2.500,20", "R-1", "3.100,30"]),
        (160, ["R-8", "1.900,40", "R-8", "2.200,50", "R-8", "2.600,60"]),
        (180, ["PIS", "1.400,70", "R-16", "2.150,80", "R-16", "2.750,90"])]
EDGES = [(50, 70), (120, 165), (230, 250), (310, 355), (420, 440), (500, 545)]


def bulletin(spark, without=(), spelled=None, capture_id=1):
    words = [(text, x0, x1, 120) for text, x0, x1 in HEADERS if text not in without]
    words += [((spelled or {}).get(text, text), x0, x1, top) for top, texts in ROWS for text, (x0, x1) in zip(texts, EDGES)]
    return spark.createDataFrame(
        [(capture_id, 1, i, text, float(x0), float(x1), float(top), top + 10.0, 595.0, 842.0)
         for i, (text, x0, x1, top) in enumerate(words)], SCHEMAS["pdf_words"])


def pages(spark, *texts):
    return spark.createDataFrame([(1, i, text) for i, text in enumerate(texts, 1)], SCHEMAS["pdf_text"])


def boxes(found):
    return [tuple(round(r[c], 2) for c in ("left", "top", "right", "bottom")) for r in found.collect()]


def values(found):
    return [r["value"] for r in found.collect()]


def test_value_boxes_lie_between_the_headers(spark):
    def headers(*without):
        return layout.locate_headers(bulletin(spark, without)).withColumn("band_height", F.lit(400.0))

    assert boxes(layout.middle_band(headers())) == [(200, 120, 390, 520)]
    assert boxes(layout.middle_band(headers("PADRÃO BAIXO"))) == [(170, 120, 390, 520)]
    assert boxes(layout.middle_band(headers("PADRÃO ALTO"))) == [(200, 120, 420, 520)]
    assert boxes(layout.middle_band(headers("PADRÃO NORMAL"))) == []
    assert boxes(layout.right_band(headers())) == [(390, 120, 595, 720)]
    assert boxes(layout.right_band(headers("PADRÃO ALTO"))) == [(386.75, 126.3, 595, 726.3)]


def test_values_come_from_the_box_or_the_whole_page(spark):
    words = bulletin(spark)
    headers = layout.locate_headers(words).withColumn("band_height", F.lit(400.0))
    rules = spark.createDataFrame([(1, r"\bR[-\s]?8\b", r"R-?8.*?(\d{1,3}(?:\.\d{3})*,\d{2})", r"\d{1,3}(?:\.\d{3})*,\d{2}", "after")],
                                  "capture_id long, gate_pattern string, after_pattern string, amount_pattern string, line_mode string")
    cropped = layout.words_to_lines(layout.crop_words(words, layout.middle_band(headers)))
    assert values(layout.labelled_value(cropped, rules)) == [Decimal("2200.50")]
    assert values(layout.page_fallback_value(layout.words_to_lines(words))) == [Decimal("1900.40")]
    loose = layout.words_to_lines(bulletin(spark, spelled={"R-8": "R 8"}))
    assert values(layout.page_fallback_value(loose)) == [Decimal("2200.50")]
    right = layout.words_to_lines(layout.crop_words(words, layout.right_band(headers)))
    assert values(layout.multiline_value(right)) == [Decimal("2750.90")]


def test_every_price_gets_its_column(spark):
    found = price_tables.word_prices(bulletin(spark)).orderBy("line_no", "ordinal").collect()
    assert [(r["ordinal"], r["series"], r["standard"]) for r in found[3:]] == [
        (1, "R-8", "BAIXO"), (2, "R-8", "NORMAL"), (3, "R-8", "ALTO"), (1, "PIS", "BAIXO"), (2, "R-16", "NORMAL"), (3, "R-16", "ALTO")]
    assert [r["standard"] for r in price_tables.word_prices(bulletin(spark, ["PADRÃO ALTO"])).orderBy("line_no", "ordinal").collect()][2] is None


def test_text_prices_take_the_initial_or_the_latest_heading(spark):
    text = pages(spark, "r 8 1.000,00\nPadrão   Baixo\n R-8 1.900,40 0,21\nCAL8 - a 3.000,00\r", None, "gi 2.200,50\nR-8: 1,00\nPIS-N 5,00")
    found = price_tables.text_prices(text).orderBy("page_no", "line_no").collect()
    assert [(r["series"], r["standard"], str(r["value"])) for r in found] == [
        ("R-8", None, "1000.0000"), ("R-8", "BAIXO", "1900.4000"), ("CAL-8", "ALTO", "3000.0000"),
        ("GI", "BAIXO", "2200.5000"), ("PIS", "NORMAL", "5.0000")]


def test_bulletins_are_checked_against_the_months_they_state(spark):
    may, june = dt.date(2025, 5, 1), dt.date(2025, 6, 1)
    cases = [(may, "/x.pdf", "MAIO / 2025\njunho de 2025", "agrees"), (None, "/2025_05/cub_pa_202506.pdf?v=1", "Maio/2025 Março/1999", "differs"),
             (None, "/consulta?ano=2025&mes=5", "Mai/2025, maio\n/2025", "unstated"), (None, "/cub.pdf", "Maio/2025", "unknown")]
    captures = spark.createDataFrame([(i, None, "PA", period, url, None, 200, None, None, None) for i, (period, url, _, _) in enumerate(cases)]
                                     + [(99, None, "PA", may, "/page", None, 200, None, None, None)], SCHEMAS["captures"])
    text = spark.createDataFrame([(i, 1, t) for i, (_, _, t, _) in enumerate(cases)] + [(77, 1, "Maio/2025")], SCHEMAS["pdf_text"])
    found = stated_months.verify_bulletin_months(captures, bulletin(spark, capture_id=0), text).orderBy("capture_id").collect()
    assert [r["verdict"] for r in found] == [verdict for *_, verdict in cases]
    assert [r["expected"] for r in found] == [may, june, may, None]
    assert [r["stated_months"] for r in found] == [[may, june], [may], [], [may]]


def test_changes_need_their_base_month(spark):
    table = spark.createDataFrame([("SC", "R-8", 12, 2023, 100.0), ("SC", "R-8", 1, 2024, 110.0), ("SC", "R-8", 12, 2024, 121.0),
                                   ("SC", "R8-N", 2, 2024, 5.0)], "source_id string, series string, ref_month int, ref_year int, value double")
    found = {(r[1], r[2], r[3]): [None if v is None else round(v, 6) for v in r[5:]] for r in merge.cost_variation(table).collect()}
    assert found == {("R-8", 12, 2023): [None] * 3, ("R-8", 1, 2024): [10, 10, None], ("R-8", 12, 2024): [None, 21, 21],
                     ("R8-N", 2, 2024): [None] * 3}


def test_missing_months_and_their_last_tries(spark):
    until = F.lit(dt.date(2025, 2, 1))
    publishers = spark.createDataFrame([("PA", "R-8"), ("SC", "R8-N")], "source_id string, series string")
    seen = spark.createDataFrame([("PA", "R-8", 12, 2024), ("SC", "R-8", 1, 2025)], "source_id string, series string, ref_month int, ref_year int")
    found = missing_months(seen, publishers, until).collect()
    assert sorted((r[0], r[1].month) for r in found) == [("PA", 1), ("PA", 2), ("SC", 1), ("SC", 2), ("SC", 12)]
    assert missing_months(seen.limit(0), publishers, until).count() == 0
    month, at = dt.date(2025, 1, 1), dt.datetime(2025, 2, 3)
    audit = spark.createDataFrame([(1, "PA", month, "failed", "no_value"), (2, "PA", month, "delayed", "not_published")],
                                  "run_id long, source_id string, period date, status string, reason string")
    runs = spark.createDataFrame([(1, at), (2, at)], "run_id long, started_at timestamp_ntz")
    assert [(r["n_runs"], r["_last"]["reason"]) for r in last_tries(audit, runs).collect()] == [(2, "not_published")]

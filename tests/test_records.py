"""Extraction records: copies count once, one bad entry rejects the record, nothing is lost."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from obralens.operators import merge, records
from obralens.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 2, 3, 9, 0, 0)


def scraped(spark, rows):
    full = [(b, r, rec, e, sid, m, y, s, a, u, T0, "card") for (b, r, rec, e, sid, m, y, s, a, u) in rows]
    return spark.createDataFrame(full, SCHEMAS["scraped_values"])


# Made-up scraper output: batch, row, record, entry, code, month, year, series, amount, unit.
ROWS = [
    (1, 1, 10, 0, "SC", 1, 2026, "R8-N", "R$ 3.012,64", None),
    (1, 1, 10, 0, "SC", 1, 2026, "R8-N", "R$ 3.012,64", None),      # the whole row delivered twice
    (1, 2, 11, 0, " pr", 1, 2026, "R8-N", "2.900,00", "R$/m²"),     # padded lower-case code
    (1, 3, 11, 1, " pr", 1, 2026, "R-8", "1e3", "R$/m²"),          # bad amount rejects record 11
    (2, 4, 12, 0, "SCX", 1, 2026, "R8-N", "2.000,00", None),        # three letters
    (2, 5, 13, 0, "MG", 13, 1999, "R8-N", "0,00", None),            # month, year and amount
    (2, 6, 14, 0, "SC", 1, 2026, "R8-N", "3.100,00", None),         # revises record 10's key
    (3, 7, 15, 0, None, 2, 2026, "R8-N", "3.200,00", None),         # no code
]


def test_validity_and_reasons(spark):
    got = {r.record_id: (r.valid, r.n_reasons) for r in records.validate_extractions(scraped(spark, ROWS)).collect()}
    assert got == {10: (True, 0), 11: (False, 1), 12: (False, 1), 13: (False, 3), 14: (True, 0), 15: (False, 1)}


def test_valid_plus_rejected_is_the_input(spark):
    df = scraped(spark, ROWS)
    checks = records.record_checks(df)
    n_valid = checks.filter("valid").count()
    n_rejected = records.rejected_records(df).count()
    assert n_valid + n_rejected == df.select("record_id").distinct().count()


def test_flatten_and_keep_last(spark):
    df = scraped(spark, ROWS)
    flat = records.flatten_values(df)
    assert sorted(r.row_seq for r in flat.collect()) == [1, 6]
    compiled = merge.compiled_from_scraped(df).collect()
    assert len(compiled) == 1 and float(compiled[0].value) == 3100.0 and compiled[0].row_seq == 6


def test_build_extractions_nests_entries_in_order(spark):
    rows = [(1, 2, 20, 1, "es", 3, 2026, "B", "2,00", None), (1, 1, 20, 0, "es", 3, 2026, "A", "1,00", "Pontos")]
    got = records.build_extractions(scraped(spark, rows)).first()
    assert got.source_id == "ES"
    assert [(e.series, float(e.value), e.unit) for e in got.entries] == [("A", 1.0, "Pontos"), ("B", 2.0, "R$/m²")]


def test_keep_last_is_idempotent(spark):
    df = scraped(spark, ROWS)
    once = merge.compiled_from_scraped(df)
    twice = merge.compiled_from_scraped(df.unionByName(df))
    assert sorted(once.collect()) == sorted(twice.collect())


def test_results_do_not_depend_on_partitioning(spark):
    df = scraped(spark, ROWS)
    a = merge.compiled_from_scraped(df.repartition(1)).collect()
    b = merge.compiled_from_scraped(df.repartition(7, F.rand(3))).collect()
    assert sorted(a) == sorted(b)

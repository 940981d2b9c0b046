"""Reading Brazilian amounts: worked examples, the lenient variant and the format-then-read law."""

from __future__ import annotations

import decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from obralens.functions.amounts import all_amounts, format_brl, read_brl, salvage_brl

D = decimal.Decimal

STRICT = [
    ("3.012,64", D("3012.64")), ("1.234.567,89", D("1234567.89")), ("2504.8", D("25048")),
    ("-5,00", D("-5.00")), ("R$ 2.791,83", D("2791.83")), ("R$ 3.139,14 ", D("3139.14")),
    ("  12,5 ", D("12.5")), ("", None), ("abc", None), ("1,2,3", None), ("R$ 10,00/m²", None),
    ("1e3", None), ("inf", None), ("nan", None), ("0,00", D("0")), (None, None),
]
LENIENT = [
    ("R$ 2.791,83 (*)", D("2791.83")), ("-5,00", D("5.00")), ("R$ 10,00/m²", D("10.00")),
    ("1e3", D("1")), ("abc", None), ("", None),
]


def test_strict_reading(spark):
    df = spark.createDataFrame(STRICT, "t string, want decimal(18,4)")
    got = df.select("want", read_brl("t").alias("got")).collect()
    assert [r.got for r in got] == [r.want for r in got]


def test_lenient_reading(spark):
    df = spark.createDataFrame(LENIENT, "t string, want decimal(18,4)")
    got = df.select("want", salvage_brl("t").alias("got")).collect()
    assert [r.got for r in got] == [r.want for r in got]


def test_amounts_have_no_boundaries(spark):
    df = spark.createDataFrame([("2354,47 e 1.234,567",)], "t string")
    assert df.select(all_amounts("t").alias("a")).first().a == ["354,47", "1.234,56"]


@settings(max_examples=1, deadline=None)
@given(st.lists(st.decimals(min_value=D("0.01"), max_value=D("99999999.99"), places=2), min_size=50, max_size=50))
def test_format_then_read_is_identity(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v decimal(18,2)")
    back = df.select("v", read_brl(format_brl("v")).alias("r")).collect()
    assert all(r.v == r.r for r in back)


def test_month_names(spark):
    from obralens.functions.months import month_name, month_number

    rows = [(" MARÇO ", 3), ("marco", None), ("Jan", None), ("dezembro", 12), ("Fevereiro", 2), (None, None)]
    df = spark.createDataFrame(rows, "t string, want int")
    got = df.select("want", month_number("t").alias("m"), month_name(month_number("t")).alias("n")).collect()
    assert [r.m for r in got] == [r.want for r in got]
    assert got[0].n == "março" and got[1].n == ""


def test_previous_month_rolls_over_the_year(spark):
    from obralens.functions.months import previous_month

    df = spark.createDataFrame([("2026-01-15",), ("2026-03-31",)], "d string").select(F.to_date("d").alias("d"))
    got = [r.p.isoformat() for r in df.select(previous_month("d").alias("p")).collect()]
    assert got == ["2025-12-01", "2026-02-01"]

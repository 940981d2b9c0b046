"""Archive, misread amounts, verified values and corrected contracts on known values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from obralens.operators import archive, indexation

D = dt.date
PRICES = "source_id string, ref_month int, ref_year int, series string, value double"


def test_instalments_are_corrected_from_signing_to_due_month(spark):
    index = spark.createDataFrame([(D(2020, 1, 1), 100.0), (D(2020, 4, 1), 110.0)], "period date, value double")
    contracts = spark.createDataFrame([(1, D(2020, 3, 9)), (2, D(2019, 5, 5)), (3, None), (4, D(2020, 1, 1))], "contract_id long, signed_on date")
    due = [(1, 50.0, D(2020, 3, 1)), (1, 50.0, D(2021, 7, 1)), (1, None, D(2020, 5, 1)), (1, 10.0, None), (2, 5.0, D(2020, 4, 1)),
           (2, 5.0, D(2019, 5, 30)), (3, 1.0, D(2020, 4, 1))]
    found = indexation.corrected_contracts(contracts, spark.createDataFrame(due, "contract_id long, price double, due_on date"), index)
    assert {r["contract_id"]: (r["n_instalments"], r["n_open"], r["nominal"], round(r["corrected"], 6)) for r in found.collect()} == {
        1: (4, 2, 100.0, 105.0), 2: (2, 1, 5.0, 5.0), 3: (1, 1, 0.0, 0.0), 4: (0, 0, 0.0, 0.0)}


def test_the_newest_good_download_names_the_file(spark):
    rows = [(1, "PE", D(2025, 3, 1), "https://a/x", 1, 200, "Application/PDF", None), (2, "PE", D(2025, 3, 1), "https://a/x", 3, 500, "application/pdf", None),
            (3, "PE", D(2025, 3, 1), "https://a/x", 2, 200, "application/pdf", None), (4, "BR", None, "https://a/incc_2025_04.PDF?x=1", 1, 0, None, "timeout"),
            (5, "SC", None, "https://a/page", 1, 200, "text/html", None), (6, "SC", None, "https://a/list.pdf", 1, 200, None, None)]
    captures = spark.createDataFrame([(*r[:4], dt.datetime(2026, 1, r[4]), *r[5:]) for r in rows],
                                     "capture_id long, source_id string, period date, url string, fetched_at timestamp_ntz, http_status int, "
                                     "content_type string, fetch_error string")
    assert sorted(tuple(r) for r in archive.downloads(captures).collect()) == [
        ("BR", D(2025, 4, 1), "incc_2025_04.pdf", None, 1, 1), ("PE", D(2025, 3, 1), "cub_pe_2025_03.pdf", 3, 3, 1)]

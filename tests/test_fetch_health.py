"""The fetch-health stream ends with the batch counts, also across a restart and late captures."""

from __future__ import annotations

import datetime as dt
import tempfile

from obralens.operators.captures import fetch_health
from obralens.sources.tables import SCHEMAS
from obralens.streaming.health import run_fetch_health


def captures(start, n, month):
    # Made-up fetch log: statuses cycle through success, timeout, server error and a PDF answer.
    rows = []
    for i in range(n):
        status, ctype, err = [(200, "text/html", None), (0, None, "timeout"), (500, "text/html", None),
                              (200, "Application/PDF", None)][i % 4]
        rows.append((start + i, None, ["SC", "PR"][i % 2], None, "https://x.example.org/", dt.datetime(2026, month, 1 + i % 20),
                     status, ctype, err, None))
    return rows


def test_restart_and_late_captures(spark):
    landing = tempfile.mkdtemp(prefix="captures-")
    target = tempfile.mkdtemp(prefix="health-")
    first, late = captures(1, 12, 3), captures(100, 8, 2)  # the second lot is fetched earlier
    spark.createDataFrame(first, SCHEMAS["captures"]).coalesce(1).write.mode("append").parquet(landing)
    run_fetch_health(spark, landing, target)
    spark.createDataFrame(late, SCHEMAS["captures"]).coalesce(1).write.mode("append").parquet(landing)
    got = run_fetch_health(spark, landing, target)
    want = fetch_health(spark.createDataFrame(first + late, SCHEMAS["captures"]))
    cols = ["source_id", "fetch_month", "n_captures", "n_errors", "n_timeouts", "n_documents"]
    assert sorted(got.select(*cols).collect()) == sorted(want.select(*cols).collect())

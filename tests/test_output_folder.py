"""A folder of mixed output files: layouts, merges, unreadable files, and files written by name."""

from __future__ import annotations

import json
import tempfile
from pathlib import Path

from obralens.sinks.named_files import list_files, write_named_files
from obralens.sources.compiled import COMPILED_HEADER, LEGACY_HEADER
from obralens.sources.output_folder import output_rows, price_history, read_output_files

# Output files made up for this test: a merge that nobody resolved, an old layout, results, and damaged files.
MERGED = f"""﻿{COMPILED_HEADER}
SC,1,2026,R8-N,3012.64,R$/m²,2026-02-03T10:00:00
<<<<<<< HEAD
PR,1,2026,R8-N,2500.0,R$/m²,2026-02-03T10:00:00
{LEGACY_HEADER}\r
SC,1,2026,2026-02-04 09:00:00,R8-N,3013.5,R$/m²\r
sc,1,2026,2026-02-04 09:00:00,R8-N,3013.5,R$/m²
"""
RESULTS = [{"estado": "PR", "status": "success", "mes_referencia": 1, "ano_referencia": 2026, "projeto": "R8-N", "valor": 2500.0,
            "data_extracao": "2026-02-03T10:00:00"}, {"estado": "RJ", "status": "failed", "message": "none"}]


def test_one_history_from_all_layouts(spark):
    folder = Path(tempfile.mkdtemp(prefix="outputs-"))
    (folder / "1.csv").write_text(MERGED, newline="")
    (folder / "2.json").write_text(json.dumps(RESULTS))
    (folder / "3.json").write_text("{not json")
    (folder / "4.csv").write_bytes(b"\xff\xfe\x00")
    (folder / "5.csv").write_text("a,b\n")
    (folder / "6.csv").write_text("")
    (folder / "7.txt").write_text(MERGED)
    rows, rejects = output_rows(read_output_files(spark, str(folder)))
    found = {r["source_id"]: (r["value"], str(r["extracted_at"]), r["n_files"], r["n_values"]) for r in price_history(rows).collect()}
    assert found == {"SC": (3013.5, "2026-02-04 09:00:00", 1, 2), "PR": (2500.0, "2026-02-03 10:00:00", 2, 1)}
    assert sorted((r["path"][-6:], r["place"], r["reason"]) for r in rejects.collect() if r["place"] is not None) == [
        ("/1.csv", 2, "field_count"), ("/1.csv", 6, "code"), ("/5.csv", 0, "no_header")]
    assert {(r["path"][-6:], r["reason"]) for r in rejects.collect() if r["place"] is None} == {
        ("3.json", "not_json"), ("/4.csv", "not_text")}


def test_files_are_written_under_their_names_with_lines_in_order(spark):
    folder = tempfile.mkdtemp(prefix="named-") + "/new"
    lines = [("b.txt", i, f"line {i}") for i in range(300)] + [("a.txt", 0, None), ("c.txt", 0, "one\ntwo\n")]
    written = write_named_files(spark.createDataFrame(lines, "file_name string, line_no int, text string").repartition(7), folder, "line_no")
    assert {r["file_name"]: r["n_lines"] for r in written.collect()} == {"a.txt": 1, "b.txt": 300, "c.txt": 1}
    assert {r["file_name"]: r["n_bytes"] for r in list_files(spark, folder).collect()} == {"a.txt": 0, "b.txt": 2589, "c.txt": 8}
    assert Path(folder, "b.txt").read_text().split("\n") == [f"line {i}" for i in range(300)]

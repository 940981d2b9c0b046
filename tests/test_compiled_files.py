"""Earlier compiled CSVs: good lines kept in order, damaged ones quarantined, never an error."""

from __future__ import annotations

import datetime as dt

from obralens.sources.compiled import ingest_compiled_files, import_legacy_outputs
from obralens.sources.tables import SCHEMAS

HEADER = "Estado,Mes_Referencia,Ano_Referencia,Projeto,Valor,Unidade,Data_Extracao"
M = dt.datetime(2026, 2, 1)

# Made-up output files, including an unresolved merge and damaged lines.
CONFLICTED = "\r\n".join([
    "﻿" + HEADER,
    "SC,1,2026,R8-N,3012.64,R$/m²,2026-02-01T09:00:00.123456",
    "<<<<<<< HEAD",
    "PR,1,2026,R8-N,,R$/m²,2026-02-01T09:01:00",
    "=======",
    HEADER,
    "PR,1,2026,R8-N,2900.5,R$/m²,2026-02-01 09:01:00",
    "MG,13,2026,R8-N,2900.5,R$/m²,2026-02-01T09:01:00",
    ">>>>>>> other",
    "",
])
ONLY_BAD = HEADER + "\nxx,1\n"
LEGACY = "﻿Estado,Mes,Ano,Data_Extracao,Projeto,Valor,Unidade\nMG,2,2020,2020-03-19 09:07:41,R8-N,3007.05,R$/m²\n"


def files(spark):
    rows = [(1, "out/CUB_COMPILADO_2026_01.csv", M, CONFLICTED), (2, "out/CUB_COMPILADO_2026_02.csv", M, ONLY_BAD),
            (3, "out/CUB_MG_2020_02.csv", M, LEGACY)]
    return spark.createDataFrame(rows, SCHEMAS["compiled_files"])


def test_good_lines_and_quarantine(spark):
    rows, rejects = ingest_compiled_files(files(spark))
    good = [(r.file_id, r.line_no, r.source_id, r.value) for r in rows.orderBy("file_id", "line_no").collect()]
    assert good == [(1, 2, "SC", 3012.64), (1, 7, "PR", 2900.5)]
    bad = {(r.file_id, r.line_no): r.reason for r in rejects.collect()}
    assert bad[(1, 3)] == "field_count" and bad[(1, 4)] == "value" and bad[(1, 8)] == "month"
    assert bad[(2, 2)] == "field_count"
    assert 3 not in {f for f, _ in bad}


def test_legacy_layout_is_aligned(spark):
    got = import_legacy_outputs(files(spark)).collect()
    assert [(r.file_id, r.ordinal, r.source_id, r.ref_month, r.series, r.value, r.unit) for r in got] == [
        (3, 2, "MG", 2, "R8-N", 3007.05, "R$/m²")]
    assert got[0].extracted_at == dt.datetime(2020, 3, 19, 9, 7, 41)

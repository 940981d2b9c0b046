"""Earlier output files of the collector, read back into rows.

``compiled_files`` holds one row per file with its whole text.  Files are
small, so each is exploded into numbered lines inside one task; the line
number is what keeps file order (a CSV reader exposes none).  Damaged lines
are quarantined, never allowed to fail a job or drop the rest of a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obralens.functions.text import split_lines

# Header of the compiled table and of the older single-source layout.
COMPILED_HEADER = "Estado,Mes_Referencia,Ano_Referencia,Projeto,Valor,Unidade,Data_Extracao"
LEGACY_HEADER = "Estado,Mes,Ano,Data_Extracao,Projeto,Valor,Unidade"
DEFAULT_UNIT = "R$/m²"

_ISO_TIMESTAMP = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?$"
POINT_DECIMAL = r"^[+-]?\d+(\.\d+)?$"
_INT = r"^[+-]?\d+$"

# Array of latest-mode results as the collector writes them.
LATEST_RESULTS_SCHEMA = (
    "array<struct<estado:string,status:string,mes_referencia:int,ano_referencia:int,"
    "projeto:string,valor:double,data_extracao:string,message:string>>"
)


def _first_line(content):
    return F.regexp_replace(F.get(split_lines(content), 0), "^\ufeff", "")


def csv_files_with_header(files: DataFrame, header: str) -> DataFrame:
    """CSV files whose first line, without a leading BOM, is exactly ``header``."""
    return files.filter(F.col("path").endswith(".csv") & (_first_line(F.col("content")) == header))


def file_lines(files: DataFrame) -> DataFrame:
    """(file_id, modified_at, line_no, line) for every line after the first."""
    return files.select(
        "file_id", "modified_at", F.posexplode(split_lines(F.col("content"))).alias("pos", "line")
    ).select("file_id", "modified_at", (F.col("pos") + 1).cast("int").alias("line_no"), "line").filter(
        F.col("line_no") > 1
    )


def to_int(c):
    return F.when(c.rlike(_INT), c.try_cast("int"))


def to_timestamp(c):
    return F.when(c.rlike(_ISO_TIMESTAMP), F.regexp_replace(c, " ", "T").try_cast("timestamp_ntz"))


def parse_compiled_lines(files: DataFrame) -> DataFrame:
    """Every candidate line of compiled CSVs with its parsed fields and a reason if bad."""
    lines = file_lines(csv_files_with_header(files, COMPILED_HEADER)).filter(
        (F.col("line") != "") & (F.col("line") != COMPILED_HEADER)
    )
    f = F.split("line", ",", -1)
    parsed = lines.select(
        "file_id", "modified_at", "line_no", "line", F.size(f).alias("n_fields"),
        F.get(f, 0).alias("source_id"),
        to_int(F.get(f, 1)).alias("ref_month"),
        to_int(F.get(f, 2)).alias("ref_year"),
        F.get(f, 3).alias("series"),
        F.when(F.get(f, 4).rlike(POINT_DECIMAL), F.get(f, 4).try_cast("double")).alias("value"),
        F.get(f, 5).alias("unit"),
        to_timestamp(F.get(f, 6)).alias("extracted_at"),
    )
    reason = (
        F.when(F.col("n_fields") != 7, F.lit("field_count"))
        .when(~F.coalesce(F.col("source_id").rlike("^[A-Za-z]{2}$"), F.lit(False)), F.lit("code"))
        .when(~F.coalesce(F.col("ref_month").between(1, 12), F.lit(False)), F.lit("month"))
        .when(~F.coalesce(F.col("ref_year") >= 2000, F.lit(False)), F.lit("year"))
        .when(F.coalesce(F.col("series"), F.lit("")) == "", F.lit("series"))
        .when(~F.coalesce(F.col("value") > 0, F.lit(False)), F.lit("value"))
        .when(F.col("extracted_at").isNull(), F.lit("timestamp"))
    )
    return parsed.withColumn("reason", reason)


def ingest_compiled_files(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Good rows and quarantined lines of earlier compiled CSV outputs.

    Returns ``(rows, rejects)``.  Rows keep ``modified_at`` so callers can
    order arrivals by (modified_at, file_id, line_no).
    """
    parsed = parse_compiled_lines(files)
    rows = parsed.filter(F.col("reason").isNull()).select(
        "file_id", "modified_at", "line_no", "source_id", "ref_month", "ref_year", "series",
        "value", "unit", "extracted_at",
    )
    rejects = parsed.filter(F.col("reason").isNotNull()).select(
        F.lit("compiled_files").alias("origin"), "file_id", "line_no",
        F.col("line").alias("raw"), "reason",
    )
    return rows, rejects


def compiled_rows(files: DataFrame) -> DataFrame:
    """Good rows of compiled CSVs, in the layout of the compiled table."""
    return ingest_compiled_files(files)[0]


def latest_result_elements(files: DataFrame) -> DataFrame:
    """Every element of every latest-results JSON array, with its array position."""
    js = files.filter(F.col("path").endswith(".json")).select(
        "file_id", "modified_at", F.from_json("content", LATEST_RESULTS_SCHEMA).alias("arr")
    )
    return js.select(
        "file_id", "modified_at", F.posexplode(F.coalesce("arr", F.array())).alias("pos", "e")
    ).select(
        "file_id", "modified_at", F.col("pos").cast("int").alias("pos"),
        F.col("e.estado").alias("estado"), F.col("e.status").alias("status"),
        F.col("e.mes_referencia").alias("mes_referencia"),
        F.col("e.ano_referencia").alias("ano_referencia"),
        F.col("e.projeto").alias("projeto"), F.col("e.valor").alias("valor"),
        F.col("e.data_extracao").alias("data_extracao"), F.col("e.message").alias("message"),
    )


def latest_result_counts(files: DataFrame) -> DataFrame:
    """Per JSON file: the array length, even when it is empty."""
    return files.filter(F.col("path").endswith(".json")).select(
        "file_id",
        F.coalesce(F.size(F.from_json("content", LATEST_RESULTS_SCHEMA)), F.lit(0)).alias("n"),
    )


def import_legacy_outputs(files: DataFrame) -> DataFrame:
    """Single-source legacy CSVs and latest-results JSON aligned to compiled rows."""
    legacy = file_lines(csv_files_with_header(files, LEGACY_HEADER)).filter(F.col("line") != "")
    f = F.split("line", ",", -1)
    from_csv = legacy.select(
        "file_id", F.col("line_no").alias("ordinal"),
        F.get(f, 0).alias("source_id"),
        to_int(F.get(f, 1)).alias("ref_month"),
        to_int(F.get(f, 2)).alias("ref_year"),
        F.get(f, 4).alias("series"),
        F.get(f, 5).try_cast("double").alias("value"),
        F.get(f, 6).alias("unit"),
        to_timestamp(F.get(f, 3)).alias("extracted_at"),
    )
    from_json = latest_result_elements(files).filter(F.col("status") == "success").select(
        "file_id", F.col("pos").alias("ordinal"), F.col("estado").alias("source_id"),
        F.col("mes_referencia").alias("ref_month"), F.col("ano_referencia").alias("ref_year"),
        F.col("projeto").alias("series"), F.col("valor").alias("value"),
        F.lit(DEFAULT_UNIT).alias("unit"), to_timestamp(F.col("data_extracao")).alias("extracted_at"),
    )
    out = from_csv.unionByName(from_json)
    return out.filter(
        F.col("value").isNotNull() & F.col("series").isNotNull() & (F.col("series") != "")
    )

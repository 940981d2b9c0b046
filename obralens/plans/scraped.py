"""Jobs over scraped values and earlier compiled outputs.

Each job takes a SparkSession and the folder holding the input tables.  Jobs
that must leave a table behind (quarantine, per-period CSVs) write it into a
fresh folder under the session's checkpoint root and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from obralens.functions.amounts import read_brl, salvage_brl
from obralens.operators import merge, records, reports
from obralens.session import new_output_dir
from obralens.sinks.files import read_period_csv, write_period_csv as write_period_files, write_table
from obralens.sources import compiled
from obralens.sources.tables import Tables


def parse_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct scraped amount read strictly as a Brazilian decimal."""
    s = Tables(spark, tables_dir).scraped_values.select("row_seq", "amount_text").dropDuplicates(["row_seq"])
    return s.select("row_seq", "amount_text", read_brl("amount_text").alias("value"))


def salvage_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct scraped amount read leniently (first number left after cleaning)."""
    s = Tables(spark, tables_dir).scraped_values.select("row_seq", "amount_text").dropDuplicates(["row_seq"])
    return s.select("row_seq", salvage_brl("amount_text").alias("value"))


def build_extractions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.build_extractions(Tables(spark, tables_dir).scraped_values)


def validate_extractions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate every record; rejected records are written to a quarantine table first."""
    scraped = Tables(spark, tables_dir).scraped_values
    write_table(records.rejected_records(scraped), new_output_dir(spark, "rejects"))
    return records.validate_extractions(scraped)


def flatten_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.flatten_values(Tables(spark, tables_dir).scraped_values)


def first_value_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.first_value_record(Tables(spark, tables_dir).scraped_values)


def revision_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merge.revision_history(Tables(spark, tables_dir).scraped_values)


def ordered_output(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merge.ordered_output(merge.compiled_from_scraped(Tables(spark, tables_dir).scraped_values))


def format_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merge.format_export(merge.compiled_from_scraped(Tables(spark, tables_dir).scraped_values))


def write_period_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the compiled table as one headed CSV per period and return the written rows."""
    table = merge.compiled_from_scraped(Tables(spark, tables_dir).scraped_values)
    out = new_output_dir(spark, "compiled-csv")
    write_period_files(table, out)
    return read_period_csv(spark, out).select("period", "Estado", "Mes_Referencia", "Ano_Referencia",
                                              "Projeto", "Valor", "Unidade", "Data_Extracao")


def ingest_compiled_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Good lines of compiled CSVs; damaged lines go to a quarantine table."""
    rows, rejects = compiled.ingest_compiled_files(Tables(spark, tables_dir).compiled_files)
    write_table(rejects, new_output_dir(spark, "compiled-rejects"))
    return rows.drop("modified_at")


def import_legacy_outputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compiled.import_legacy_outputs(Tables(spark, tables_dir).compiled_files)


def dedupe_keep_last(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merge.dedupe_keep_last(Tables(spark, tables_dir).compiled_files)


def upsert_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return merge.upsert_observations(t.compiled_files, t.scraped_values)


def cost_variation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly, year-to-date and twelve-month change of every cost series, in percent."""
    return merge.cost_variation(upsert_observations(spark, tables_dir))


def merge_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merge.merge_stats(Tables(spark, tables_dir).compiled_files)


def reconcile_outputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return merge.reconcile_outputs(t.compiled_files, t.scraped_values)


def modal_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.modal_period(Tables(spark, tables_dir).compiled_files)


def success_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.success_rate(Tables(spark, tables_dir).compiled_files)


def status_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.status_report(Tables(spark, tables_dir).compiled_files)

"""One collector run by itself, and the compiled table that it leaves behind.

A run reads only what it fetched: its request, its captures, and the words and
pages of its bulletins.  It brings the stored compiled table up to date in one
step and is recorded beside it with its summary and grade, so carrying it out
again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obralens.operators import merge
from obralens.plans import collector
from obralens.session import new_output_dir
from obralens.sinks.versions import VersionedTable
from obralens.sources.tables import RunTables, Tables

COMPILED = [*merge.KEY, "value", "unit", "extracted_at", "is_new"]


def last_scheduled_run(runs: DataFrame) -> int | None:
    """The id of the newest automatic month run over all publishers."""
    every = F.coalesce(F.size("source_ids"), F.lit(0)) <= 0
    last = runs.filter((F.col("mode") == "month") & F.col("auto") & every).agg(
        F.max(F.struct("started_at", "run_id")).alias("last")).first()["last"]
    return last and last["run_id"]


class CompiledStore:
    """The stored compiled table and the runs that were carried out on it."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = VersionedTable(spark, f"{root}/compiled")
        self.runs = VersionedTable(spark, f"{root}/runs")

    def start(self, files: DataFrame) -> None:
        """Take over earlier compiled files, unless the store holds a table already."""
        if self.table.read() is None:
            self.table.commit(merge.dedupe_keep_last(files).select(*COMPILED[:-1], F.lit(False).alias("is_new")), "earlier files")

    def carry_out(self, t: RunTables) -> DataFrame:
        """Fold one run's successes into the table and record the run; one that is recorded isn't judged again.

        A new row replaces the one with its key, whatever their times.  A run
        without new rows leaves the stored table as it was.
        """
        recorded, made_by = self.runs.read(), f"run {t.run_id}"
        if recorded is not None and not recorded.filter(F.col("run_id") == t.run_id).isEmpty():
            return self.table.read()
        audit = collector.audited_targets(t)
        new = audit.filter(F.col("status") == collector.SUCCESS).select(
            "source_id", F.month("period").alias("ref_month"), F.year("period").alias("ref_year"), "series",
            F.col("value").cast("double").alias("value"), "unit", "extracted_at", F.lit(True).alias("is_new"))
        # After a stop between both commits the table already holds this run.
        held = self.table.history().orderBy(F.desc("version")).first()["made_by"] == made_by
        if not held and not new.isEmpty():
            kept = self.table.read().withColumn("is_new", F.lit(False)).join(new, merge.KEY, "left_anti")
            self.table.commit(kept.select(*COMPILED).unionByName(new), made_by)
        reports = collector.run_reports(t, audit.select(*collector.STATUS_COLUMNS))
        grades = collector.run_grades(reports).select("run_id", "exit_code")
        done = collector.run_summaries(reports).join(grades, "run_id")
        self.runs.commit(done if recorded is None else recorded.unionByName(done), made_by)
        return self.table.read()


def compile_scheduled_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored compiled table after the newest scheduled run; ``is_new`` marks the rows that the run brought."""
    t = Tables(spark, tables_dir)
    store = CompiledStore(spark, new_output_dir(spark, "compiled-store"))
    store.start(t.compiled_files)
    run_id = last_scheduled_run(t.run_requests)
    table = store.table.read() if run_id is None else store.carry_out(RunTables(spark, tables_dir, run_id))
    return table.select(*merge.KEY, "value", "unit", "is_new")

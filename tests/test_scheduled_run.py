"""One run by itself: what it reads, what it stores, and what a reader sees meanwhile."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from obralens.operators import merge
from obralens.plans import collector, scheduled
from obralens.sinks.versions import VersionedTable
from obralens.sources.tables import RunTables, Tables


def test_a_reader_keeps_its_version_and_a_half_written_one_is_never_seen(spark):
    table = VersionedTable(spark, tempfile.mkdtemp(prefix="versions-"))
    assert table.read() is None
    first = table.commit(spark.range(3), "a")
    spark.range(50).write.parquet(f"{table.root}/version-2-stopped")  # a job that stopped before its commit
    assert table.read().count() == 3
    assert table.commit(table.read().filter("id > 0"), "b").count() == 2 and first.count() == 3
    assert [(r["version"], r["made_by"], r["n_rows"]) for r in table.history().orderBy("version").collect()] == [(1, "a", 3), (2, "b", 2)]


def test_the_last_scheduled_run_is_the_newest_automatic_one_over_all_publishers(spark, data_dir):
    runs = Tables(spark, f"{data_dir}/sf0.001").run_requests
    rows = [r for r in runs.collect() if r["mode"] == "month" and r["auto"] and not r["source_ids"]]
    assert scheduled.last_scheduled_run(runs) == max(rows, key=lambda r: (r["started_at"], r["run_id"]))["run_id"]
    assert scheduled.last_scheduled_run(runs.limit(0)) is None


def test_a_run_changes_the_stored_table_once(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    t = Tables(spark, folder)
    audit = collector.audited_targets(t).filter("status = 'success'")
    run_id = audit.groupBy("run_id").count().orderBy(F.desc("count"), "run_id").first()["run_id"]
    store = scheduled.CompiledStore(spark, tempfile.mkdtemp(prefix="store-"))
    store.start(t.compiled_files)
    before = {tuple(r[:4]): r["value"] for r in store.table.read().collect()}
    run = RunTables(spark, folder, run_id)
    assert "PushedFilters: [IsNotNull(run_id), EqualTo(run_id," in run.captures._jdf.queryExecution().toString()
    after = store.carry_out(run).collect()
    new = {(r["source_id"], r["period"].month, r["period"].year, r["series"]): float(r["value"])
           for r in audit.filter(F.col("run_id") == run_id).collect()}
    assert new and {tuple(r[:4]): r["value"] for r in after} == before | new
    assert {tuple(r[:4]) for r in after if r["is_new"]} == set(new) and len(after) == len(before | new)
    assert sorted(store.carry_out(run).collect(), key=str) == sorted(after, key=str) and store.table.history().count() == 2
    recorded = store.runs.read().collect()
    assert [(r["run_id"], r["new_rows"]) for r in recorded] == [(run_id, len(new))] and recorded[0]["exit_code"] in (0, 1)
    assert merge.KEY == after[0].__fields__[:4]

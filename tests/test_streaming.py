"""The streaming upsert equals the batch result, survives a restart and ignores replays."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

from obralens.operators import merge, records
from obralens.sources.tables import SCHEMAS
from obralens.streaming.epoch_log import EpochLog, value_ranges
from obralens.streaming.upsert import read_batch_summary, read_compiled, read_rejects, run_incremental_upsert

T0 = dt.datetime(2026, 2, 3, 9, 0, 0)


def batch_rows(b, start, n, value="3.000,00"):
    # Made-up scraper output: each row is its own one-entry record.
    return [(b, start + i, start + i, 0, "SC", 1 + i % 12, 2025, "R8-N", value, None, T0, "card") for i in range(n)]


def land(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMAS["scraped_values"]).coalesce(1).write.mode("append").parquet(folder)


def test_stream_equals_batch_with_restart_and_replay(spark):
    landing = tempfile.mkdtemp(prefix="landing-")
    target = tempfile.mkdtemp(prefix="target-")
    first = batch_rows(1, 1, 12)
    land(spark, landing, first)
    run_incremental_upsert(spark, landing, target)
    # Later arrivals: a revision of old months, the first batch delivered again, and a bad row.
    second = batch_rows(2, 100, 6, value="3.500,00") + [
        (2, 200, 200, 0, "SC", 1, 2025, "R8-N", "abc", None, T0, "card")]
    land(spark, landing, second)
    land(spark, landing, first)
    run_incremental_upsert(spark, landing, target)  # restarts from the checkpoint

    all_rows = spark.createDataFrame(first + second + first, SCHEMAS["scraped_values"])
    want = merge.compiled_from_scraped(all_rows).select(*merge.KEY, "value", "batch_seq", "row_seq")
    got = read_compiled(spark, target).select(*merge.KEY, "value", "batch_seq", "row_seq")
    assert sorted(got.collect()) == sorted(want.collect())
    summary = {r.batch_seq: (r.n_records, r.n_valid, r.n_rejected, r.n_rows) for r in read_batch_summary(spark, target).collect()}
    assert summary == {1: (12, 12, 0, 12), 2: (7, 6, 1, 6)}


def test_a_record_and_a_batch_split_over_two_epochs_equal_the_batch_result(spark):
    landing, target = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="target-")
    good = [(1, 1, 7, 0, "SC", 1, 2025, "R8-N", "3.000,00", None, T0, "card"),
            (1, 2, 8, 0, "SC", 2, 2025, "R8-N", "3.100,00", None, T0, "card")]
    bad = [(1, 3, 7, 1, "SC", 1, 2025, "R16-N", "abc", None, T0, "card")]
    for rows in (good, bad):
        land(spark, landing, rows)
        run_incremental_upsert(spark, landing, target)
    assert [(r.ref_month, r.row_seq) for r in read_compiled(spark, target).collect()] == [(2, 2)]
    assert [tuple(r) for r in read_batch_summary(spark, target).collect()] == [(1, 2, 1, 1, 1)]


def test_no_valid_record_gives_an_empty_table(spark):
    landing, target = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="target-")
    land(spark, landing, [(1, 1, 1, 0, "SC", 13, 2025, "R8-N", "abc", None, T0, "card")])
    run_incremental_upsert(spark, landing, target)
    assert read_compiled(spark, target).count() == 0


def test_streams_read_tables_that_are_files_or_folders(spark, data_dir):
    from obralens.plans import streams

    folder = tempfile.mkdtemp(prefix="tables-")
    for name in ("scraped_values", "captures"):
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    for job in (streams.incremental_upsert, streams.fetch_health_stream):
        one, other = (sorted(map(str, job(spark, d).collect())) for d in (f"{data_dir}/sf0.001", folder))
        assert one == other and one


def test_many_epochs_with_late_bad_entries_and_replays_equal_the_batch_result(spark):
    rng = random.Random(8)
    landing, target = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="target-")
    seen: list[tuple] = []
    for epoch in range(5):  # made-up scraper output; runs of two epochs and of four are merged on the way
        rows = [(epoch, 100 * epoch + i, rng.randrange(25), 100 * epoch + i, rng.choice(["SC", "PR"]), rng.randrange(1, 5), 2025,
                 "R8-N", rng.choice(["3.000,00", "3.100,50", "2.900,00"]) if rng.random() < 0.96 else "abc", None, T0, "card")
                for i in range(12)]
        rows += rng.sample(seen, min(4, len(seen)))
        land(spark, landing, rows)
        run_incremental_upsert(spark, landing, target, fan=2)
        seen += rows
    everything = spark.createDataFrame(seen, SCHEMAS["scraped_values"])
    columns = [*merge.KEY, "value", "unit", "batch_seq", "row_seq"]
    assert sorted(read_compiled(spark, target).select(*columns).collect()) == sorted(
        merge.compiled_from_scraped(everything).select(*columns).collect())
    assert sorted(read_batch_summary(spark, target).collect()) == sorted(records.batch_summary(everything).collect())
    rejected = {r["record_id"]: r["raw"] for r in read_rejects(spark, target).collect()}
    assert rejected == {r["record_id"]: r["raw"] for r in records.rejected_records(everything).collect()} and rejected


def test_an_epoch_reads_only_what_its_ids_can_touch(spark):
    log = EpochLog(spark, tempfile.mkdtemp(prefix="log-"), spark.range(1).schema, "id", ["id"], fan=3)
    for epoch in range(7):
        log.append(spark.range(1000 * epoch, 1000 * epoch + 10).union(spark.range(3)), epoch)
    assert [p.rsplit("/", 1)[1] for p in log.runs(0, 7)] == ["epochs-0-2", "epochs-3-5", "epochs-6-6"]
    ranges = value_ranges(spark.createDataFrame([(2,), (5005,), (5007,)], "id long"), "id")
    assert ranges == [(2, 2), (5005, 5007)]
    found = log.before(7, ranges)
    assert sorted(r["id"] for r in found.collect()) == [2, 5005, 5006, 5007]
    plan = found._jdf.queryExecution().toString()
    assert "PushedFilters: [Or(And(GreaterThanOrEqual(id,2)" in plan

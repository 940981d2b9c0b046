"""Spark session settings and the shared working folder.

Jobs that write (quarantine tables, compiled CSVs, stream state) put their
output under the folder named by ``spark.checkpoint.dir``, which a cluster
points at shared storage.  Only a local session without that setting gets a
fresh temporary folder, so tests and laptops work out of the box.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

# Settings every session of this library wants: adaptive execution re-plans
# joins and coalesces shuffle partitions at runtime, skew join splitting keeps
# a hot key from stalling one task, and UTC keeps timestamps stable.
SESSION_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Pages travel to the Python parser in Arrow batches; a page can be large, so
    # batches are counted in hundreds of pages, not the default ten thousand rows.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "obralens") -> SparkSession:
    """A local session for tests and single-machine runs."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def make_importable(spark: SparkSession) -> None:
    """Let local Python workers import this package.

    Python workers started by a local session inherit the environment of the
    process that launched Spark, not the driver's ``sys.path``; adding the
    package's folder to the context's worker environment fixes that.  On a
    cluster the package is shipped with ``--py-files`` or installed on the
    executors, and this is a no-op.
    """
    sc = spark.sparkContext
    if not sc.master.startswith("local"):
        return
    home = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    paths = [p for p in sc.environment.get("PYTHONPATH", "").split(os.pathsep) if p]
    if home not in paths:
        sc.environment["PYTHONPATH"] = os.pathsep.join([home, *paths])


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` from the session.  A local session without
    it gets a new temporary folder; a cluster session without it is an error,
    because a machine-local folder would not survive a lost executor.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
    folder = tempfile.mkdtemp(prefix="obralens-")
    sc.setCheckpointDir(folder)
    return folder


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a writing job, under the checkpoint root."""
    root = checkpoint_root(spark)
    path = f"{root}/{job}-{uuid.uuid4().hex[:12]}"
    if path.startswith("file:") or (path.startswith("/") and spark.sparkContext.master.startswith("local")):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def materialize(*parts):
    """Write the rows of all ``parts`` as Parquet to one folder in the shared checkpoint folder and continue from the written copy.

    Used where a job reuses an intermediate result many times: the written
    copy cuts the lineage, so later plans stay small and a lost executor
    recomputes nothing before it.  Each reader takes only the columns it needs.
    Parts are written one after another: the steps of one large plan all start
    at once, and each takes some of the driver's memory.
    """
    spark, schema = parts[0].sparkSession, reduce(DataFrame.unionByName, parts).schema
    path = f"{checkpoint_root(spark)}/step-{uuid.uuid4().hex[:12]}"
    for part in parts:
        (part if len(parts) == 1 else part.to(schema)).write.mode("append").parquet(path)
    return unpacked(spark.read.schema(schema).parquet(path))


def unpacked(df):
    """``df`` for joins that never gather it in the driver.

    The planner takes a table for as large as its files.  Rules or markup that
    recur in many rows take next to no room there, but all of it in memory, so
    a table that looks small enough to be sent to every worker may not be.
    """
    return df.hint("merge")

"""One text file per name, written by the executors into a shared folder and listed from there."""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obralens.session import make_importable, materialize


def _file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the folder's path there."""
    return fs.FileSystem.from_uri(folder) if ":" in folder else (fs.LocalFileSystem(), folder)


def write_named_files(lines: DataFrame, folder: str, *order: str) -> DataFrame:
    """Write the ``text`` of rows that share a ``file_name`` as the lines of one file, in the given order.

    Null texts are empty lines, so a file with one such row is empty.  Lines are
    streamed, and a file gets its name when it is complete, so a task that runs
    again leaves no half-written file.  Returns ``file_name`` and ``n_lines``.
    """
    make_importable(lines.sparkSession)

    def write(batches):
        target, path = _file_system(folder)
        name, stream, part, n = None, None, "", 0

        def finish():
            stream.close()
            target.move(part, f"{path}/{name}")
            return pa.RecordBatch.from_pydict({"file_name": [name], "n_lines": pa.array([n], pa.int64())})

        for batch in batches:
            for of, text in zip(batch.column("file_name").to_pylist(), batch.column("text").to_pylist()):
                if of != name:
                    if name is not None:
                        yield finish()
                    name, part, n = of, f"{path}/_{uuid.uuid4().hex}", 0
                    target.create_dir(path)
                    stream = target.open_output_stream(part)
                stream.write((("\n" if n else "") + (text or "")).encode())
                n += 1
        if name is not None:
            yield finish()

    placed = lines.repartition("file_name").sortWithinPartitions("file_name", *order).select("file_name", "text")
    return materialize(placed.mapInArrow(write, "file_name string, n_lines long"))


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """``file_name``, ``modified_at`` and ``n_bytes`` of every file in a folder, empty ones included.

    Spark's readers leave out empty files, so the folder is listed by name; contents aren't read.
    """
    target, path = _file_system(folder)
    found = target.get_file_info(fs.FileSelector(path, allow_not_found=True))
    return spark.createDataFrame([(f.base_name, f.mtime.replace(tzinfo=None), f.size) for f in found if f.type == fs.FileType.File],
                                 "file_name string, modified_at timestamp_ntz, n_bytes long")

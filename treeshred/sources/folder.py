"""Read a folder of whole text files, one row for each, with its name and time.

Spark's own file sources skip files whose names begin with '.' or '_' and can't be told
not to. So files are listed and read here through Arrow's file systems, which open local
and mounted folders, HDFS and object stores.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from treeshred.sinks.locations import written

# Executors get this module's functions by value, so they need not have the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Bytes of files that one task reads, and what opening a file costs in bytes.
TASK_BYTES, OPEN_BYTES = 128 * 1024 * 1024, 1024 * 1024
#: Bytes of files that a Python worker hands on at once.
BATCH_BYTES = 32 * 1024 * 1024


def _opened(folder: str) -> tuple[fs.FileSystem, str]:
    if folder.startswith("file:/"):
        folder = "/" + folder.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(folder) if "://" in folder else (fs.LocalFileSystem(), folder)


def _found(system: fs.FileSystem, path: str, recursive: bool) -> list[fs.FileInfo]:
    return system.get_file_info(fs.FileSelector(path, recursive=recursive))


def _rows(infos: list[fs.FileInfo], root: str) -> list[tuple]:
    start = len(root.rstrip("/")) + 1
    return [(i.path[start:], i.size, i.mtime_ns // 1000) for i in infos if i.type == fs.FileType.File]


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """(file_path, size, modified) of every file at any depth; paths are relative to `folder`.

    The driver lists the top level only; tasks list the folders found there.
    """
    system, root = _opened(folder)
    top = _found(system, root, recursive=False)
    folders = [(i.path,) for i in top if i.type == fs.FileType.Directory]
    schema = "file_path string, size long, modified long"
    files = spark.createDataFrame(_rows(top, root), schema)
    if not folders:
        return files

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _opened(folder)
        for batch in batches:
            for path in batch.column(0).to_pylist():
                names, sizes, times = zip(*_rows(_found(system, path, recursive=True), root) or [((), (), ())], strict=True)
                if names:
                    yield pa.RecordBatch.from_pydict({"file_path": names, "size": sizes, "modified": times})

    below = spark.createDataFrame(folders, "path string").repartition(len(folders)).mapInArrow(listed, schema)
    return files.union(below)


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """(file_path, landed_at, content) of every file under `folder`, however it is named.

    Small files are packed into shared tasks. Contents are taken as UTF-8, a leading
    byte-order mark included. The files are only read.
    """
    files = written(list_files(spark, folder), "folder-listing")
    total = files.agg(F.sum(F.col("size") + OPEN_BYTES)).first()[0] or 0
    tasks = max(1, math.ceil(total / TASK_BYTES), min(files.count(), spark.sparkContext.defaultParallelism))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _opened(folder)

        def packed(rows: list[tuple]) -> pa.RecordBatch:
            names, times, contents = zip(*rows, strict=True)
            arrays = [pa.array(names, pa.string()), pa.array(times, pa.int64()), pa.array(contents, pa.binary())]
            return pa.RecordBatch.from_arrays(arrays, names=["file_path", "modified", "bytes"])

        rows, held = [], 0
        for batch in batches:
            for name, modified in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                with system.open_input_stream(f"{root.rstrip('/')}/{name}", compression=None) as stream:
                    rows.append((name, modified, stream.read()))
                held += len(rows[-1][2])
                if held > BATCH_BYTES:
                    yield packed(rows)
                    rows, held = [], 0
        if rows:
            yield packed(rows)

    dealt = files.select("file_path", "modified").repartition(tasks, "file_path")
    contents = dealt.mapInArrow(read, "file_path string, modified long, bytes binary")
    return contents.select(
        "file_path", F.timestamp_micros("modified").alias("landed_at"), F.col("bytes").cast("string").alias("content")
    )

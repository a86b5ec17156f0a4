"""Publish sets of tables as versions that readers see whole or not at all.

A version is one small manifest that lists the Parquet files of all its tables. It appears
under its final name by a single rename, after every table is written. So a run that stops
midway leaves the former version current, and versions can share files.
"""

from __future__ import annotations

import json
import uuid
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from treeshred.sinks.files import write_table_set


def data_files(df: DataFrame) -> list[str]:
    """The files that `df` is read from, in order, as paths that can be read again."""
    return sorted(unquote(file) for file in df.inputFiles())


class TableStore:
    """Versions of a table set under one folder. The greatest version is the current one."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._made: set[str] = set()

    def _path(self, *parts: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path("/".join([self.root, *parts]))
        return path, path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def versions(self) -> list[int]:
        """The numbers of all published versions, in order."""
        folder, files = self._path("versions")
        if not files.exists(folder):
            return []
        names = [status.getPath().getName() for status in files.listStatus(folder)]
        return sorted(int(name.removesuffix(".json")) for name in names if name.endswith(".json"))

    def manifest(self, version: int | None = None) -> dict[str, dict]:
        """{table: {schema, files}} of a version, the current one if none is given."""
        if version is None:
            version = max(self.versions())
        path = f"{self.root}/versions/{version:010d}.json"
        return json.loads(self.spark.read.text(path, wholetext=True).first()[0])

    def read(self, table: str, version: int | None = None) -> DataFrame:
        """One table of a version."""
        return self.table(self.manifest(version)[table])

    def table(self, entry: dict) -> DataFrame:
        schema = T.StructType.fromJson(entry["schema"])
        if not entry["files"]:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*entry["files"])

    def write(self, tables: dict[str, DataFrame]) -> dict[str, dict]:
        """Write tables to new files that no version lists yet; returns their manifest entries."""
        paths = write_table_set(tables, f"{self.root}/data/{uuid.uuid4().hex}", fmt="parquet")
        entries = {}
        for name, path in paths.items():
            files = data_files(self.spark.read.schema(tables[name].schema).parquet(path))
            self._made.update(files)
            entries[name] = {"schema": tables[name].schema.jsonValue(), "files": files}
        return entries

    def publish(self, version: int, entries: dict[str, dict]) -> None:
        """Make `entries` readable as `version`, all at once. An equal number is replaced."""
        jvm = self.spark._jvm
        target, files = self._path("versions", f"{version:010d}.json")
        draft, _ = self._path("versions", f"{version:010d}.{uuid.uuid4().hex}.draft")
        out = files.create(draft)
        out.write(json.dumps(entries).encode())
        out.close()
        overwrite = self.spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
        overwrite[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
        context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(files.getUri(), self.spark._jsc.hadoopConfiguration())
        context.rename(files.makeQualified(draft), files.makeQualified(target), overwrite)

    def row_counts(self, version: int | None = None) -> DataFrame:
        """(table_name, row_count) of every table of a version, read back from its files."""
        counts = [
            self.table(entry).groupBy().count().select(F.lit(name).alias("table_name"), F.col("count").alias("row_count"))
            for name, entry in self.manifest(version).items()
        ]
        return reduce(DataFrame.union, counts)

    def withdraw(self, version: int) -> list[str]:
        """Remove a version and the files that only it lists.

        Only files that this object wrote are deleted. The others are returned, for the
        owner of the storage to delete.
        """
        listed = {file for entry in self.manifest(version).values() for file in entry["files"]}
        for other in set(self.versions()) - {version}:
            listed -= {file for entry in self.manifest(other).values() for file in entry["files"]}
        path, files = self._path("versions", f"{version:010d}.json")
        files.delete(path, False)
        for file in listed & self._made:
            files.delete(self.spark._jvm.org.apache.hadoop.fs.Path(file), False)
        return sorted(listed - self._made)

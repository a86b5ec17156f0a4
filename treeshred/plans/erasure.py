"""Remove one installation from written flat tables without harming rows of others.

Most child tables name neither roof nor installation, and equal rows of several documents
are written once. So each written row's owners are kept in a table of their own. A row goes
only with its last owner, and only files that hold such rows are written anew.
"""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from treeshred.operators.shred import shred
from treeshred.plans import roof_model as M
from treeshred.sinks.locations import written
from treeshred.sinks.versions import TableStore

OWNERS = "row_owners"
_KEY = ["table_name", "key_1", "key_2"]


def _row_key(table: str, columns: Sequence[str]) -> list[Column]:
    """Names a row by 128 bits. Hashes skip nulls, so where those are is hashed too."""
    nulls = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in columns])
    return [
        F.lit(table).alias("table_name"),
        F.xxhash64(nulls, *columns).alias("key_1"),
        F.xxhash64(*columns, nulls).alias("key_2"),
    ]


def write_owned_tables(store: TableStore, site_models: DataFrame, version: int = 1) -> None:
    """Publish the eight flat tables together with the installations that own their rows."""
    tables, owners = {}, []
    for name, spec in M.TABLE_SET.items():
        owned = spec.with_columns(name, suffix=(("row_owner", "root.installationId"),))
        rows = written(shred(site_models, owned, M.NULL_TOKENS), "owned-rows")
        columns = spec.column_names
        owners.append(rows.select(*_row_key(name, columns), "row_owner").distinct())
        if spec.distinct:
            rows = rows.groupBy(*columns).agg(F.min("row_owner").alias("row_owner"))
        # Rows of one installation lie in few files.
        tables[name] = rows.repartitionByRange("row_owner").select(*columns)
    every = owners[0]
    for more in owners[1:]:
        every = every.union(more)
    tables[OWNERS] = every.repartitionByRange("row_owner", "table_name", "key_1")
    store.publish(version, store.write(tables))


def erase_installation(store: TableStore, installation_id: int) -> int:
    """Publish a version without the rows that only `installation_id` owns; returns its number.

    Files without such rows are shared with the version before, which stays readable until
    it is withdrawn. Carrying out a request twice removes nothing more.
    """
    version = max(store.versions())
    entries = store.manifest(version)
    owners = store.table(entries[OWNERS])
    mine = owners.where(F.col("row_owner") == installation_id)
    others = owners.where(~F.col("row_owner").eqNullSafe(F.lit(installation_id)))
    doomed = written(mine.select(*_KEY).join(others, _KEY, "left_anti"), "doomed-rows")

    changed: dict[str, DataFrame] = {}
    untouched: dict[str, list[str]] = {}
    for name, entry in entries.items():
        columns = [field["name"] for field in entry["schema"]["fields"]]
        table = store.table(entry)
        if not entry["files"]:
            continue

        def matching(rows: DataFrame, how: str, name: str = name, columns: list[str] = columns) -> DataFrame:
            if name == OWNERS:
                own = F.col("row_owner").eqNullSafe(F.lit(installation_id))
                return rows.where(own if how == "left_semi" else ~own)
            return rows.select("*", *_row_key(name, columns)).join(doomed, _KEY, how)

        held = matching(table.select(*columns, F.col("_metadata.file_path").alias("in_file")), "left_semi")
        touched = {unquote(row.in_file) for row in held.select("in_file").distinct().collect()}
        files = {file.split(":", 1)[-1].lstrip("/"): file for file in entry["files"]}
        again = [file for short, file in files.items() if short in {t.split(":", 1)[-1].lstrip("/") for t in touched}]
        if again:
            untouched[name] = [file for file in entry["files"] if file not in again]
            changed[name] = matching(store.table(entry | {"files": again}), "left_anti").select(*columns)
    for name, entry in store.write(changed).items() if changed else ():
        entries[name] = entry | {"files": untouched[name] + entry["files"]}
    store.publish(version + 1, entries)
    return version + 1

"""Read the input tables of a folder (`<folder>/<name>.parquet`)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from treeshred.operators.shred import TableSpec, prune_schema, required_paths


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, tables_dir: str, name: str, schema: T.StructType | None = None
) -> DataFrame:
    """One Parquet table; with `schema`, the scan reads only those (nested) fields."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def read_for_specs(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    full_schema: T.StructType,
    specs: list[TableSpec],
    fields: Sequence[str] = (),
) -> DataFrame:
    """Read a nested table with only the fields that `specs` and the dotted paths `fields` reach.

    A path ending in `.*` asks for an array without any particular element field.

    Spark's Parquet reader clips nested structs to the requested schema, so a
    table of plane edges never decodes obstructions or penetrations.
    """
    paths = [p for spec in specs for p in required_paths(spec)] + [tuple(f.split(".")) for f in fields]
    return read_table(spark, tables_dir, name, prune_schema(full_schema, paths))


#: Session setting: the number of tasks that rows are dealt to after a scan.
SCAN_PARTITIONS = "spark.treeshred.scanPartitions"


def spread(df: DataFrame) -> DataFrame:
    """`df` dealt anew to as many tasks as the session setting SCAN_PARTITIONS names.

    Unset, the scan's own partitions are kept and nothing is shuffled. Set it for
    tables stored as a few large row groups, each of which a single task reads.
    """
    partitions = df.sparkSession.conf.get(SCAN_PARTITIONS, None)
    return df.repartition(int(partitions)) if partitions else df

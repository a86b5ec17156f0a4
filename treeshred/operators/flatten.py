"""Lift the scalar leaves of a struct column into flat snake_case columns."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def snake_case(name: str) -> str:
    """`headingVector` -> `heading_vector`, `xAxis` -> `x_axis`."""
    return re.sub(r"(?<=[a-z0-9])([A-Z])", r"_\1", name).lower()


def struct_leaves(
    column: Column, dtype: T.StructType, prefix: str
) -> list[tuple[str, Column]]:
    """(snake_case name, column) for every scalar leaf under `column`, depth first.

    Arrays are not leaves and are skipped; a null parent gives null leaves.
    """
    leaves: list[tuple[str, Column]] = []
    for field in dtype.fields:
        child = column.getField(field.name)
        name = f"{prefix}_{snake_case(field.name)}"
        if isinstance(field.dataType, T.StructType):
            leaves.extend(struct_leaves(child, field.dataType, name))
        elif not isinstance(field.dataType, (T.ArrayType, T.MapType)):
            leaves.append((name, child))
    return leaves


def scalar_paths(dtype: T.StructType, prefix: str) -> list[str]:
    """Dotted paths of every scalar leaf under `prefix`, arrays left out."""
    paths: list[str] = []
    for field in dtype.fields:
        path = f"{prefix}.{field.name}"
        if isinstance(field.dataType, T.StructType):
            paths.extend(scalar_paths(field.dataType, path))
        elif not isinstance(field.dataType, (T.ArrayType, T.MapType)):
            paths.append(path)
    return paths


def flatten_struct(df: DataFrame, struct_column: str, keep: list[str]) -> DataFrame:
    """Columns `keep`, then every scalar leaf of `struct_column` as snake_case.

    One `select`, so the plan stays a single projection.
    """
    dtype = df.schema[struct_column].dataType
    if not isinstance(dtype, T.StructType):
        raise TypeError(f"{struct_column} is not a struct")
    leaves = struct_leaves(F.col(struct_column), dtype, snake_case(struct_column))
    return df.select(*keep, *[c.alias(n) for n, c in leaves])

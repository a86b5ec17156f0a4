"""Helpers that the corpus operators share."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from treeshred.sources.tables import read_table

#: A word is a run of anything but space and the control characters \t \n \v \f \r.
WORD = r"[^\x20\x09-\x0D]+"

#: Rows whose texts a Python worker holds at once.
ROWS_AT_ONCE = 500

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def documents(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """The documents table, reading only the named columns."""
    return read_table(spark, tables_dir, "documents").select(*columns)


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case and nothing else, unlike lower()."""
    return F.translate(text, UPPER, UPPER.lower())


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """body(value) with `value` computed once.

    A column named inside a lambda is computed for every element; a lambda's own
    variable is not.
    """
    return F.transform(F.array(value), body)[0]


def unused(df: DataFrame, name: str) -> str:
    """`name`, lengthened until it clashes with no column of `df`."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ROWS_AT_ONCE, as texts take far more memory in Python.

    Workers outlive their task, so freed memory is handed back at its end.
    """
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(start, ROWS_AT_ONCE)
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # of the GNU C library
        trim(0)


def add_from_text(
    docs: DataFrame, added: dict[str, str], compute: Callable[..., Sequence[Sequence]], *columns: str
) -> DataFrame:
    """`docs` plus the columns `added` (name and type), computed in Python from `columns`, or else text.

    `compute` takes a list of the values of some rows for each of them and returns one
    sequence for each new column. A new column whose name `docs` already uses gets an underscore at its end.
    """
    new = T.StructType.fromDDL(", ".join(f"{unused(docs, name)} {kind}" for name, kind in added.items()))
    schema = T.StructType([*docs.schema.fields, *new.fields])
    names, used = schema.names, [docs.columns.index(column) for column in columns or ["text"]]
    kinds = to_arrow_schema(new).types

    def extended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches):
            values = compute(*[part.column(at).to_pylist() for at in used])
            arrays = [pa.array(v, kind) for v, kind in zip(values, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([*part.columns, *arrays], names=names)

    return docs.mapInArrow(extended, schema)

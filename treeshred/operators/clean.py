"""Cleaning operators for flat tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def null_token_to_null(column: Column, tokens: tuple[str, ...]) -> Column:
    """Null when the value, in lower case, equals one of `tokens` exactly.

    No trimming: ' none' and '' are kept as they are.
    """
    return F.when(F.lower(column).isin(list(tokens)), F.lit(None)).otherwise(column)


def null_sentinels(df: DataFrame, tokens: tuple[str, ...] = ("none", "null")) -> DataFrame:
    """Replace placeholder texts with real nulls in every top-level string column.

    One projection; other columns, row count and order are unchanged.
    Idempotent: applying it twice equals applying it once.
    """
    return df.select(
        *[
            null_token_to_null(F.col(f.name), tokens).alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )

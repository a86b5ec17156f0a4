"""Flat tables shredded from parsed roof documents (`site_models` rows).

Every function takes the nested DataFrame (one row per delivered document,
under `roof_model.SITE_MODELS`) and returns a lazy flat DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treeshred.operators.flatten import flatten_struct
from treeshred.operators.shred import TableSpec, shred
from treeshred.plans import roof_model as M


def table(site_models: DataFrame, spec: TableSpec) -> DataFrame:
    """Shred `site_models` by one spec of the roof model."""
    return shred(site_models, spec, M.NULL_TOKENS)


def null_sentinels_exterior_edges(site_models: DataFrame) -> DataFrame:
    """Outer ring edge rows before de-duplication, with null tokens cleaned.

    Shows the null-token operator on its own: no row is added or removed.
    """
    from dataclasses import replace

    spec = replace(M.EXTERIOR_RING_EDGE, clean_null_tokens=True, distinct=False)
    return table(site_models, spec)


def flatten_site_model(site_models: DataFrame) -> DataFrame:
    """Every scalar leaf of `siteModel` as a snake_case column, plus counts.

    Built from the schema, so new scalar fields appear without code changes.
    """
    flat = flatten_struct(site_models, "siteModel", keep=["id", "siteModel"])
    return flat.select(
        "id",
        *[c for c in flat.columns if c not in ("id", "siteModel")],
        array_size("siteModel.buildings").alias("building_count"),
        array_size("siteModel.obstructions").alias("site_obstruction_count"),
    )


def array_size(path: str):
    """Number of elements of the array at `path`; null when it is null."""
    column = F.col(path)
    return F.when(column.isNotNull(), F.size(column).cast("long"))

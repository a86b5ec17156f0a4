"""Data-quality checks over parsed roof documents (`site_models` rows).

Checks that only look inside one document are computed per row (explode to
the entity, then higher-order array functions); the only shuffle is the final
`distinct` or grouping.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treeshred.functions.geometry import closure_gaps, length_to_area_factor, ring_area
from treeshred.operators.components import connected_components
from treeshred.operators.shred import Level, TableSpec, shred
from treeshred.plans import roof_model as M


def _planes_with(columns: tuple[tuple[str, str], ...]) -> TableSpec:
    return TableSpec(
        name="plane_rows",
        levels=(M.BUILDINGS, M.PLANES),
        columns=columns,
        distinct=False,
    )


def penetration_obstruction_orphans(site_models: DataFrame) -> DataFrame:
    """Penetrations whose obstructionId names no site obstruction of the same document."""
    spec = TableSpec(
        name="penetration_links",
        levels=(M.BUILDINGS, M.PLANES, M.PENETRATIONS),
        columns=(
            ("roof_id", "root.id"),
            ("mounting_plane_id", "plane.id"),
            ("penetration_id", "penetration.id"),
            ("obstruction_id", "penetration.obstructionId"),
            ("__site_ids", "root.siteModel.obstructions.id"),
        ),
        distinct=False,
    )
    rows = shred(site_models, spec)
    known = F.exists(
        F.coalesce(F.col("__site_ids"), F.array().cast("array<bigint>")),
        lambda i: F.coalesce(i == F.col("obstruction_id"), F.lit(False)),
    )
    return (
        rows.filter(F.col("obstruction_id").isNotNull() & ~known)
        .select("roof_id", "mounting_plane_id", "penetration_id", "obstruction_id")
        .distinct()
    )


def ring_closure_check(site_models: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """Planes whose outer ring has a gap larger than `tolerance` between consecutive edges."""
    rows = shred(
        site_models,
        _planes_with(
            (
                ("roof_id", "root.id"),
                ("mounting_plane_id", "plane.id"),
                ("__edges", "plane.polygon.exteriorRing.edges"),
            )
        ),
    )
    edges = F.col("__edges")
    gaps = F.filter(closure_gaps(edges), lambda g: g.isNotNull())
    return (
        rows.filter(F.size(edges) > 0)
        .select(
            "roof_id",
            "mounting_plane_id",
            F.size(edges).cast("long").alias("edge_count"),
            F.array_max(gaps).alias("max_gap"),
        )
        .filter(F.col("max_gap") > tolerance)
        .distinct()
    )


def plane_area_check(site_models: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Planes whose stated area differs from the polygon's area by more than `tolerance`."""
    rows = shred(
        site_models,
        _planes_with(
            (
                ("roof_id", "root.id"),
                ("mounting_plane_id", "plane.id"),
                ("stated_area", "plane.area"),
                ("__outer", "plane.polygon.exteriorRing.edges"),
                ("__holes", "plane.polygon.interiorRings"),
                ("__length", "root.siteModel.units.length"),
                ("__area", "root.siteModel.units.area"),
            )
        ),
    )
    holes = F.aggregate(
        F.coalesce(F.col("__holes"), F.array().cast(rows.schema["__holes"].dataType)),
        F.lit(0.0),
        lambda acc, ring: acc + ring_area(ring["edges"]),
    )
    computed = (ring_area(F.col("__outer")) - holes) / length_to_area_factor(
        F.col("__length"), F.col("__area")
    )
    return (
        rows.select(
            "roof_id", "mounting_plane_id", "stated_area", computed.alias("computed_area")
        )
        .filter(
            F.col("stated_area").isNotNull()
            & F.col("computed_area").isNotNull()
            & (
                F.abs(F.col("stated_area") - F.col("computed_area"))
                > tolerance * F.col("computed_area")
            )
        )
        .distinct()
    )


def total_roof_area_check(site_models: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Buildings whose stated total roof area differs from the sum of their planes."""
    spec = TableSpec(
        name="building_totals",
        levels=(M.BUILDINGS,),
        columns=(
            ("roof_id", "root.id"),
            ("building_index", "building_index"),
            ("stated_total", "building.totalRoofArea"),
            ("__planes", "building.mountingPlanes"),
        ),
        distinct=False,
    )
    rows = shred(site_models, spec).filter(F.col("stated_total").isNotNull())
    planes = F.coalesce(F.col("__planes"), F.array().cast(rows.schema["__planes"].dataType))
    # Count each plane id once: keep a plane only if no earlier one has its id.
    first_listings = F.filter(
        planes,
        lambda p, i: ~F.exists(F.slice(planes, 1, i), lambda q: q["id"].eqNullSafe(p["id"])),
    )
    total = F.aggregate(
        first_listings,
        F.lit(0.0),
        lambda acc, p: acc + F.coalesce(p["area"], F.lit(0.0)),
    )
    return (
        rows.select("roof_id", "building_index", "stated_total", total.alias("plane_area_sum"))
        .filter(
            F.abs(F.col("stated_total") - F.col("plane_area_sum"))
            > tolerance * F.greatest(F.abs(F.col("plane_area_sum")), F.lit(1.0))
        )
        .distinct()
    )


def declared_key_check(tables: dict[str, DataFrame], keys: dict[str, tuple[str, ...]]) -> DataFrame:
    """Rows, distinct keys, repeated keys and rows with a null key part, per table.

    Each table is grouped once on its key (partial aggregation first); the
    five one-row results are unioned into one job.
    """
    parts = []
    for name, key in keys.items():
        per_key = tables[name].groupBy(*key).agg(F.count(F.lit(1)).alias("__n"))
        any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in key])
        parts.append(
            per_key.agg(
                F.coalesce(F.sum("__n"), F.lit(0)).cast("long").alias("row_count"),
                F.count(F.lit(1)).cast("long").alias("distinct_keys"),
                F.count(F.when(F.col("__n") > 1, 1)).cast("long").alias("repeated_keys"),
                F.coalesce(F.sum(F.when(any_null, F.col("__n"))), F.lit(0))
                .cast("long")
                .alias("null_key_rows"),
            ).select(
                F.lit(name).alias("table_name"),
                F.lit(",".join(key)).alias("key_columns"),
                "row_count",
                "distinct_keys",
                "repeated_keys",
                "null_key_rows",
            )
        )
    return reduce(lambda a, b: a.unionByName(b), parts)


def null_sentinel_profile(site_models: DataFrame, tokens=M.NULL_TOKENS) -> DataFrame:
    """How often each null placeholder spelling occurs in outer-ring edge text columns."""
    spec = TableSpec(
        name="edge_text",
        levels=(M.BUILDINGS, M.PLANES, M.EXTERIOR_EDGES),
        columns=(
            ("edgeCondition", "edge.edgeCondition"),
            ("sidingMaterial", "edge.sidingMaterial"),
            ("bearingVector", "edge.bearingVector"),
            ("windingDirection", "plane.polygon.exteriorRing.windingDirection"),
        ),
        distinct=False,
    )
    rows = shred(site_models, spec)
    pairs = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.col(c).alias("token"))
                for c in ("edgeCondition", "sidingMaterial", "bearingVector", "windingDirection")
            ]
        )
    )
    return (
        rows.select(pairs.alias("p"))
        .select("p.column_name", "p.token")
        .filter(F.lower(F.col("token")).isin(list(tokens)))
        .groupBy("column_name", "token")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


_SEGMENT_EDGES = Level("plane.polygon.exteriorRing.edges", "edge")


def planes_on_segments(site_models: DataFrame, document: list[str]) -> DataFrame:
    """(document key, planes): the sorted ids of planes that meet on one outer-ring segment.

    `document` names the columns that identify a document; a segment is the
    ordered pair (least point, greatest point), so direction does not matter.
    Edges with a null coordinate and segments of a single plane are left out.
    """
    spec = TableSpec(
        name="plane_segments",
        levels=(M.BUILDINGS, M.PLANES, _SEGMENT_EDGES),
        columns=tuple((d, f"root.{d}") for d in document)
        + (
            ("plane_id", "plane.id"),
            ("__a", "edge.startPoint"),
            ("__b", "edge.endPoint"),
        ),
        distinct=False,
    )
    rows = shred(site_models, spec)
    complete = F.lit(True)
    for p in ("__a", "__b"):
        for axis in ("x", "y", "z"):
            complete = complete & F.col(p)[axis].isNotNull()
    segment = F.struct(F.least("__a", "__b").alias("a"), F.greatest("__a", "__b").alias("b"))
    return (
        rows.filter(complete & F.col("plane_id").isNotNull())
        .groupBy(*document, segment.alias("__segment"))
        .agg(F.array_sort(F.collect_set("plane_id")).alias("planes"))
        .filter(F.size("planes") > 1)
        .select(*document, "planes")
    )


def shared_edge_adjacency(site_models: DataFrame) -> DataFrame:
    """Pairs of planes of one document that share an outer-ring edge.

    A document row is told apart from another row of the same roof by a hash
    of its content, so rows read twice collapse and re-surveys stay apart.
    """
    keyed = site_models.withColumn("__row", F.xxhash64(*site_models.columns)).withColumnRenamed("id", "roof_id")
    planes = F.col("planes")
    pairs = F.transform(
        planes,
        lambda a, i: F.transform(
            F.slice(planes, i + 2, F.size(planes)),
            lambda b: F.struct(a.alias("plane_a"), b.alias("plane_b")),
        ),
    )
    return (
        planes_on_segments(keyed, ["roof_id", "__row"])
        .select("roof_id", "__row", F.explode(F.flatten(pairs)).alias("p"))
        .groupBy("roof_id", "__row", "p.plane_a", "p.plane_b")
        .agg(F.count(F.lit(1)).alias("shared_edges"))
        .groupBy("roof_id", "plane_a", "plane_b")
        .agg(F.max("shared_edges").alias("shared_edges"))
    )


def roof_face_components(site_models: DataFrame) -> DataFrame:
    """Mounting planes of each document grouped into faces connected by shared edges.

    A document is (id, version, dateCreated); its rows are taken together.
    """
    identity = ["roof_id", "version", "date_created"]
    docs = site_models.withColumnRenamed("id", "roof_id").withColumnRenamed(
        "dateCreated", "date_created"
    )
    node_spec = _planes_with(
        tuple((d, f"root.{d}") for d in identity) + (("node", "plane.id"),)
    )
    nodes = shred(docs, node_spec).distinct()
    # Linking every plane on a segment to the first connects them all.
    links = planes_on_segments(docs, identity).select(
        *identity,
        F.col("planes")[0].alias("link_a"),
        F.explode(F.slice("planes", 2, F.size("planes"))).alias("link_b"),
    )
    labelled = connected_components(nodes, links, identity)
    return labelled.select(
        *identity,
        F.col("node").alias("mounting_plane_id"),
        "component_id",
        "component_size",
    )

"""The roof-survey document model: declared schema and the flat table specs.

A roof document is one JSON object describing the buildings of a site, their
mounting planes (roof faces), the penetrations and obstructions on them, and
the polygon rings that outline each of these. The schema is declared here
rather than inferred so that every delivery is read the same way: unknown
fields are dropped, missing fields are null and wrongly typed values become
null without losing the rest of the document.

The flat tables are data, not code: each is a `TableSpec` consumed by
`treeshred.operators.shred.shred`.
"""

from __future__ import annotations

from pyspark.sql import types as T

from treeshred.operators.shred import Level, TableSpec

# --------------------------------------------------------------------------
# Declared nested schema
# --------------------------------------------------------------------------

VECTOR = T.StructType(
    [T.StructField(axis, T.DoubleType()) for axis in ("x", "y", "z")]
)

EDGE = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("startPoint", VECTOR),
        T.StructField("endPoint", VECTOR),
        T.StructField("bearingVector", T.StringType()),
        T.StructField("angleBetweenBearingVectorAndUpVector", T.DoubleType()),
        T.StructField("angleBetweenBearingVectorAndRightVector", T.DoubleType()),
        T.StructField("edgeCondition", T.StringType()),
        T.StructField("sidingMaterial", T.StringType()),
    ]
)

RING = T.StructType(
    [
        T.StructField("windingDirection", T.StringType()),
        T.StructField("edges", T.ArrayType(EDGE)),
    ]
)

POLYGON = T.StructType(
    [
        T.StructField("exteriorRing", RING),
        T.StructField("interiorRings", T.ArrayType(RING)),
    ]
)

OBSTRUCTION = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("featureName", T.StringType()),
        T.StructField("shapeType", T.StringType()),
        T.StructField("center", VECTOR),
        T.StructField("radius", T.DoubleType()),
        T.StructField("ring", RING),
    ]
)

PENETRATION = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("obstructionId", T.LongType()),
        T.StructField("ring", RING),
    ]
)

PLANE = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("area", T.DoubleType()),
        T.StructField("pitchAngle", T.DoubleType()),
        T.StructField("azimuthAngle", T.DoubleType()),
        T.StructField("azimuthVector", VECTOR),
        T.StructField("roofMaterialType", T.StringType()),
        T.StructField("centroid", VECTOR),
        T.StructField(
            "coordinateSystem",
            T.StructType(
                [T.StructField(a, VECTOR) for a in ("xAxis", "yAxis", "zAxis")]
            ),
        ),
        T.StructField("polygon", POLYGON),
        T.StructField("obstructions", T.ArrayType(OBSTRUCTION)),
        T.StructField("penetrations", T.ArrayType(PENETRATION)),
    ]
)

BUILDING = T.StructType(
    [
        T.StructField("mountingPlanes", T.ArrayType(PLANE)),
        T.StructField("isPrimaryBuilding", T.BooleanType()),
        T.StructField("totalRoofArea", T.DoubleType()),
        T.StructField("polygon", POLYGON),
    ]
)

SITE_MODEL = T.StructType(
    [
        T.StructField("buildings", T.ArrayType(BUILDING)),
        T.StructField(
            "units",
            T.StructType(
                [T.StructField(u, T.StringType()) for u in ("length", "angle", "area")]
            ),
        ),
        T.StructField("northVector", VECTOR),
        T.StructField("headingVector", VECTOR),
        T.StructField("version", T.StringType()),
        T.StructField("obstructions", T.ArrayType(OBSTRUCTION)),
    ]
)

#: Schema of one roof document as delivered.
DOCUMENT = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("installationId", T.LongType()),
        T.StructField("dateCreated", T.StringType()),
        T.StructField("version", T.StringType()),
        T.StructField("externalSiteModelSourceId", T.LongType()),
        T.StructField("siteModel", SITE_MODEL),
    ]
)

#: Schema of the parsed table: the document plus the staged file it came from.
SITE_MODELS = T.StructType(
    list(DOCUMENT.fields) + [T.StructField("source_file_name", T.StringType())]
)

# --------------------------------------------------------------------------
# Column groups shared by several tables
# --------------------------------------------------------------------------


def vector_columns(prefix: str, path: str) -> list[tuple[str, str]]:
    """`prefix_x`, `prefix_y`, `prefix_z` taken from the vector at `path`."""
    return [(f"{prefix}_{a}", f"{path}.{a}") for a in ("x", "y", "z")]


def edge_columns(edge: str) -> list[tuple[str, str]]:
    """The eleven edge columns, in output order, read from element `edge`."""
    return [
        (
            "angle_between_bearing_vector_and_right_vector",
            f"{edge}.angleBetweenBearingVectorAndRightVector",
        ),
        (
            "angle_between_bearing_vector_and_up_vector",
            f"{edge}.angleBetweenBearingVectorAndUpVector",
        ),
        ("bearing_vector", f"{edge}.bearingVector"),
        ("edge_condition", f"{edge}.edgeCondition"),
        *vector_columns("end_point", f"{edge}.endPoint"),
        ("siding_material", f"{edge}.sidingMaterial"),
        *vector_columns("start_point", f"{edge}.startPoint"),
    ]


def plane_columns(plane: str) -> list[tuple[str, str]]:
    """Mounting plane measures after the two ids, in output order."""
    return [
        ("area", f"{plane}.area"),
        ("azimuth_angle", f"{plane}.azimuthAngle"),
        *vector_columns("azimuth_vector", f"{plane}.azimuthVector"),
        *vector_columns("centroid", f"{plane}.centroid"),
        *vector_columns("coordinate_system_xaxis", f"{plane}.coordinateSystem.xAxis"),
        *vector_columns("coordinate_system_yaxis", f"{plane}.coordinateSystem.yAxis"),
        *vector_columns("coordinate_system_zaxis", f"{plane}.coordinateSystem.zAxis"),
        ("pitch_angle", f"{plane}.pitchAngle"),
        ("roof_material_type", f"{plane}.roofMaterialType"),
    ]


# Explode paths. `root` is the document row; each level names its element.
BUILDINGS = Level("root.siteModel.buildings", "building", position="building_index")
PLANES = Level("building.mountingPlanes", "plane")
PENETRATIONS = Level("plane.penetrations", "penetration")
PENETRATION_EDGES = Level("penetration.ring.edges", "edge", position="edge_index")
EXTERIOR_EDGES = Level("plane.polygon.exteriorRing.edges", "edge", position="edge_index")
INTERIOR_RINGS = Level("plane.polygon.interiorRings", "ring", position="ring_index")
INTERIOR_EDGES = Level("ring.edges", "edge", position="edge_index")
SITE_OBSTRUCTIONS = Level("root.siteModel.obstructions", "obstruction")
OBSTRUCTION_EDGES = Level("obstruction.ring.edges", "edge", position="edge_index")
PLANE_OBSTRUCTIONS = Level("plane.obstructions", "obstruction")
OUTLINE_EDGES = Level(
    "building.polygon.exteriorRing.edges", "edge", position="edge_index"
)

# --------------------------------------------------------------------------
# The eight flat tables of the ingest, in write order
# --------------------------------------------------------------------------

ROOF = TableSpec(
    name="1_roof",
    levels=(),
    columns=(
        ("roof_id", "root.id"),
        ("externalSiteModelSourceId", "root.externalSiteModelSourceId"),
        ("installationId", "root.installationId"),
        ("version", "root.version"),
        ("dateCreated", "root.dateCreated"),
        *vector_columns("site_model_heading_vector", "root.siteModel.headingVector"),
        *vector_columns("site_model_north_vector", "root.siteModel.northVector"),
        ("site_model_unit_angle", "root.siteModel.units.angle"),
        ("site_model_unit_area", "root.siteModel.units.area"),
        ("site_model_unit_length", "root.siteModel.units.length"),
    ),
    clean_null_tokens=False,
    distinct=False,
)

MOUNTING_PLANE = TableSpec(
    name="2_building_mounting_plane",
    levels=(BUILDINGS, PLANES),
    columns=(
        ("mounting_plane_id", "plane.id"),
        ("roof_id", "root.id"),
        *plane_columns("plane"),
    ),
)

PENETRATION_TABLE = TableSpec(
    name="3_building_mounting_plane_penetration",
    levels=(BUILDINGS, PLANES, PENETRATIONS),
    columns=(
        ("penetration_id", "penetration.id"),
        ("mounting_plane_id", "plane.id"),
        ("obstruction_id", "penetration.obstructionId"),
        ("penetration_ring_winding_direction", "penetration.ring.windingDirection"),
    ),
)

PENETRATION_RING_EDGE = TableSpec(
    name="4_building_mounting_plane_penetration_ring_edge",
    levels=(BUILDINGS, PLANES, PENETRATIONS, PENETRATION_EDGES),
    columns=(
        ("ring_edge_id", "edge.id"),
        ("penetration_id", "penetration.id"),
        *edge_columns("edge"),
    ),
    clean_null_tokens=True,
)

EXTERIOR_RING_EDGE = TableSpec(
    name="5_building_mounting_plane_polygon_exterior_ring",
    levels=(BUILDINGS, PLANES, EXTERIOR_EDGES),
    columns=(
        ("polygon_exterior_ring_edge_id", "edge.id"),
        ("mounting_plane_id", "plane.id"),
        *edge_columns("edge"),
        (
            "polygon_exterior_ring_winding_direction",
            "plane.polygon.exteriorRing.windingDirection",
        ),
    ),
    clean_null_tokens=True,
)

INTERIOR_RING_EDGE = TableSpec(
    name="6_building_mounting_plane_polygon_interior_ring_edge",
    levels=(BUILDINGS, PLANES, INTERIOR_RINGS, INTERIOR_EDGES),
    columns=(
        ("polygon_interior_ring_edge_id", "edge.id"),
        ("mounting_plane_id", "plane.id"),
        *edge_columns("edge"),
    ),
    clean_null_tokens=True,
)

OBSTRUCTION_TABLE = TableSpec(
    name="7_site_model_obstruction",
    levels=(SITE_OBSTRUCTIONS,),
    columns=(
        ("site_model_obstruction_id", "obstruction.id"),
        ("roof_id", "root.id"),
        *vector_columns("center", "obstruction.center"),
        ("feature_name", "obstruction.featureName"),
        ("radius", "obstruction.radius"),
        ("shape_type", "obstruction.shapeType"),
    ),
)

OBSTRUCTION_RING_EDGE = TableSpec(
    name="8_site_model_obstruction_ring_edge",
    levels=(SITE_OBSTRUCTIONS, OBSTRUCTION_EDGES),
    columns=(
        ("obstruction_ring_edge_id", "edge.id"),
        ("site_model_obstruction_id", "obstruction.id"),
        *edge_columns("edge"),
        ("obstruction_ring_winding_direction", "obstruction.ring.windingDirection"),
    ),
)

#: The ingest's eight output tables, keyed by output folder name, in order.
TABLE_SET: dict[str, TableSpec] = {
    spec.name: spec
    for spec in (
        ROOF,
        MOUNTING_PLANE,
        PENETRATION_TABLE,
        PENETRATION_RING_EDGE,
        EXTERIOR_RING_EDGE,
        INTERIOR_RING_EDGE,
        OBSTRUCTION_TABLE,
        OBSTRUCTION_RING_EDGE,
    )
}

# --------------------------------------------------------------------------
# Keyed variants: ancestor ids and array positions, so rows join back
# --------------------------------------------------------------------------

MOUNTING_PLANE_KEYED = MOUNTING_PLANE.with_columns(
    "mounting_plane_keyed", prefix=(("building_index", "building_index"),)
)

PENETRATION_KEYED = PENETRATION_TABLE.with_columns(
    "penetration_keyed", prefix=(("roof_id", "root.id"),)
)

PENETRATION_RING_EDGE_KEYED = PENETRATION_RING_EDGE.with_columns(
    "penetration_ring_edge_keyed",
    prefix=(
        ("roof_id", "root.id"),
        ("mounting_plane_id", "plane.id"),
        ("edge_index", "edge_index"),
    ),
)

EXTERIOR_RING_EDGE_KEYED = EXTERIOR_RING_EDGE.with_columns(
    "exterior_ring_edge_keyed",
    prefix=(("roof_id", "root.id"), ("edge_index", "edge_index")),
)

INTERIOR_RING_EDGE_KEYED = INTERIOR_RING_EDGE.with_columns(
    "interior_ring_edge_keyed",
    prefix=(
        ("roof_id", "root.id"),
        ("ring_index", "ring_index"),
        ("edge_index", "edge_index"),
    ),
    suffix=(("polygon_interior_ring_winding_direction", "ring.windingDirection"),),
)

OBSTRUCTION_RING_EDGE_KEYED = OBSTRUCTION_RING_EDGE.with_columns(
    "obstruction_ring_edge_keyed",
    prefix=(("roof_id", "root.id"), ("edge_index", "edge_index")),
)

# --------------------------------------------------------------------------
# Parts of the document the ingest's tables leave out
# --------------------------------------------------------------------------

BUILDING_TABLE = TableSpec(
    name="building",
    levels=(BUILDINGS,),
    columns=(
        ("roof_id", "root.id"),
        ("building_index", "building_index"),
        ("is_primary_building", "building.isPrimaryBuilding"),
        ("total_roof_area", "building.totalRoofArea"),
        ("plane_count", "size:building.mountingPlanes"),
        ("outline_edge_count", "size:building.polygon.exteriorRing.edges"),
    ),
)

BUILDING_OUTLINE_EDGE = TableSpec(
    name="building_outline_edge",
    levels=(BUILDINGS, OUTLINE_EDGES),
    columns=(
        ("roof_id", "root.id"),
        ("building_index", "building_index"),
        ("outline_edge_id", "edge.id"),
        ("edge_index", "edge_index"),
        *edge_columns("edge"),
        ("outline_winding_direction", "building.polygon.exteriorRing.windingDirection"),
    ),
)

PLANE_OBSTRUCTION = TableSpec(
    name="plane_obstruction",
    levels=(BUILDINGS, PLANES, PLANE_OBSTRUCTIONS),
    columns=(
        ("roof_id", "root.id"),
        ("mounting_plane_id", "plane.id"),
        ("plane_obstruction_id", "obstruction.id"),
        ("feature_name", "obstruction.featureName"),
        ("shape_type", "obstruction.shapeType"),
        ("radius", "obstruction.radius"),
        *vector_columns("center", "obstruction.center"),
    ),
)

#: Placeholder texts that stand for a missing value, compared in lower case.
NULL_TOKENS = ("none", "null")

#: Declared primary keys of the flat tables (documented, never enforced).
DECLARED_KEYS: dict[str, tuple[str, ...]] = {
    "1_roof": ("roof_id",),
    "2_building_mounting_plane": ("mounting_plane_id", "roof_id"),
    "3_building_mounting_plane_penetration": ("penetration_id", "mounting_plane_id"),
    "6_building_mounting_plane_polygon_interior_ring_edge": (
        "polygon_interior_ring_edge_id",
    ),
    "7_site_model_obstruction": ("site_model_obstruction_id", "roof_id"),
}

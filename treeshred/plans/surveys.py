"""Reports for planning work on a roof: its survey history, edge lengths and shading."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from treeshred.functions.geometry import distance
from treeshred.operators.clean import null_token_to_null
from treeshred.operators.shred import TableSpec, shred
from treeshred.plans import roof_model as M
from treeshred.plans.analytics import current_rows, with_created_at

#: Metres in one unit of length, by its delivered name in lower case.
METRES = {"inch": 0.0254, "centimeter": 0.01}

SURVEY_PLANE = M.MOUNTING_PLANE.with_columns("survey_plane", prefix=(("created_at", "root.created_at"),))


def roof_survey_history(site_models: DataFrame) -> DataFrame:
    """Every survey of every roof with the period in which it was current.

    A survey is a distinct roof id and creation instant; documents without a readable
    instant are left out. valid_to is the start of the roof's next survey, null for the
    last. `planes` and `total_area` cover the distinct planes of the survey's documents.
    """
    dated = with_created_at(site_models).filter(F.col("created_at").isNotNull())
    planes = shred(dated, SURVEY_PLANE, M.NULL_TOKENS).select("roof_id", "created_at", F.lit(1).alias("plane"), "area")
    # A row without a plane stands for each document, so that surveys without planes stay.
    documents = dated.select(
        F.col("id").alias("roof_id"), "created_at", F.lit(0).alias("plane"), F.lit(None).cast("double").alias("area")
    )
    surveys = planes.unionByName(documents).groupBy("roof_id", "created_at").agg(
        F.sum("plane").alias("planes"), F.sum("area").alias("total_area")
    )
    of_roof = Window.partitionBy("roof_id").orderBy("created_at")
    return surveys.select(
        "roof_id",
        F.row_number().over(of_roof).cast("long").alias("survey_no"),
        F.col("created_at").alias("valid_from"),
        F.lead("created_at").over(of_roof).alias("valid_to"),
        "planes",
        "total_area",
    )


def roof_edge_takeoff(site_models: DataFrame) -> DataFrame:
    """Number and total length of each current roof's edges by edge condition.

    Edges between the same two points are one segment, such as the ridge between two
    planes; it takes the smallest condition that its edges name. Edges with a null
    coordinate are skipped. Lengths are null where the unit is not known.
    """
    planes = shred(
        current_rows(site_models),
        TableSpec(
            name="plane_rings",
            levels=(M.BUILDINGS, M.PLANES),
            columns=(
                ("roof_id", "root.id"),
                ("unit", "root.siteModel.units.length"),
                ("outer", "plane.polygon.exteriorRing"),
                ("holes", "plane.polygon.interiorRings"),
            ),
            distinct=False,
        ),
    )
    rings = F.concat(F.array("outer"), F.coalesce("holes", F.array()))
    edges = (
        planes.select("roof_id", "unit", F.explode(rings).alias("ring"))
        .select("roof_id", "unit", F.explode("ring.edges").alias("edge"))
        .select(
            "roof_id",
            "unit",
            F.col("edge.startPoint").alias("a"),
            F.col("edge.endPoint").alias("b"),
            null_token_to_null(F.col("edge.edgeCondition"), M.NULL_TOKENS).alias("edge_condition"),
        )
        .filter(distance(F.col("a"), F.col("b")).isNotNull())
    )
    metres = F.create_map(*[F.lit(x) for item in METRES.items() for x in item])[F.lower(F.trim("unit"))]
    return (
        edges.groupBy("roof_id", F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .agg(F.min("edge_condition").alias("edge_condition"), F.max(metres).alias("metres"))
        .groupBy("roof_id", "edge_condition")
        .agg(
            F.count(F.lit(1)).alias("segments"),
            F.sum(distance(F.col("a"), F.col("b")) * F.col("metres")).alias("total_length_m"),
        )
    )


def _seen_from(eye: Column, point: Column) -> tuple[Column, Column]:
    """Elevation above the horizontal and compass bearing of `point`, in degrees."""
    east, north, up = (point[axis] - eye[axis] for axis in ("x", "y", "z"))
    away = F.hypot(east, north)
    bearing = F.pmod(F.degrees(F.atan2(east, north)), F.lit(360.0))
    # A bearing just below zero can round up to a full turn.
    return F.degrees(F.atan2(up, away)), F.when(away > 0, F.when(bearing < 360, bearing).otherwise(0.0))


def plane_horizon_obstruction(site_models: DataFrame) -> DataFrame:
    """The site obstruction that rises highest above the horizon of each mounting plane.

    Seen from the plane's centroid; an obstruction's points are its centre and the start
    points of its ring's edges. Ties go to the smaller obstruction id, then the smaller
    direction. Planes that no obstruction overlooks, or without a centroid, give no row.
    """
    planes = shred(
        site_models,
        TableSpec(
            name="plane_views",
            levels=(M.BUILDINGS, M.PLANES),
            columns=(
                ("roof_id", "root.id"),
                ("mounting_plane_id", "plane.id"),
                ("eye", "plane.centroid"),
                ("obstructions", "root.siteModel.obstructions"),
            ),
            distinct=False,
        ),
    )

    def views(obstruction: Column) -> Column:
        corners = F.transform(obstruction["ring"]["edges"], lambda e: e["startPoint"])
        points = F.concat(F.array(obstruction["center"]), F.coalesce(corners, F.array()))

        def view(point: Column) -> Column:
            elevation, direction = _seen_from(F.col("eye"), point)
            return F.struct(
                (-elevation).alias("below"), obstruction["id"].alias("obstruction_id"), direction.alias("direction")
            )

        return F.filter(F.transform(points, view), lambda v: v["below"] < 0)

    highest = F.array_min(F.flatten(F.transform("obstructions", views)))
    return (
        planes.select("roof_id", "mounting_plane_id", highest.alias("view"))
        .filter(F.col("view").isNotNull())
        .select(
            "roof_id",
            "mounting_plane_id",
            "view.obstruction_id",
            (-F.col("view.below")).alias("elevation"),
            "view.direction",
        )
        .distinct()
    )

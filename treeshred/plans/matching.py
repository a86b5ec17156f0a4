"""Recognise one building in several roof documents, and take over documents of others.

Surveys of one building differ in ids, units, origin of coordinates and order of planes,
and their points are a few centimetres off. So documents are compared by the outline
points of their planes, in metres from the middle of the box around them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from treeshred.operators.linking import linked_components
from treeshred.plans.analytics import all_planes
from treeshred.plans.surveys import METRES
from treeshred.sinks.locations import written

AXES = ("x", "y", "z")
#: Sides of the box around a building, along these axes.
SIZES = ("width", "depth", "height")


def building_shapes(site_models: DataFrame) -> DataFrame:
    """(roof_id, width, depth, height, points): each document's distinct plane corners.

    Lengths are in metres, points relative to the middle of the box around them.
    Documents without a known unit or without points have no shape.
    """
    metres = F.create_map(*[F.lit(x) for item in METRES.items() for x in item])[F.lower(F.trim("siteModel.units.length"))]

    def corners(plane: Column) -> Column:
        return F.transform(plane["polygon"]["exteriorRing"]["edges"], lambda e: e["startPoint"])

    rings = F.transform(all_planes(F.col("siteModel")), lambda p: F.coalesce(corners(p), F.array()))
    complete = F.filter(F.flatten(rings), lambda p: (p["x"] + p["y"] + p["z"]).isNotNull())
    located = site_models.select(F.col("id").alias("roof_id"), metres.alias("metres"), F.array_distinct(complete).alias("raw"))
    located = located.where((F.size("raw") > 0) & F.col("metres").isNotNull())
    boxed = located.select(
        "*",
        *[F.array_min(F.col("raw")[axis]).alias(f"least_{axis}") for axis in AXES],
        *[F.array_max(F.col("raw")[axis]).alias(f"most_{axis}") for axis in AXES],
    )

    def from_middle(point: Column) -> Column:
        middles = {a: (F.col(f"least_{a}") + F.col(f"most_{a}")) / 2 for a in AXES}
        return F.struct(*[((point[a] - middle) * F.col("metres")).alias(a) for a, middle in middles.items()])

    sizes = [
        ((F.col(f"most_{a}") - F.col(f"least_{a}")) * F.col("metres")).alias(name)
        for a, name in zip(AXES, SIZES, strict=True)
    ]
    return boxed.select("roof_id", *sizes, F.array_sort(F.transform("raw", from_middle)).alias("points"))


def _covers(points: str, others: str, tolerance: float) -> Column:
    """Whether each of `points` has one of `others` within `tolerance`."""

    def near(p: Column, q: Column) -> Column:
        return sum(((p[a] - q[a]) * (p[a] - q[a]) for a in AXES), F.lit(0.0)) <= tolerance**2

    return F.forall(points, lambda p: F.exists(others, lambda q: near(p, q)))


def same_building_links(shapes: DataFrame, tolerance: float) -> DataFrame:
    """(a, b): roof ids whose shapes agree, enough of them to connect all that do.

    Shapes are compared within a grid over the size of their boxes. In a first step only
    the smallest id of each cell is compared with the shapes around it, which connects the
    many surveys of one design; then shapes that are still apart are compared in pairs.
    """
    width = 2 * tolerance  # boxes of matching shapes differ by no more
    cells = [F.floor(F.col(size) / width).alias(f"{size}_cell") for size in SIZES]
    names = [f"{size}_cell" for size in SIZES]
    placed = written(shapes.select("*", *cells), "building-shapes")
    beside = placed.select(F.col("roof_id").alias("other_id"), F.col("points").alias("other_points"), *names)
    for name in names:
        beside = beside.withColumn(name, F.explode(F.array(*[F.col(name) + step for step in (-1, 0, 1)])))
    agree = _covers("points", "other_points", tolerance) & _covers("other_points", "points", tolerance)

    def compared(left: DataFrame, right: DataFrame) -> DataFrame:
        pairs = left.join(right, names).where(F.col("roof_id") != F.col("other_id")).where(agree)
        return pairs.select(F.least("roof_id", "other_id").alias("a"), F.greatest("roof_id", "other_id").alias("b")).distinct()

    first = placed.groupBy(*names).agg(F.min("roof_id").alias("roof_id"))
    leaders = placed.join(first, [*names, "roof_id"], "left_semi")
    found = written(compared(leaders, beside), "building-links")
    groups = written(linked_components(found), "building-groups")

    def grouped(shapes: DataFrame, node: str, group: str) -> DataFrame:
        own = groups.select(F.col("node").alias(node), F.col("component_id").alias(group))
        return shapes.join(own, node, "left").withColumn(group, F.coalesce(group, node))

    left, right = grouped(placed, "roof_id", "group"), grouped(beside, "other_id", "other_group")
    # Each pair meets twice, once from either side.
    pairs = left.join(right, names).where(F.col("group") < F.col("other_group")).where(agree)
    more = pairs.select(F.least("roof_id", "other_id").alias("a"), F.greatest("roof_id", "other_id").alias("b"))
    return found.union(more.distinct())


def near_duplicate_roofs(*site_models: DataFrame, tolerance: float = 0.2) -> DataFrame:
    """(roof_id, group_id, group_size): roofs that show the same building as another roof id.

    Two documents match if each corner of one has a corner of the other within `tolerance`
    metres, once the middles of their boxes lie on each other. group_id is the smallest id
    that a chain of matches leads to. Turned or mirrored buildings don't match.
    """
    shapes = reduce(DataFrame.union, map(building_shapes, site_models)).where("roof_id is not null").distinct()
    found = linked_components(same_building_links(shapes, tolerance)).toDF("roof_id", "group_id")
    groups = written(found.union(found.select("group_id", "group_id").distinct()), "same-buildings")
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "group_id").select("roof_id", "group_id", "group_size")


def documents_to_take_over(held: DataFrame, offered: DataFrame, tolerance: float = 0.2) -> DataFrame:
    """The rows of `offered` whose building `held` lacks.

    Left out are ids that `held` has, buildings that it has under another id, and all but
    the smallest id of a building that is offered under several.
    """
    held_ids = held.select("id").distinct()
    groups = written(near_duplicate_roofs(held, offered, tolerance=tolerance), "same-buildings")
    known = groups.join(held_ids, groups["roof_id"] == held_ids["id"], "left_semi").select("group_id").distinct()
    left_out = groups.where("roof_id <> group_id").select("roof_id").union(
        groups.join(known, "group_id", "left_semi").select("roof_id")
    )
    return offered.join(held_ids, "id", "left_anti").join(
        left_out.distinct(), offered["id"] == left_out["roof_id"], "left_anti"
    )

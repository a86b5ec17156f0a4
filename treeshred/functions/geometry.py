"""Geometry of polygon rings stored as arrays of edges, as column expressions.

Rings are `array<struct<startPoint, endPoint, ...>>` with points
`struct<x, y, z>`. The functions use higher-order array functions, so they
run per row inside generated code, with no explode and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def distance(a: Column, b: Column) -> Column:
    """Euclidean distance of two points; null if any coordinate is null."""
    return F.sqrt(
        (a["x"] - b["x"]) ** 2 + (a["y"] - b["y"]) ** 2 + (a["z"] - b["z"]) ** 2
    )


def closure_gaps(edges: Column) -> Column:
    """Per edge i, the distance from its end to the start of edge i+1 (wrapping)."""
    n = F.size(edges)
    return F.transform(
        F.sequence(F.lit(0), n - 1),
        lambda i: distance(
            F.element_at(edges, i + 1)["endPoint"],
            F.element_at(edges, F.pmod(i + 1, n) + 1)["startPoint"],
        ),
    )


def ring_area(edges: Column) -> Column:
    """Area of the planar 3-D polygon through the edges' start points, in order.

    Newell's method: half the length of the sum of cross products of
    consecutive vertices. Null for fewer than three edges or a null point.
    """
    n = F.size(edges)

    def vertex(i):
        return F.element_at(edges, F.pmod(i, n) + 1)["startPoint"]

    def cross(i):
        p, q = vertex(i), vertex(i + 1)
        return F.struct(
            (p["y"] * q["z"] - p["z"] * q["y"]).alias("x"),
            (p["z"] * q["x"] - p["x"] * q["z"]).alias("y"),
            (p["x"] * q["y"] - p["y"] * q["x"]).alias("z"),
        )

    zero = F.struct(
        F.lit(0.0).alias("x"), F.lit(0.0).alias("y"), F.lit(0.0).alias("z")
    )
    total = F.aggregate(
        F.transform(F.sequence(F.lit(0), n - 1), cross),
        zero,
        lambda acc, c: F.struct(
            (acc["x"] + c["x"]).alias("x"),
            (acc["y"] + c["y"]).alias("y"),
            (acc["z"] + c["z"]).alias("z"),
        ),
    )
    area = F.sqrt(total["x"] ** 2 + total["y"] ** 2 + total["z"] ** 2) / 2
    return F.when(edges.isNotNull() & (n >= 3), area)


def length_to_area_factor(length_unit: Column, area_unit: Column) -> Column:
    """Divisor from square `length_unit` to square `area_unit`, null if unknown.

    Units compare without case or surrounding spaces.
    """
    length = F.lower(F.trim(length_unit))
    area = F.lower(F.trim(area_unit))
    return (
        F.when((length == "inch") & (area == "foot"), F.lit(144.0))
        .when((length == "centimeter") & (area == "meter"), F.lit(10000.0))
        .when(length == area, F.lit(1.0))
    )


def compass_sector(azimuth: Column) -> Column:
    """The 45-degree compass sector ('N', 'NE', ... 'NW') an azimuth points to."""
    names = F.array(*[F.lit(s) for s in ("N", "NE", "E", "SE", "S", "SW", "W", "NW")])
    index = F.pmod(F.floor((F.pmod(azimuth, F.lit(360.0)) + 22.5) / 45.0), F.lit(8))
    return F.when(azimuth.isNotNull(), F.element_at(names, index.cast("int") + 1))

"""Shredding, cleaning, ranking, components, timestamps and geometry on small made-up rows."""

from __future__ import annotations

import datetime
import math
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from treeshred.functions.geometry import closure_gaps, compass_sector, ring_area
from treeshred.functions.timestamps import parse_iso_utc
from treeshred.operators.clean import null_sentinels
from treeshred.operators.linking import linked_components
from treeshred.operators.ranking import row_number_within
from treeshred.operators.shred import Level, TableSpec, prune_schema, required_paths, shred

SCHEMA = "id bigint, items array<struct<k:bigint, tags:array<struct<t:string, w:double>>, extra:string>>"

SPEC = TableSpec(
    name="tags",
    levels=(Level("root.items", "item", position="item_index"), Level("item.tags", "tag")),
    columns=(
        ("id", "root.id"),
        ("item_index", "item_index"),
        ("k", "item.k"),
        ("t", "tag.t"),
        ("w", "tag.w"),
    ),
    clean_null_tokens=True,
)


def _rows(spark):
    data = [
        (1, [(10, [("a", 1.0), ("None", 2.0)], "x"), (11, None, "y"), (12, [], "z")]),
        (1, [(10, [("a", 1.0), ("None", 2.0)], "x")]),
        (2, None),
        (3, []),
        (4, [(None, [(" none", None), ("NULL", None)], None)]),
    ]
    return spark.createDataFrame(data, SCHEMA)


def test_shred_explodes_cleans_and_deduplicates(spark):
    got = sorted(shred(_rows(spark), SPEC).collect(), key=lambda r: (r.id, r.t or ""))
    assert [tuple(r) for r in got] == [
        (1, 0, 10, None, 2.0),
        (1, 0, 10, "a", 1.0),
        (4, 0, None, None, None),
        (4, 0, None, " none", None),
    ]


def test_required_schema_reads_only_used_fields(spark):
    pruned = prune_schema(_rows(spark).schema, required_paths(SPEC))
    assert "extra" not in pruned.simpleString()
    assert pruned.simpleString() == (
        "struct<id:bigint,items:array<struct<k:bigint,tags:array<struct<t:string,w:double>>>>>"
    )


def test_null_sentinels_is_idempotent(spark):
    df = spark.createDataFrame([("None",), ("nULl",), (" none",), ("",), (None,), ("x",)], "s string")
    once = null_sentinels(df)
    assert [r.s for r in once.collect()] == [None, None, " none", "", None, "x"]
    assert once.collect() == null_sentinels(once).collect()


def test_row_numbers_match_window_on_a_hot_group(spark):
    rng = random.Random(3)
    rows = [(0 if rng.random() < 0.6 else rng.randint(1, 20), rng.random(), i) for i in range(3000)]
    rows += [(None, 0.5, 5000 + i) for i in range(5)]
    df = spark.createDataFrame(rows, "g int, v double, u int")
    order = [F.col("v").desc(), F.col("u")]
    got = {(r.g, r.u): r.rn for r in row_number_within(df, ["g"], order, "rn", partitions=7).collect()}
    window = Window.partitionBy("g").orderBy(*order)
    want = {(r.g, r.u): r.rn for r in df.withColumn("rn", F.row_number().over(window)).collect()}
    assert got == want


def test_connected_components(spark):
    from treeshred.operators.components import connected_components

    nodes = spark.createDataFrame([("d", n) for n in [1, 2, 3, 4, 5]] + [("e", 1)], "doc string, node bigint")
    links = spark.createDataFrame([("d", 2, 1), ("d", 3, 2), ("d", 4, 5)], "doc string, link_a bigint, link_b bigint")
    got = {(r.doc, r.node): (r.component_id, r.component_size) for r in connected_components(nodes, links, ["doc"]).collect()}
    assert got == {
        ("d", 1): (1, 3), ("d", 2): (1, 3), ("d", 3): (1, 3),
        ("d", 4): (4, 2), ("d", 5): (4, 2), ("e", 1): (1, 1),
    }


def test_iso_timestamps(spark):
    texts = [
        "2021-03-04T05:06:07Z",
        "2021-03-04 05:06:07",
        "2021-03-04T05:06:07.5+01:00",
        "2021-03-04T05:06:07.123456-02:30",
        " 2021-03-04T05:06:07Z",
        "2021-02-30T00:00:00Z",
        "2021-03-04T05:06:07.1234567Z",
        None,
    ]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.c for r in df.select(parse_iso_utc(F.col("t")).alias("c")).collect()]
    assert got == [
        datetime.datetime(2021, 3, 4, 5, 6, 7),
        datetime.datetime(2021, 3, 4, 5, 6, 7),
        datetime.datetime(2021, 3, 4, 4, 6, 7, 500000),
        datetime.datetime(2021, 3, 4, 7, 36, 7, 123456),
        None,
        None,
        None,
        None,
    ]


def test_ring_geometry(spark):
    # A 2 x 3 rectangle tilted 30 degrees about the x axis, with one broken corner.
    c, s = math.cos(math.pi / 6), math.sin(math.pi / 6)
    pts = [(0.0, 0.0, 0.0), (2.0, 0.0, 0.0), (2.0, 3 * c, 3 * s), (0.0, 3 * c, 3 * s)]
    edges = [(pts[i], pts[(i + 1) % 4]) for i in range(4)]
    broken = list(edges)
    broken[1] = (pts[1], (2.0, 3 * c, 3 * s + 0.5))
    df = spark.createDataFrame(
        [(edges,), (broken,), (edges[:2],)],
        "e array<struct<startPoint:struct<x:double,y:double,z:double>,endPoint:struct<x:double,y:double,z:double>>>",
    )
    got = df.select(ring_area(F.col("e")).alias("a"), F.array_max(closure_gaps(F.col("e"))).alias("g")).collect()
    assert math.isclose(got[0].a, 6.0) and math.isclose(got[0].g, 0.0, abs_tol=1e-12)
    assert math.isclose(got[1].g, 0.5)
    assert got[2].a is None


def test_compass_sectors(spark):
    angles = [0.0, 22.4, 22.5, 359.9, 337.5, -45.0, 405.0, None]
    df = spark.createDataFrame([(a,) for a in angles], "a double")
    got = [r.s for r in df.select(compass_sector(F.col("a")).alias("s")).collect()]
    assert got == ["N", "N", "NE", "N", "N", "NW", "NE", None]


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(1000, 1001)], "a long, b long").repartition(8)
    found = {r.node: r.component_id for r in linked_components(edges).collect()}
    assert found == {i: 0 for i in range(1, 301)} | {1001: 1000}

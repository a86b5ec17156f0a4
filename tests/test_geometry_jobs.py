"""Large texts, exact ids and pruned scans."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from treeshred import jobs
from treeshred.functions.json_text import is_json_by_tokens, json_status
from treeshred.operators.components import connected_components


def test_components_keep_ids_beyond_double_precision(spark):
    big = 2**53 + 1
    nodes = spark.createDataFrame([("d", big), ("d", big + 1), ("d", None), (None, big)], "doc string, node bigint")
    links = spark.createDataFrame([("d", big + 1, big), ("d", None, big)], "doc string, link_a bigint, link_b bigint")
    got = {(r.doc, r.node): (r.component_id, r.component_size) for r in connected_components(nodes, links, ["doc"]).collect()}
    assert got == {("d", big): (big, 2), ("d", big + 1): (big, 2), ("d", None): (None, 1), (None, big): (big, 1)}


def test_valid_json_by_tokens(spark):
    # Made-up texts, some deliberately corrupted.
    valid = ['{"a": [1, {"b": "it\'s \\"so\\" \\\\"}]}', ' {} ', '{"a": "]"}']
    broken = ["{'a': 1}", '{"a": 1} x', '{"a": 1}, 2] x', '{"a": "x\ny"}', '{"a": 01}', '{"a": NaN}', '{"a"', "", '{"a":1}"']
    rows = spark.createDataFrame([(t,) for t in valid + broken], "t string")
    got = {r.t: r.ok for r in rows.select("t", is_json_by_tokens(F.col("t")).alias("ok")).collect()}
    assert got == {t: t in valid for t in valid + broken}


def test_valid_document_too_large_for_a_variant(spark):
    # 20 strings of 7 MB, so 140 MB; the second text lacks the closing bracket of its array.
    strings = F.expr("""repeat(concat('"', repeat('x', 7000000 + cast(id as int)), '", '), 20)""")
    end = F.when(F.col("id") == 0, "0]}").otherwise("0}")
    texts = spark.range(0, 2, 1, 1).select("id", F.concat(F.lit('{"a": ['), strings, end).alias("t"))
    got = {r.id: r.s for r in texts.select("id", json_status(F.col("t")).alias("s")).collect()}
    assert got == {0: "object", 1: "malformed"}


@pytest.mark.parametrize(
    "job, unread",
    [
        (jobs.latest_roof_version, "polygon"),
        (jobs.document_summary, "startPoint"),
        (jobs.plane_area_check, "centroid"),
        (jobs.ring_closure_check, "bearingVector"),
        (jobs.total_roof_area_check, "polygon"),
        (jobs.flatten_struct, "mountingPlanes"),
        (jobs.current_mounting_planes, "polygon"),
        (jobs.version_plane_diff, "polygon"),
        (jobs.penetration_obstruction_orphans, "edges"),
        (jobs.shared_edge_adjacency, "penetrations"),
    ],
)
def test_scans_read_only_the_needed_fields(spark, sf001, job, unread):
    plan = job(spark, sf001)._jdf.queryExecution().executedPlan()
    schemas = [line for line in plan.toString().splitlines() if "ReadSchema" in line]
    scans = plan.collectLeaves()
    read = [scans.apply(i).schema().catalogString() for i in range(scans.size())] if not schemas else schemas
    assert read and not any(unread in schema for schema in read)

"""Survey history, edge take-off and horizon obstructions against plain Python."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from tests.compare import rows_of, same_rows
from treeshred import jobs


@pytest.fixture(scope="module", params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def _planes(row):
    for building in (row.siteModel and row.siteModel.buildings) or []:
        yield from (building and building.mountingPlanes) or []


def _point(p):
    return None if p is None or None in (p.x, p.y, p.z) else (p.x, p.y, p.z)


def _all_rows(spark, folder):
    return spark.read.parquet(f"{folder}/site_models.parquet").collect()


def test_survey_history(spark, folder):
    created = defaultdict(set)
    for r in jobs.parse_date_created(spark, folder).collect():
        if r.created_at:
            created[r.id].add(r.created_at)
    got = jobs.roof_survey_history(spark, folder).orderBy("roof_id", "survey_no").collect()
    want = [
        (roof, n + 1, at, times[n + 1] if n + 1 < len(times) else None)
        for roof, found in sorted(created.items())
        for times in [sorted(found)]
        for n, at in enumerate(times)
    ]
    assert [tuple(r)[:4] for r in got] == want
    # Planes of roofs surveyed once are those of the flat table.
    once = {roof for roof, found in created.items() if len(found) == 1}
    dated = {r.id for r in jobs.parse_date_created(spark, folder).collect() if r.created_at is None}
    counts = defaultdict(int)
    for r in jobs.mounting_plane(spark, folder).collect():
        counts[r.roof_id] += 1
    assert all(r.planes == counts[r.roof_id] for r in got if r.roof_id in once - dated)


def test_edge_takeoff(spark, folder):
    current = {(r.roof_id, r.source_file_name, r.version, r.dateCreated) for r in jobs.latest_roof_version(spark, folder).collect()}
    segments, units = defaultdict(set), {}
    for r in _all_rows(spark, folder):
        if (r.id, r.source_file_name, r.version, r.dateCreated) not in current:
            continue
        unit = r.siteModel and r.siteModel.units and r.siteModel.units.length
        units[r.id] = {"inch": 0.0254, "centimeter": 0.01}.get((unit or "").strip(" ").lower())
        for plane in _planes(r):
            rings = plane.polygon and [plane.polygon.exteriorRing, *(plane.polygon.interiorRings or [])]
            for edge in [e for ring in rings or [] if ring for e in ring.edges or []]:
                ends = _point(edge.startPoint), _point(edge.endPoint)
                if None not in ends:
                    text = edge.edgeCondition
                    segments[r.id, tuple(sorted(ends))].add(None if text is None or text.lower() in ("none", "null") else text)
    want = defaultdict(list)
    for (roof, ends), texts in segments.items():
        want[roof, min((t for t in texts if t is not None), default=None)].append(math.dist(*ends))
    want = [(*key, len(found), units[key[0]] and sum(found) * units[key[0]]) for key, found in want.items()]
    assert same_rows(rows_of(jobs.roof_edge_takeoff(spark, folder)), want) is None


def test_horizon_obstruction(spark, folder):
    want = set()
    for r in _all_rows(spark, folder):
        for plane in _planes(r):
            eye, seen = _point(plane.centroid), []
            for o in r.siteModel.obstructions or []:
                for point in [o.center, *(e.startPoint for e in (o.ring and o.ring.edges) or [])]:
                    if eye and _point(point):
                        x, y, z = (a - b for a, b in zip(_point(point), eye, strict=True))
                        turn = math.degrees(math.atan2(x, y)) % 360 if x or y else None
                        seen.append((-math.degrees(math.atan2(z, math.hypot(x, y))), o.id, turn))
            if seen and min(seen)[0] < 0:
                below, obstruction, turn = min(seen)
                want.add((r.id, plane.id, obstruction, -below, turn))
    assert want
    assert same_rows(rows_of(jobs.plane_horizon_obstruction(spark, folder)), list(want)) is None

-- Plane pairs of one document row sharing an outer-ring edge.
WITH r AS (SELECT row_number() OVER () AS rid, * FROM site_models),
seg AS (SELECT DISTINCT r.rid, r.id AS roof_id, pl.id AS plane_id,
               least(e.startPoint, e.endPoint) AS a, greatest(e.startPoint, e.endPoint) AS b
        FROM r, unnest(r.siteModel.buildings) AS t1(bld), unnest(bld.mountingPlanes) AS t2(pl), unnest(pl.polygon.exteriorRing.edges) AS te(e)
        WHERE pl.id IS NOT NULL AND e.startPoint.x IS NOT NULL AND e.startPoint.y IS NOT NULL AND e.startPoint.z IS NOT NULL
          AND e.endPoint.x IS NOT NULL AND e.endPoint.y IS NOT NULL AND e.endPoint.z IS NOT NULL),
per_row AS (SELECT x.rid, x.roof_id, x.plane_id AS plane_a, y.plane_id AS plane_b, count(*) AS n
            FROM seg x JOIN seg y ON x.rid = y.rid AND x.a = y.a AND x.b = y.b AND x.plane_id < y.plane_id
            GROUP BY ALL)
SELECT roof_id, plane_a, plane_b, max(n) AS shared_edges FROM per_row GROUP BY ALL

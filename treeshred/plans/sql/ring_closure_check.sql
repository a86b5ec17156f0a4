-- Planes whose outer ring does not close.
WITH g AS (
  SELECT s.id AS roof_id, pl.id AS mounting_plane_id, len(pl.polygon.exteriorRing.edges) AS n,
         list_transform(range(1, len(pl.polygon.exteriorRing.edges) + 1), lambda i:
           sqrt(power(pl.polygon.exteriorRing.edges[i].endPoint.x - pl.polygon.exteriorRing.edges[i % len(pl.polygon.exteriorRing.edges) + 1].startPoint.x, 2)
              + power(pl.polygon.exteriorRing.edges[i].endPoint.y - pl.polygon.exteriorRing.edges[i % len(pl.polygon.exteriorRing.edges) + 1].startPoint.y, 2)
              + power(pl.polygon.exteriorRing.edges[i].endPoint.z - pl.polygon.exteriorRing.edges[i % len(pl.polygon.exteriorRing.edges) + 1].startPoint.z, 2))) AS gaps
  FROM site_models s, LATERAL (SELECT unnest(s.siteModel.buildings) AS bld, generate_subscripts(s.siteModel.buildings, 1) - 1 AS building_index) tb, unnest(tb.bld.mountingPlanes) AS tp(pl)
  WHERE len(pl.polygon.exteriorRing.edges) > 0)
SELECT DISTINCT roof_id, mounting_plane_id, CAST(n AS BIGINT) AS edge_count, list_max(list_filter(gaps, lambda x: x IS NOT NULL)) AS max_gap
FROM g WHERE list_max(list_filter(gaps, lambda x: x IS NOT NULL)) > 0.001

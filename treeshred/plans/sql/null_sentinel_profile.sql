-- Placeholder spellings in outer-ring edge text columns.
WITH e AS (SELECT e.edgeCondition, e.sidingMaterial, e.bearingVector, pl.polygon.exteriorRing.windingDirection AS windingDirection
           FROM site_models s, LATERAL (SELECT unnest(s.siteModel.buildings) AS bld, generate_subscripts(s.siteModel.buildings, 1) - 1 AS building_index) tb, unnest(tb.bld.mountingPlanes) AS tp(pl), unnest(pl.polygon.exteriorRing.edges) AS te(e)),
v AS (SELECT 'edgeCondition' AS column_name, edgeCondition AS token FROM e
      UNION ALL SELECT 'sidingMaterial', sidingMaterial FROM e
      UNION ALL SELECT 'bearingVector', bearingVector FROM e
      UNION ALL SELECT 'windingDirection', windingDirection FROM e)
SELECT column_name, token, count(*) AS occurrences FROM v WHERE lower(token) IN ('none', 'null') GROUP BY ALL

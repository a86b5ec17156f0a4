-- Penetrations pointing at a site obstruction id the document lacks.
SELECT DISTINCT s.id AS roof_id, pl.id AS mounting_plane_id, pe.id AS penetration_id, pe.obstructionId AS obstruction_id
FROM site_models s, LATERAL (SELECT unnest(s.siteModel.buildings) AS bld, generate_subscripts(s.siteModel.buildings, 1) - 1 AS building_index) tb, unnest(tb.bld.mountingPlanes) AS tp(pl), unnest(pl.penetrations) AS tq(pe)
WHERE pe.obstructionId IS NOT NULL
  AND NOT coalesce(list_contains(list_transform(s.siteModel.obstructions, lambda o: o.id), pe.obstructionId), false)

-- Distinct penetrations; no roof id.
SELECT DISTINCT pe.id AS penetration_id, pl.id AS mounting_plane_id, pe.obstructionId AS obstruction_id,
       pe.ring.windingDirection AS penetration_ring_winding_direction
FROM site_models s, LATERAL (SELECT unnest(s.siteModel.buildings) AS bld, generate_subscripts(s.siteModel.buildings, 1) - 1 AS building_index) tb, unnest(tb.bld.mountingPlanes) AS tp(pl), unnest(pl.penetrations) AS tq(pe)

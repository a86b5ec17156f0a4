-- Distinct obstructions recorded on planes.
SELECT DISTINCT s.id AS roof_id, pl.id AS mounting_plane_id, o.id AS plane_obstruction_id,
       o.featureName AS feature_name, o.shapeType AS shape_type, o.radius, o.center.x AS center_x, o.center.y AS center_y, o.center.z AS center_z
FROM site_models s, LATERAL (SELECT unnest(s.siteModel.buildings) AS bld, generate_subscripts(s.siteModel.buildings, 1) - 1 AS building_index) tb, unnest(tb.bld.mountingPlanes) AS tp(pl), unnest(pl.obstructions) AS t(o)

-- Distinct site-level obstructions.
SELECT DISTINCT o.id AS site_model_obstruction_id, s.id AS roof_id,
       o.center.x AS center_x, o.center.y AS center_y, o.center.z AS center_z, o.featureName AS feature_name, o.radius, o.shapeType AS shape_type
FROM site_models s, unnest(s.siteModel.obstructions) AS t(o)

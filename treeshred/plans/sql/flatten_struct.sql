-- Scalar leaves of the site model, one row per document row.
SELECT s.id, s.siteModel.units.length AS site_model_units_length, s.siteModel.units.angle AS site_model_units_angle,
       s.siteModel.units.area AS site_model_units_area,
       s.siteModel.northVector.x AS site_model_north_vector_x, s.siteModel.northVector.y AS site_model_north_vector_y, s.siteModel.northVector.z AS site_model_north_vector_z,
       s.siteModel.headingVector.x AS site_model_heading_vector_x, s.siteModel.headingVector.y AS site_model_heading_vector_y, s.siteModel.headingVector.z AS site_model_heading_vector_z,
       s.siteModel.version AS site_model_version,
       CAST(len(s.siteModel.buildings) AS BIGINT) AS building_count,
       CAST(len(s.siteModel.obstructions) AS BIGINT) AS site_obstruction_count
FROM site_models s

-- One row per document row; nothing de-duplicated.
SELECT s.id AS roof_id, s.externalSiteModelSourceId, s.installationId, s.version, s.dateCreated,
       s.siteModel.headingVector.x AS site_model_heading_vector_x, s.siteModel.headingVector.y AS site_model_heading_vector_y, s.siteModel.headingVector.z AS site_model_heading_vector_z,
       s.siteModel.northVector.x AS site_model_north_vector_x, s.siteModel.northVector.y AS site_model_north_vector_y, s.siteModel.northVector.z AS site_model_north_vector_z,
       s.siteModel.units.angle AS site_model_unit_angle,
       s.siteModel.units.area AS site_model_unit_area,
       s.siteModel.units.length AS site_model_unit_length
FROM site_models s

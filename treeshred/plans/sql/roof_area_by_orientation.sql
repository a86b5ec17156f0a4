-- Plane area per roof and compass sector.
SELECT roof_id, sector, count(*) AS planes, sum(area) AS total_area
FROM (SELECT *, CASE WHEN azimuth_angle IS NULL THEN NULL ELSE
        ['N','NE','E','SE','S','SW','W','NW'][CAST(floor((((azimuth_angle % 360) + 360) % 360 + 22.5) / 45) AS BIGINT) % 8 + 1] END AS sector
      FROM (SELECT DISTINCT pl.id AS mounting_plane_id, s.id AS roof_id, pl.area, pl.azimuthAngle AS azimuth_angle,
       pl.azimuthVector.x AS azimuth_vector_x, pl.azimuthVector.y AS azimuth_vector_y, pl.azimuthVector.z AS azimuth_vector_z,
       pl.centroid.x AS centroid_x, pl.centroid.y AS centroid_y, pl.centroid.z AS centroid_z,
       pl.coordinateSystem.xAxis.x AS coordinate_system_xaxis_x, pl.coordinateSystem.xAxis.y AS coordinate_system_xaxis_y, pl.coordinateSystem.xAxis.z AS coordinate_system_xaxis_z,
       pl.coordinateSystem.yAxis.x AS coordinate_system_yaxis_x, pl.coordinateSystem.yAxis.y AS coordinate_system_yaxis_y, pl.coordinateSystem.yAxis.z AS coordinate_system_yaxis_z,
       pl.coordinateSystem.zAxis.x AS coordinate_system_zaxis_x, pl.coordinateSystem.zAxis.y AS coordinate_system_zaxis_y, pl.coordinateSystem.zAxis.z AS coordinate_system_zaxis_z,
       pl.pitchAngle AS pitch_angle, pl.roofMaterialType AS roof_material_type FROM site_models s, LATERAL (SELECT unnest(s.siteModel.buildings) AS bld, generate_subscripts(s.siteModel.buildings, 1) - 1 AS building_index) tb, unnest(tb.bld.mountingPlanes) AS tp(pl)) p) q
GROUP BY roof_id, sector

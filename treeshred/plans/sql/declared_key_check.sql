-- Row, key and null-key counts of the flat tables' declared keys.
WITH t1 AS (SELECT s.id AS roof_id FROM site_models s),
t2 AS (SELECT DISTINCT pl.id AS mounting_plane_id, s.id AS roof_id, pl.area, pl.azimuthAngle AS azimuth_angle,
       pl.azimuthVector.x AS azimuth_vector_x, pl.azimuthVector.y AS azimuth_vector_y, pl.azimuthVector.z AS azimuth_vector_z,
       pl.centroid.x AS centroid_x, pl.centroid.y AS centroid_y, pl.centroid.z AS centroid_z,
       pl.coordinateSystem.xAxis.x AS coordinate_system_xaxis_x, pl.coordinateSystem.xAxis.y AS coordinate_system_xaxis_y, pl.coordinateSystem.xAxis.z AS coordinate_system_xaxis_z,
       pl.coordinateSystem.yAxis.x AS coordinate_system_yaxis_x, pl.coordinateSystem.yAxis.y AS coordinate_system_yaxis_y, pl.coordinateSystem.yAxis.z AS coordinate_system_yaxis_z,
       pl.coordinateSystem.zAxis.x AS coordinate_system_zaxis_x, pl.coordinateSystem.zAxis.y AS coordinate_system_zaxis_y, pl.coordinateSystem.zAxis.z AS coordinate_system_zaxis_z,
       pl.pitchAngle AS pitch_angle, pl.roofMaterialType AS roof_material_type FROM site_models s, LATERAL (SELECT unnest(s.siteModel.buildings) AS bld, generate_subscripts(s.siteModel.buildings, 1) - 1 AS building_index) tb, unnest(tb.bld.mountingPlanes) AS tp(pl)),
t3 AS (SELECT DISTINCT pe.id AS penetration_id, pl.id AS mounting_plane_id, pe.obstructionId AS obstruction_id,
              pe.ring.windingDirection AS w FROM site_models s, LATERAL (SELECT unnest(s.siteModel.buildings) AS bld, generate_subscripts(s.siteModel.buildings, 1) - 1 AS building_index) tb, unnest(tb.bld.mountingPlanes) AS tp(pl), unnest(pl.penetrations) AS tq(pe)),
t6 AS (SELECT DISTINCT e.id AS polygon_interior_ring_edge_id, pl.id AS mounting_plane_id, e.angleBetweenBearingVectorAndRightVector AS angle_between_bearing_vector_and_right_vector,
       e.angleBetweenBearingVectorAndUpVector AS angle_between_bearing_vector_and_up_vector,
       CASE WHEN lower(e.bearingVector) IN ('none', 'null') THEN NULL ELSE e.bearingVector END AS bearing_vector,
       CASE WHEN lower(e.edgeCondition) IN ('none', 'null') THEN NULL ELSE e.edgeCondition END AS edge_condition,
       e.endPoint.x AS end_point_x, e.endPoint.y AS end_point_y, e.endPoint.z AS end_point_z,
       CASE WHEN lower(e.sidingMaterial) IN ('none', 'null') THEN NULL ELSE e.sidingMaterial END AS siding_material,
       e.startPoint.x AS start_point_x, e.startPoint.y AS start_point_y, e.startPoint.z AS start_point_z
       FROM site_models s, LATERAL (SELECT unnest(s.siteModel.buildings) AS bld, generate_subscripts(s.siteModel.buildings, 1) - 1 AS building_index) tb, unnest(tb.bld.mountingPlanes) AS tp(pl), unnest(pl.polygon.interiorRings) AS tr(r), unnest(r.edges) AS te(e)),
t7 AS (SELECT DISTINCT o.id AS site_model_obstruction_id, s.id AS roof_id, o.center.x AS center_x, o.center.y AS center_y, o.center.z AS center_z, o.featureName, o.radius, o.shapeType
       FROM site_models s, unnest(s.siteModel.obstructions) AS t(o)),
k AS (
  SELECT '1_roof' AS table_name, 'roof_id' AS key_columns, count(*) AS n, bool_or(roof_id IS NULL) AS has_null FROM t1 GROUP BY roof_id
  UNION ALL SELECT '2_building_mounting_plane', 'mounting_plane_id,roof_id', count(*), bool_or(mounting_plane_id IS NULL OR roof_id IS NULL) FROM t2 GROUP BY mounting_plane_id, roof_id
  UNION ALL SELECT '3_building_mounting_plane_penetration', 'penetration_id,mounting_plane_id', count(*), bool_or(penetration_id IS NULL OR mounting_plane_id IS NULL) FROM t3 GROUP BY penetration_id, mounting_plane_id
  UNION ALL SELECT '6_building_mounting_plane_polygon_interior_ring_edge', 'polygon_interior_ring_edge_id', count(*), bool_or(polygon_interior_ring_edge_id IS NULL) FROM t6 GROUP BY polygon_interior_ring_edge_id
  UNION ALL SELECT '7_site_model_obstruction', 'site_model_obstruction_id,roof_id', count(*), bool_or(site_model_obstruction_id IS NULL OR roof_id IS NULL) FROM t7 GROUP BY site_model_obstruction_id, roof_id)
SELECT table_name, key_columns, CAST(sum(n) AS BIGINT) AS row_count, count(*) AS distinct_keys,
       count(*) FILTER (WHERE n > 1) AS repeated_keys, CAST(coalesce(sum(n) FILTER (WHERE has_null), 0) AS BIGINT) AS null_key_rows
FROM k GROUP BY table_name, key_columns

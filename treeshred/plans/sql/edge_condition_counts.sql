-- Distinct outer-ring edges and planes per cleaned edge condition.
SELECT edge_condition, count(*) AS edges, count(DISTINCT mounting_plane_id) AS planes
FROM (SELECT DISTINCT e.id AS polygon_exterior_ring_edge_id, pl.id AS mounting_plane_id,
       e.angleBetweenBearingVectorAndRightVector AS angle_between_bearing_vector_and_right_vector,
       e.angleBetweenBearingVectorAndUpVector AS angle_between_bearing_vector_and_up_vector,
       CASE WHEN lower(e.bearingVector) IN ('none', 'null') THEN NULL ELSE e.bearingVector END AS bearing_vector,
       CASE WHEN lower(e.edgeCondition) IN ('none', 'null') THEN NULL ELSE e.edgeCondition END AS edge_condition,
       e.endPoint.x AS end_point_x, e.endPoint.y AS end_point_y, e.endPoint.z AS end_point_z,
       CASE WHEN lower(e.sidingMaterial) IN ('none', 'null') THEN NULL ELSE e.sidingMaterial END AS siding_material,
       e.startPoint.x AS start_point_x, e.startPoint.y AS start_point_y, e.startPoint.z AS start_point_z,
       CASE WHEN lower(pl.polygon.exteriorRing.windingDirection) IN ('none', 'null') THEN NULL ELSE pl.polygon.exteriorRing.windingDirection END AS polygon_exterior_ring_winding_direction
      FROM site_models s, LATERAL (SELECT unnest(s.siteModel.buildings) AS bld, generate_subscripts(s.siteModel.buildings, 1) - 1 AS building_index) tb, unnest(tb.bld.mountingPlanes) AS tp(pl), unnest(pl.polygon.exteriorRing.edges) AS te(e)) x
GROUP BY edge_condition

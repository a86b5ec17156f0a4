-- Distinct outer-ring edges with roof id and edge position.
SELECT DISTINCT s.id AS roof_id, te.edge_index, te.e.id AS polygon_exterior_ring_edge_id, pl.id AS mounting_plane_id,
       te.e.angleBetweenBearingVectorAndRightVector AS angle_between_bearing_vector_and_right_vector,
       te.e.angleBetweenBearingVectorAndUpVector AS angle_between_bearing_vector_and_up_vector,
       CASE WHEN lower(te.e.bearingVector) IN ('none', 'null') THEN NULL ELSE te.e.bearingVector END AS bearing_vector,
       CASE WHEN lower(te.e.edgeCondition) IN ('none', 'null') THEN NULL ELSE te.e.edgeCondition END AS edge_condition,
       te.e.endPoint.x AS end_point_x, te.e.endPoint.y AS end_point_y, te.e.endPoint.z AS end_point_z,
       CASE WHEN lower(te.e.sidingMaterial) IN ('none', 'null') THEN NULL ELSE te.e.sidingMaterial END AS siding_material,
       te.e.startPoint.x AS start_point_x, te.e.startPoint.y AS start_point_y, te.e.startPoint.z AS start_point_z,
       CASE WHEN lower(pl.polygon.exteriorRing.windingDirection) IN ('none', 'null') THEN NULL ELSE pl.polygon.exteriorRing.windingDirection END AS polygon_exterior_ring_winding_direction
FROM site_models s, LATERAL (SELECT unnest(s.siteModel.buildings) AS bld, generate_subscripts(s.siteModel.buildings, 1) - 1 AS building_index) tb, unnest(tb.bld.mountingPlanes) AS tp(pl), LATERAL (SELECT unnest(pl.polygon.exteriorRing.edges) AS e, generate_subscripts(pl.polygon.exteriorRing.edges, 1) - 1 AS edge_index) te

-- Distinct building outline edges, text as delivered.
SELECT DISTINCT s.id AS roof_id, tb.building_index, te.e.id AS outline_edge_id, te.edge_index,
       te.e.angleBetweenBearingVectorAndRightVector AS angle_between_bearing_vector_and_right_vector,
       te.e.angleBetweenBearingVectorAndUpVector AS angle_between_bearing_vector_and_up_vector,
       te.e.bearingVector AS bearing_vector,
       te.e.edgeCondition AS edge_condition,
       te.e.endPoint.x AS end_point_x, te.e.endPoint.y AS end_point_y, te.e.endPoint.z AS end_point_z,
       te.e.sidingMaterial AS siding_material,
       te.e.startPoint.x AS start_point_x, te.e.startPoint.y AS start_point_y, te.e.startPoint.z AS start_point_z,
       tb.bld.polygon.exteriorRing.windingDirection AS outline_winding_direction
FROM site_models s, LATERAL (SELECT unnest(s.siteModel.buildings) AS bld, generate_subscripts(s.siteModel.buildings, 1) - 1 AS building_index) tb,
     LATERAL (SELECT unnest(tb.bld.polygon.exteriorRing.edges) AS e, generate_subscripts(tb.bld.polygon.exteriorRing.edges, 1) - 1 AS edge_index) te

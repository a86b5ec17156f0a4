-- Distinct site obstruction ring edges with roof id and edge position.
SELECT DISTINCT s.id AS roof_id, te.edge_index, te.e.id AS obstruction_ring_edge_id, o.id AS site_model_obstruction_id,
       te.e.angleBetweenBearingVectorAndRightVector AS angle_between_bearing_vector_and_right_vector,
       te.e.angleBetweenBearingVectorAndUpVector AS angle_between_bearing_vector_and_up_vector,
       te.e.bearingVector AS bearing_vector,
       te.e.edgeCondition AS edge_condition,
       te.e.endPoint.x AS end_point_x, te.e.endPoint.y AS end_point_y, te.e.endPoint.z AS end_point_z,
       te.e.sidingMaterial AS siding_material,
       te.e.startPoint.x AS start_point_x, te.e.startPoint.y AS start_point_y, te.e.startPoint.z AS start_point_z,
       o.ring.windingDirection AS obstruction_ring_winding_direction
FROM site_models s, unnest(s.siteModel.obstructions) AS t(o),
     LATERAL (SELECT unnest(o.ring.edges) AS e, generate_subscripts(o.ring.edges, 1) - 1 AS edge_index) te

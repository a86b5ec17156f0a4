-- Distinct site obstruction ring edges, text as delivered.
SELECT DISTINCT e.id AS obstruction_ring_edge_id, o.id AS site_model_obstruction_id,
       e.angleBetweenBearingVectorAndRightVector AS angle_between_bearing_vector_and_right_vector,
       e.angleBetweenBearingVectorAndUpVector AS angle_between_bearing_vector_and_up_vector,
       e.bearingVector AS bearing_vector,
       e.edgeCondition AS edge_condition,
       e.endPoint.x AS end_point_x, e.endPoint.y AS end_point_y, e.endPoint.z AS end_point_z,
       e.sidingMaterial AS siding_material,
       e.startPoint.x AS start_point_x, e.startPoint.y AS start_point_y, e.startPoint.z AS start_point_z,
       o.ring.windingDirection AS obstruction_ring_winding_direction
FROM site_models s, unnest(s.siteModel.obstructions) AS t(o), unnest(o.ring.edges) AS te(e)

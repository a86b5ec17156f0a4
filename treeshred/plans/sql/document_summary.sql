-- Element counts of every document row.
SELECT s.id AS roof_id, s.source_file_name,
       CAST(coalesce(len(s.siteModel.buildings), 0) AS BIGINT) AS building_count,
       CAST(coalesce(list_sum(list_transform(s.siteModel.buildings, lambda b: coalesce(len(b.mountingPlanes), 0))), 0) AS BIGINT) AS plane_count,
       CAST(coalesce(list_sum(list_transform(s.siteModel.buildings, lambda b: coalesce(list_sum(list_transform(b.mountingPlanes, lambda p: coalesce(len(p.polygon.exteriorRing.edges), 0))), 0))), 0) AS BIGINT) AS exterior_edge_count,
       CAST(coalesce(list_sum(list_transform(s.siteModel.buildings, lambda b: coalesce(list_sum(list_transform(b.mountingPlanes, lambda p: coalesce(len(p.penetrations), 0))), 0))), 0) AS BIGINT) AS penetration_count,
       CAST(coalesce(len(s.siteModel.obstructions), 0) AS BIGINT) AS site_obstruction_count
FROM site_models s

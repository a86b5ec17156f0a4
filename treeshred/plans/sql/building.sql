-- Distinct buildings with flags and element counts.
SELECT DISTINCT s.id AS roof_id, tb.building_index, tb.bld.isPrimaryBuilding AS is_primary_building,
       tb.bld.totalRoofArea AS total_roof_area,
       CAST(len(tb.bld.mountingPlanes) AS BIGINT) AS plane_count,
       CAST(len(tb.bld.polygon.exteriorRing.edges) AS BIGINT) AS outline_edge_count
FROM site_models s, LATERAL (SELECT unnest(s.siteModel.buildings) AS bld, generate_subscripts(s.siteModel.buildings, 1) - 1 AS building_index) tb

-- Buildings whose stated total differs from the sum of their distinct planes.
WITH b AS (
  SELECT s.id AS roof_id, tb.building_index, tb.bld.totalRoofArea AS stated_total,
         coalesce(tb.bld.mountingPlanes, []) AS pls
  FROM site_models s,
       LATERAL (SELECT unnest(s.siteModel.buildings) AS bld, generate_subscripts(s.siteModel.buildings, 1) - 1 AS building_index) tb
  WHERE tb.bld.totalRoofArea IS NOT NULL),
t AS (
  SELECT roof_id, building_index, stated_total,
         list_reduce(list_prepend(0.0, list_transform(
           list_filter(pls, lambda p, i: len(list_filter(list_slice(pls, 1, i - 1), lambda q: q.id IS NOT DISTINCT FROM p.id)) = 0),
           lambda p: coalesce(p.area, 0.0))), lambda a, c: a + c) AS plane_area_sum
  FROM b)
SELECT DISTINCT roof_id, building_index, stated_total, plane_area_sum
FROM t
WHERE abs(stated_total - plane_area_sum) > 0.01 * greatest(abs(plane_area_sum), 1.0)

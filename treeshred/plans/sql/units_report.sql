-- Documents and roofs per unit combination.
SELECT s.siteModel.units.length AS unit_length, s.siteModel.units.angle AS unit_angle, s.siteModel.units.area AS unit_area,
       count(*) AS documents, count(DISTINCT s.id) AS roofs
FROM site_models s GROUP BY ALL

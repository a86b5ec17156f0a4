-- Plane ids added or removed between each roof's earliest and latest rows.
WITH r AS (SELECT id, dateCreated, version,
                  (CASE WHEN regexp_matches(dateCreated, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?$')
       THEN try_strptime(
         regexp_extract(dateCreated, '^([0-9-]{10})', 1) || ' ' || substr(dateCreated, 12, 8) || '.' ||
         rpad(regexp_extract(dateCreated, '\.([0-9]{1,6})', 1), 6, '0') ||
         CASE WHEN regexp_extract(dateCreated, '(Z|[+-][0-9]{2}:[0-9]{2})$', 1) IN ('', 'Z') THEN '+00:00'
              ELSE regexp_extract(dateCreated, '([+-][0-9]{2}:[0-9]{2})$', 1) END,
         '%Y-%m-%d %H:%M:%S.%f%z') END) AS created_at, source_file_name,
                  list_distinct(list_filter(flatten(list_transform(siteModel.buildings, lambda b: list_transform(coalesce(b.mountingPlanes, []), lambda p: p.id))), lambda i: i IS NOT NULL)) AS ids
           FROM site_models),
o AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY created_at NULLS FIRST, version NULLS FIRST, source_file_name NULLS FIRST) AS a,
               row_number() OVER (PARTITION BY id ORDER BY created_at DESC NULLS LAST, version DESC NULLS LAST, source_file_name DESC NULLS LAST) AS z
      FROM r),
f AS (SELECT * FROM o WHERE a = 1), l AS (SELECT * FROM o WHERE z = 1),
c AS (SELECT f.id, coalesce(f.ids, []) AS fi, coalesce(l.ids, []) AS li FROM f JOIN l ON f.id = l.id
      WHERE f.dateCreated IS DISTINCT FROM l.dateCreated OR f.version IS DISTINCT FROM l.version)
SELECT id AS roof_id, unnest(list_filter(li, lambda x: NOT list_contains(fi, x))) AS mounting_plane_id, 'added' AS change FROM c
UNION ALL
SELECT id, unnest(list_filter(fi, lambda x: NOT list_contains(li, x))), 'removed' FROM c

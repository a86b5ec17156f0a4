-- The current row of every roof id (ties broken arbitrarily).
SELECT id AS roof_id, installationId, version, dateCreated, source_file_name, plane_count
FROM (SELECT *, (CASE WHEN regexp_matches(dateCreated, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?$')
       THEN try_strptime(
         regexp_extract(dateCreated, '^([0-9-]{10})', 1) || ' ' || substr(dateCreated, 12, 8) || '.' ||
         rpad(regexp_extract(dateCreated, '\.([0-9]{1,6})', 1), 6, '0') ||
         CASE WHEN regexp_extract(dateCreated, '(Z|[+-][0-9]{2}:[0-9]{2})$', 1) IN ('', 'Z') THEN '+00:00'
              ELSE regexp_extract(dateCreated, '([+-][0-9]{2}:[0-9]{2})$', 1) END,
         '%Y-%m-%d %H:%M:%S.%f%z') END) AS created_at,
             CAST(coalesce(list_sum(list_transform(siteModel.buildings, lambda b: coalesce(len(b.mountingPlanes), 0))), 0) AS BIGINT) AS plane_count,
             row_number() OVER (PARTITION BY id ORDER BY (CASE WHEN regexp_matches(dateCreated, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?$')
       THEN try_strptime(
         regexp_extract(dateCreated, '^([0-9-]{10})', 1) || ' ' || substr(dateCreated, 12, 8) || '.' ||
         rpad(regexp_extract(dateCreated, '\.([0-9]{1,6})', 1), 6, '0') ||
         CASE WHEN regexp_extract(dateCreated, '(Z|[+-][0-9]{2}:[0-9]{2})$', 1) IN ('', 'Z') THEN '+00:00'
              ELSE regexp_extract(dateCreated, '([+-][0-9]{2}:[0-9]{2})$', 1) END,
         '%Y-%m-%d %H:%M:%S.%f%z') END) DESC NULLS LAST, version DESC NULLS LAST, source_file_name DESC NULLS LAST) AS rn
      FROM site_models) q
WHERE rn = 1

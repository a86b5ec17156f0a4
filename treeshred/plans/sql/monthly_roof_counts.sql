-- Documents, roofs and installations per UTC month of creation.
SELECT strftime(created_at AT TIME ZONE 'UTC', '%Y-%m') AS month, count(*) AS documents, count(DISTINCT id) AS roofs,
       count(DISTINCT installationId) AS installations
FROM (SELECT *, (CASE WHEN regexp_matches(dateCreated, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?$')
       THEN try_strptime(
         regexp_extract(dateCreated, '^([0-9-]{10})', 1) || ' ' || substr(dateCreated, 12, 8) || '.' ||
         rpad(regexp_extract(dateCreated, '\.([0-9]{1,6})', 1), 6, '0') ||
         CASE WHEN regexp_extract(dateCreated, '(Z|[+-][0-9]{2}:[0-9]{2})$', 1) IN ('', 'Z') THEN '+00:00'
              ELSE regexp_extract(dateCreated, '([+-][0-9]{2}:[0-9]{2})$', 1) END,
         '%Y-%m-%d %H:%M:%S.%f%z') END) AS created_at FROM site_models) q GROUP BY 1

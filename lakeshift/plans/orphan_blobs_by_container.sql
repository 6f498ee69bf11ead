-- Source objects under no managed or external table location.
WITH objs AS (SELECT DISTINCT account, container, path, size_bytes FROM blob_listing WHERE side = 'source'),
locs AS (
    SELECT DISTINCT
           regexp_extract(location, '^abfss://([^@/]*)@([^./]*)\.([^/]*)(/(.*))?$', 1) AS container,
           regexp_extract(location, '^abfss://([^@/]*)@([^./]*)\.([^/]*)(/(.*))?$', 2) AS account,
           regexp_replace(regexp_extract(location, '^abfss://([^@/]*)@([^./]*)\.([^/]*)(/(.*))?$', 5), '/+$', '')
               AS prefix
    FROM table_catalog
    WHERE table_type IN ('MANAGED', 'EXTERNAL')
      AND regexp_matches(location, '^abfss://([^@/]*)@([^./]*)\.([^/]*)(/(.*))?$')),
owned AS (SELECT DISTINCT o.account, o.container, o.path FROM objs o JOIN locs l
          ON o.account = l.account AND o.container = l.container
         AND (l.prefix = '' OR o.path = l.prefix OR starts_with(o.path, l.prefix || '/')))
SELECT o.account, o.container, count(*)::BIGINT AS n_files,
       count(*) FILTER (WHERE w.path IS NULL)::BIGINT AS n_orphan,
       coalesce(sum(o.size_bytes) FILTER (WHERE w.path IS NULL), 0)::BIGINT AS bytes_orphan
FROM objs o LEFT JOIN owned w USING (account, container, path)
GROUP BY o.account, o.container

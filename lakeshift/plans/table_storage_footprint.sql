-- Files and bytes under each external table's abfss location.
WITH objs AS (SELECT DISTINCT account, container, path, size_bytes FROM blob_listing WHERE side = 'source'),
tables AS (
    SELECT DISTINCT ON (workspace_id, full_name) workspace_id, full_name,
           regexp_extract(location, '^abfss://([^@/]*)@([^./]*)\.([^/]*)(/(.*))?$', 1) AS container,
           regexp_extract(location, '^abfss://([^@/]*)@([^./]*)\.([^/]*)(/(.*))?$', 2) AS account,
           regexp_replace(regexp_extract(location, '^abfss://([^@/]*)@([^./]*)\.([^/]*)(/(.*))?$', 5), '/+$', '')
               AS prefix
    FROM table_catalog
    WHERE table_type = 'EXTERNAL' AND regexp_matches(location, '^abfss://([^@/]*)@([^./]*)\.([^/]*)(/(.*))?$'))
SELECT t.workspace_id, t.full_name, count(o.path)::BIGINT AS n_files, coalesce(sum(o.size_bytes), 0)::BIGINT AS bytes
FROM tables t LEFT JOIN objs o ON o.account = t.account AND o.container = t.container
  AND (t.prefix = '' OR o.path = t.prefix OR starts_with(o.path, t.prefix || '/'))
GROUP BY t.workspace_id, t.full_name

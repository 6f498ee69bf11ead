-- Clone, attach or skip each catalog table, with the external location moved to the target account.
WITH p AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source_account
                          ORDER BY requested_at DESC, pair_id DESC) AS rn FROM sync_pairs)
    WHERE rn = 1),
t AS (SELECT DISTINCT ON (workspace_id, full_name) workspace_id, full_name, table_type, location,
             CASE WHEN regexp_matches(location, '^abfss://([^@/]*)@([^./]*)(.*)$')
                  THEN regexp_extract(location, '^abfss://([^@/]*)@([^./]*)(.*)$', 2) END AS acct
      FROM table_catalog)
SELECT t.workspace_id, t.full_name, t.table_type,
       CASE t.table_type WHEN 'MANAGED' THEN 'clone' WHEN 'EXTERNAL' THEN 'attach' WHEN 'VIEW' THEN 'skip' END AS action,
       CASE WHEN t.table_type = 'EXTERNAL' AND p.target_account IS NOT NULL
            THEN 'abfss://' || regexp_extract(t.location, '^abfss://([^@/]*)@([^./]*)(.*)$', 1) || '@'
                 || p.target_account || regexp_extract(t.location, '^abfss://([^@/]*)@([^./]*)(.*)$', 3) END
           AS new_location,
       CASE WHEN t.table_type = 'EXTERNAL' THEN p.target_account IS NOT NULL END AS mapped
FROM t LEFT JOIN p ON p.source_account = t.acct

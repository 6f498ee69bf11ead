-- Match, different, missing or extra per file of each account pair.
WITH p AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source_account
                          ORDER BY requested_at DESC, pair_id DESC) AS rn FROM sync_pairs)
    WHERE rn = 1),
s AS (SELECT DISTINCT p.workspace_id, b.account AS source_account, p.target_account, b.container,
             b.path, b.size_bytes, b.content_md5
      FROM blob_listing b JOIN p ON b.account = p.source_account WHERE b.side = 'source'),
t AS (SELECT DISTINCT p.workspace_id, p.source_account, b.account AS target_account, b.container,
             b.path, b.size_bytes, b.content_md5
      FROM blob_listing b JOIN p ON b.account = p.target_account WHERE b.side = 'target')
SELECT coalesce(s.workspace_id, t.workspace_id) AS workspace_id,
       coalesce(s.source_account, t.source_account) AS source_account,
       coalesce(s.target_account, t.target_account) AS target_account,
       coalesce(s.container, t.container) AS container,
       coalesce(s.path, t.path) AS path,
       CASE WHEN t.path IS NULL THEN 'missing'
            WHEN s.path IS NULL THEN 'extra'
            WHEN s.size_bytes = t.size_bytes AND s.content_md5 IS NOT DISTINCT FROM t.content_md5 THEN 'match'
            ELSE 'different' END AS status
FROM s FULL OUTER JOIN t
  ON s.source_account = t.source_account AND s.container = t.container AND s.path = t.path
WHERE s.path IS NOT NULL OR NOT EXISTS (
    SELECT 1 FROM s o WHERE o.target_account = t.target_account AND o.container = t.container AND o.path = t.path)

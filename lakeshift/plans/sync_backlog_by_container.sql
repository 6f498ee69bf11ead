-- Files and bytes per source container and sync action.
WITH p AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source_account
                          ORDER BY requested_at DESC, pair_id DESC) AS rn FROM sync_pairs)
    WHERE rn = 1),
s AS (SELECT DISTINCT p.workspace_id, b.account AS source_account, p.target_account, b.container,
             b.path, b.size_bytes, b.mtime
      FROM blob_listing b JOIN p ON b.account = p.source_account WHERE b.side = 'source'),
t AS (SELECT DISTINCT p.workspace_id, p.source_account, b.account AS target_account, b.container,
             b.path, b.size_bytes, b.mtime
      FROM blob_listing b JOIN p ON b.account = p.target_account WHERE b.side = 'target')
, plan AS (
SELECT coalesce(s.workspace_id, t.workspace_id) AS workspace_id,
       coalesce(s.source_account, t.source_account) AS source_account,
       coalesce(s.target_account, t.target_account) AS target_account,
       coalesce(s.container, t.container) AS container,
       coalesce(s.path, t.path) AS path,
       CASE WHEN s.path IS NULL THEN 'extra'
            WHEN t.path IS NULL THEN 'copy_new'
            WHEN s.size_bytes <> t.size_bytes OR s.mtime > t.mtime THEN 'copy_changed'
            ELSE 'skip' END AS action,
       coalesce(s.size_bytes, t.size_bytes) AS size_bytes
FROM s FULL OUTER JOIN t
  ON s.source_account = t.source_account AND s.container = t.container AND s.path = t.path)
SELECT source_account, container, action, count(*)::BIGINT AS n_files,
       sum(size_bytes)::BIGINT AS bytes
FROM plan GROUP BY source_account, container, action

-- Planned copies not completed by an earlier ledger entry.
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
, planned AS (
    SELECT s.workspace_id, s.source_account, s.target_account, s.container, s.path, s.size_bytes,
           s.mtime,
           CASE WHEN t.path IS NULL THEN 'copy_new' ELSE 'copy_changed' END AS reason
    FROM s LEFT JOIN t
      ON s.source_account = t.source_account AND s.container = t.container AND s.path = t.path
    WHERE t.path IS NULL OR s.size_bytes <> t.size_bytes OR s.mtime > t.mtime)
SELECT workspace_id, source_account, target_account, container, path, size_bytes, reason,
       (SELECT count(*) FROM copy_ledger l WHERE l.source_account = planned.source_account
          AND l.container = planned.container AND l.path = planned.path AND l.status = 'error')::BIGINT
           AS n_errors
FROM planned
WHERE NOT EXISTS (SELECT 1 FROM copy_ledger l WHERE l.source_account = planned.source_account
                    AND l.container = planned.container AND l.path = planned.path
                    AND l.status = 'ok' AND l.bytes_copied = planned.size_bytes
                    AND l.finished_at >= planned.mtime)

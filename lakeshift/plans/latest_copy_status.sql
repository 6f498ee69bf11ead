-- Final ledger entry of every file, with entry and run counts.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY source_account, container, path
                                 ORDER BY attempt DESC, finished_at DESC, entry_id DESC) AS rn,
           count(*) OVER (PARTITION BY source_account, container, path) AS n_entries
    FROM copy_ledger),
runs AS (SELECT source_account, container, path, count(DISTINCT run_id)::BIGINT AS n_runs
         FROM copy_ledger GROUP BY ALL)
SELECT r.source_account, r.container, r.path, target_account, status, attempt, bytes_copied,
       finished_at, n_entries::BIGINT AS n_entries, n_runs
FROM ranked r JOIN runs u USING (source_account, container, path) WHERE rn = 1

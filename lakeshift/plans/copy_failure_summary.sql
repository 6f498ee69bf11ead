-- Copy errors per source account and error code.
WITH final AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source_account, container, path
                   ORDER BY attempt DESC, finished_at DESC, entry_id DESC) AS rn FROM copy_ledger)
    WHERE rn = 1),
errs AS (SELECT * FROM copy_ledger WHERE status = 'error')
SELECT e.source_account, e.error_code, count(*)::BIGINT AS n_entries,
       count(DISTINCT (e.container, e.path))::BIGINT AS n_files,
       (SELECT count(*) FROM final f WHERE f.source_account = e.source_account AND f.status = 'error'
          AND f.error_code IS NOT DISTINCT FROM e.error_code)::BIGINT AS n_still_failed
FROM errs e GROUP BY e.source_account, e.error_code

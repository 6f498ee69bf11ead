-- Per source account: containers ok or in error, failed files, bytes copied and source bytes.
WITH final AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source_account, container, path
                   ORDER BY attempt DESC, finished_at DESC, entry_id DESC) AS rn FROM copy_ledger)
    WHERE rn = 1),
per_container AS (
    SELECT source_account, container, count(*) FILTER (WHERE status = 'error') AS n_err,
           sum(bytes_copied) FILTER (WHERE status = 'ok') AS ok_bytes
    FROM final GROUP BY ALL),
src AS (SELECT account, sum(size_bytes) AS bytes_source FROM (
            SELECT DISTINCT account, container, path, size_bytes FROM blob_listing WHERE side = 'source')
        GROUP BY account)
SELECT c.source_account, count(*) FILTER (WHERE n_err = 0)::BIGINT AS n_containers_ok,
       count(*) FILTER (WHERE n_err > 0)::BIGINT AS n_containers_error,
       sum(n_err)::BIGINT AS n_files_error, coalesce(sum(ok_bytes), 0)::BIGINT AS bytes_copied,
       coalesce(any_value(s.bytes_source), 0)::BIGINT AS bytes_source
FROM per_container c LEFT JOIN src s ON s.account = c.source_account
GROUP BY c.source_account

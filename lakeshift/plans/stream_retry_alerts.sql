-- Files with two or more copy errors: first and second error times, count and last code.
WITH e AS (SELECT source_account, container, path, finished_at, error_code,
                  row_number() OVER (PARTITION BY source_account, container, path ORDER BY finished_at, entry_id) AS k,
                  count(*) OVER (PARTITION BY source_account, container, path) AS n
           FROM copy_ledger WHERE status = 'error')
SELECT source_account, container, path,
       max(finished_at) FILTER (WHERE k = 1) AS first_error_at,
       max(finished_at) FILTER (WHERE k = 2) AS alert_at,
       max(n)::BIGINT AS n_errors,
       max(error_code) FILTER (WHERE k = n) AS last_error_code
FROM e WHERE n >= 2 GROUP BY ALL

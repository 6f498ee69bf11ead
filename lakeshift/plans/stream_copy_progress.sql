-- Final per-target-account progress over entries logged at most an hour late.
SELECT target_account,
       count(*) FILTER (WHERE status = 'ok')::BIGINT AS n_ok,
       count(*) FILTER (WHERE status = 'error')::BIGINT AS n_error,
       count(*) FILTER (WHERE status = 'skipped')::BIGINT AS n_skipped,
       coalesce(sum(bytes_copied) FILTER (WHERE status = 'ok'), 0)::BIGINT AS bytes_ok,
       max(finished_at) AS last_finished_at
FROM copy_ledger WHERE logged_at <= finished_at + INTERVAL 1 HOUR
GROUP BY target_account

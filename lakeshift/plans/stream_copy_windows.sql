-- Fifteen-minute tumbling windows over entries logged at most an hour late.
SELECT target_account, to_timestamp(floor(epoch(finished_at) / 900) * 900) AS window_start,
       count(*)::BIGINT AS n_entries, count(*) FILTER (WHERE status = 'error')::BIGINT AS n_error,
       coalesce(sum(bytes_copied) FILTER (WHERE status = 'ok'), 0)::BIGINT AS bytes_ok
FROM copy_ledger WHERE logged_at <= finished_at + INTERVAL 1 HOUR
GROUP BY ALL

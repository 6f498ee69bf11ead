-- Hourly throughput of successful copies per target account.
SELECT target_account, date_trunc('hour', finished_at) AS hour, count(*)::BIGINT AS n_files,
       sum(bytes_copied)::BIGINT AS bytes,
       sum((epoch_us(finished_at) - epoch_us(started_at)) / 1e6)::DOUBLE AS busy_seconds,
       CASE WHEN sum((epoch_us(finished_at) - epoch_us(started_at)) / 1e6) <> 0
            THEN sum(bytes_copied) / 1048576.0 / sum((epoch_us(finished_at) - epoch_us(started_at)) / 1e6)
       END::DOUBLE AS mib_per_busy_second
FROM copy_ledger WHERE status = 'ok' GROUP BY ALL

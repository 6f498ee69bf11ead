-- Bytes, whole MiB and whole GiB per source container and per account.
WITH objs AS (
    SELECT DISTINCT account, container, path, size_bytes
    FROM blob_listing WHERE side = 'source'),
named AS (
    SELECT account, container, 0::BIGINT AS size_bytes FROM (
        SELECT name AS account, unnest(containers) AS container FROM storage_accounts)
    WHERE container IS NOT NULL AND account IN (SELECT account FROM objs)),
per_container AS (
    SELECT account, container, sum(size_bytes)::BIGINT AS size_bytes
    FROM (SELECT account, container, size_bytes FROM objs UNION ALL SELECT * FROM named)
    GROUP BY account, container),
per_account AS (
    SELECT account, NULL::VARCHAR AS container, sum(size_bytes)::BIGINT AS size_bytes
    FROM per_container GROUP BY account)
SELECT account, container, size_bytes,
       (size_bytes // 1048576)::BIGINT AS size_mb,
       (size_bytes // 1073741824)::BIGINT AS size_gb
FROM (SELECT * FROM per_container UNION ALL SELECT * FROM per_account)

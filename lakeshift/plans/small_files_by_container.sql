-- Small-file burden per source container.
WITH objs AS (SELECT DISTINCT account, container, path, size_bytes
              FROM blob_listing WHERE side = 'source')
SELECT account, container, count(*)::BIGINT AS n_files,
       count(*) FILTER (WHERE size_bytes < 1048576)::BIGINT AS n_small,
       coalesce(sum(size_bytes) FILTER (WHERE size_bytes < 1048576), 0)::BIGINT AS bytes_small,
       (count(*) FILTER (WHERE size_bytes < 1048576))::DOUBLE / count(*) AS small_share
FROM objs GROUP BY account, container

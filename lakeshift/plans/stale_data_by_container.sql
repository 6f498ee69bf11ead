-- Data not modified since the cutoff, per source container and access tier.
WITH objs AS (SELECT DISTINCT account, container, path, size_bytes, mtime, access_tier
              FROM blob_listing WHERE side = 'source')
SELECT account, container, access_tier, count(*)::BIGINT AS n_files,
       sum(size_bytes)::BIGINT AS bytes,
       count(*) FILTER (WHERE mtime < TIMESTAMPTZ '2026-04-01 00:00:00+00')::BIGINT AS n_stale,
       coalesce(sum(size_bytes) FILTER (WHERE mtime < TIMESTAMPTZ '2026-04-01 00:00:00+00'), 0)::BIGINT
           AS bytes_stale
FROM objs GROUP BY account, container, access_tier

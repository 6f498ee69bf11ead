-- Source objects stored more than once, by equal digest and size.
WITH objs AS (SELECT DISTINCT account, container, path, size_bytes, content_md5
              FROM blob_listing WHERE side = 'source' AND content_md5 IS NOT NULL)
SELECT content_md5, size_bytes, count(*)::BIGINT AS n_objects,
       count(DISTINCT account)::BIGINT AS n_accounts,
       ((count(*) - 1) * size_bytes)::BIGINT AS wasted_bytes
FROM objs GROUP BY content_md5, size_bytes HAVING count(*) >= 2

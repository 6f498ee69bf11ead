-- Source and target workspace trees compared as multisets of rows.
WITH s AS (SELECT workspace_id, path, object_type, language, size_bytes, content_sha256, count(*) AS n
           FROM workspace_objects WHERE side = 'source' GROUP BY ALL),
t AS (SELECT workspace_id, path, object_type, language, size_bytes, content_sha256, count(*) AS n
      FROM workspace_objects WHERE side = 'target' GROUP BY ALL),
j AS (SELECT coalesce(s.workspace_id, t.workspace_id) AS workspace_id, coalesce(s.n, 0) AS ns, coalesce(t.n, 0) AS nt
      FROM s FULL OUTER JOIN t ON s.workspace_id = t.workspace_id
        AND s.path IS NOT DISTINCT FROM t.path AND s.object_type IS NOT DISTINCT FROM t.object_type
        AND s.language IS NOT DISTINCT FROM t.language AND s.size_bytes IS NOT DISTINCT FROM t.size_bytes
        AND s.content_sha256 IS NOT DISTINCT FROM t.content_sha256)
SELECT workspace_id, sum(ns)::BIGINT AS n_src, sum(nt)::BIGINT AS n_dst,
       sum(greatest(ns - nt, 0))::BIGINT AS n_missing, sum(greatest(nt - ns, 0))::BIGINT AS n_extra,
       sum(greatest(ns - nt, 0)) = 0 AND sum(greatest(nt - ns, 0)) = 0 AS equal
FROM j GROUP BY workspace_id

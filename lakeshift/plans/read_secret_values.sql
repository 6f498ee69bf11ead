-- Two-level secret value documents flattened to (scope, key, value).
WITH d AS (SELECT doc_id, workspace_id, body::JSON AS j FROM api_documents
           WHERE kind = 'secret_values' AND json_valid(body) AND json_type(body::JSON) = 'OBJECT'),
s AS (SELECT doc_id, workspace_id, scope,
             json_extract(j, '/' || replace(replace(scope, '~', '~0'), '/', '~1')) AS m
      FROM (SELECT doc_id, workspace_id, j, unnest(json_keys(j)) AS scope FROM d)),
k AS (SELECT doc_id, workspace_id, scope, m, unnest(json_keys(m)) AS key FROM s WHERE json_type(m) = 'OBJECT')
SELECT doc_id, workspace_id, scope, key,
       CASE WHEN json_type(json_extract(m, '/' || replace(replace(key, '~', '~0'), '/', '~1'))) = 'VARCHAR'
            THEN json_extract_string(m, '/' || replace(replace(key, '~', '~0'), '/', '~1')) END AS value
FROM k

-- Job, scope and key listings, one row per element.
WITH d AS (
    SELECT doc_id, workspace_id, kind, scope, body::JSON AS j,
           CASE kind WHEN 'job_list' THEN 'jobs' WHEN 'scope_list' THEN 'scopes' ELSE 'secrets' END AS wrap,
           CASE kind WHEN 'job_list' THEN 'job_id' WHEN 'scope_list' THEN 'name' ELSE 'key' END AS field
    FROM api_documents
    WHERE kind IN ('job_list', 'scope_list', 'secret_list') AND json_valid(body)),
a AS (SELECT doc_id, workspace_id, kind, scope, field,
             CASE WHEN json_type(j) = 'ARRAY' THEN j
                  WHEN json_type(j) = 'OBJECT' AND json_type(json_extract(j, '/' || wrap)) = 'ARRAY'
                  THEN json_extract(j, '/' || wrap) END AS arr
      FROM d),
e AS (SELECT doc_id, workspace_id, kind, scope, field, arr,
             unnest(range(json_array_length(arr)::BIGINT)) AS position
      FROM a WHERE arr IS NOT NULL),
x AS (SELECT *, json_extract(arr, '$[' || position || ']') AS el FROM e)
SELECT doc_id, workspace_id, kind, scope, position::INTEGER AS position,
       CASE WHEN json_type(el) = 'VARCHAR' THEN el ->> '$'
            WHEN json_type(el) = 'OBJECT' AND json_type(json_extract(el, '/' || field)) IN ('VARCHAR', 'BIGINT', 'UBIGINT')
            THEN json_extract_string(el, '/' || field) END AS item
FROM x

-- Listed, exported jobs without a new ID, with their attempt count and reason.
WITH docs AS (SELECT workspace_id, body::JSON AS j FROM api_documents
              WHERE side = 'source' AND kind = 'job_list' AND json_valid(body)),
arrs AS (SELECT workspace_id,
                CASE WHEN json_type(j) = 'ARRAY' THEN j
                     WHEN json_type(j) = 'OBJECT' AND json_type(json_extract(j, '/jobs')) = 'ARRAY'
                     THEN json_extract(j, '/jobs') END AS arr
         FROM docs),
els AS (SELECT workspace_id, json_extract(arr, '$[' || i || ']') AS el
        FROM (SELECT *, unnest(range(json_array_length(arr)::BIGINT)) AS i FROM arrs WHERE arr IS NOT NULL)),
listed AS (SELECT DISTINCT workspace_id, json_extract(el, '/job_id')::BIGINT AS job_id FROM els
           WHERE json_type(el) = 'OBJECT' AND json_type(json_extract(el, '/job_id')) IN ('BIGINT', 'UBIGINT')),
exported AS (SELECT DISTINCT workspace_id, job_id FROM job_exports),
ids AS (SELECT workspace_id, old_job_id FROM job_create_log
        WHERE json_valid(response) AND json_type(response::JSON) = 'OBJECT'
          AND json_type(response::JSON, '$.job_id') IN ('BIGINT', 'UBIGINT')),
jobs AS (SELECT l.workspace_id, l.job_id AS old_job_id FROM listed l JOIN exported USING (workspace_id, job_id)
         WHERE NOT EXISTS (SELECT 1 FROM ids WHERE ids.workspace_id = l.workspace_id AND ids.old_job_id = l.job_id)),
attempts AS (SELECT workspace_id, old_job_id, count(*) AS n, arg_max(response, attempt_at) AS last_response
             FROM job_create_log GROUP BY ALL)
SELECT j.workspace_id, j.old_job_id, coalesce(a.n, 0)::BIGINT AS n_attempts,
       CASE WHEN a.n IS NULL THEN 'no_attempt'
            WHEN NOT json_valid(a.last_response) OR trim(a.last_response) = '' THEN 'error_text'
            ELSE 'no_id' END AS reason
FROM jobs j LEFT JOIN attempts a USING (workspace_id, old_job_id)

-- Listed secret scopes and keys of each workspace, flagged when they get a placeholder.
WITH src AS (SELECT * FROM api_documents WHERE side = 'source' AND json_valid(body)),
latest_scopes AS (SELECT DISTINCT ON (workspace_id) workspace_id, doc_id FROM src WHERE kind = 'scope_list'
                  ORDER BY workspace_id, fetched_at DESC, doc_id DESC),
latest_keys AS (SELECT DISTINCT ON (workspace_id, scope) workspace_id, scope, doc_id FROM src WHERE kind = 'secret_list'
                ORDER BY workspace_id, scope, fetched_at DESC, doc_id DESC),
latest_values AS (SELECT DISTINCT ON (workspace_id) workspace_id, doc_id, body FROM api_documents
                  WHERE side = 'source' AND kind = 'secret_values' ORDER BY workspace_id, fetched_at DESC, doc_id DESC),
a AS (SELECT doc_id, workspace_id, kind, scope,
             CASE WHEN json_type(body::JSON) = 'ARRAY' THEN body::JSON
                  WHEN json_type(body::JSON) = 'OBJECT'
                       AND json_type(json_extract(body::JSON, CASE kind WHEN 'scope_list' THEN '/scopes' ELSE '/secrets' END)) = 'ARRAY'
                  THEN json_extract(body::JSON, CASE kind WHEN 'scope_list' THEN '/scopes' ELSE '/secrets' END) END AS arr
      FROM src WHERE kind IN ('scope_list', 'secret_list')),
e AS (SELECT doc_id, workspace_id, kind, scope, json_extract(arr, '$[' || i || ']') AS el
      FROM (SELECT *, unnest(range(json_array_length(arr)::BIGINT)) AS i FROM a WHERE arr IS NOT NULL)),
named AS (SELECT doc_id, workspace_id, kind, scope,
                 CASE WHEN json_type(el) = 'VARCHAR' THEN el ->> '$'
                      WHEN json_type(el) = 'OBJECT' AND json_type(json_extract(el, CASE kind WHEN 'scope_list' THEN '/name' ELSE '/key' END)) = 'VARCHAR'
                      THEN json_extract_string(el, CASE kind WHEN 'scope_list' THEN '/name' ELSE '/key' END) END AS item
          FROM e),
scopes AS (SELECT DISTINCT n.workspace_id, n.item AS scope FROM named n JOIN latest_scopes USING (workspace_id, doc_id)
           WHERE n.kind = 'scope_list' AND n.item IS NOT NULL AND n.item <> ''),
keys AS (SELECT DISTINCT n.workspace_id, n.scope, n.item AS key FROM named n JOIN latest_keys USING (workspace_id, doc_id)
         WHERE n.kind = 'secret_list' AND n.item IS NOT NULL AND n.item <> ''),
vals AS (SELECT workspace_id, scope, key,
                CASE WHEN json_type(json_extract(m, '/' || replace(replace(key, '~', '~0'), '/', '~1'))) = 'VARCHAR'
                     THEN json_extract_string(m, '/' || replace(replace(key, '~', '~0'), '/', '~1')) END AS value
         FROM (SELECT workspace_id, scope, m, unnest(json_keys(m)) AS key
               FROM (SELECT workspace_id, scope, json_extract(j, '/' || replace(replace(scope, '~', '~0'), '/', '~1')) AS m
                     FROM (SELECT workspace_id, body::JSON AS j, unnest(json_keys(body::JSON)) AS scope
                           FROM latest_values WHERE json_valid(body) AND json_type(body::JSON) = 'OBJECT'))
               WHERE json_type(m) = 'OBJECT'))
SELECT s.workspace_id, s.scope, k.key,
       NOT coalesce(v.value IS NOT NULL AND v.value <> '', false) AS is_placeholder
FROM scopes s LEFT JOIN keys k ON k.workspace_id = s.workspace_id AND k.scope = s.scope
LEFT JOIN vals v ON v.workspace_id = s.workspace_id AND v.scope = s.scope AND v.key = k.key

-- Source jobs created more than once, with the copy to keep and the extras.
WITH ids AS (
    SELECT workspace_id, old_job_id, attempt_at, (response::JSON ->> '$.job_id')::BIGINT AS new_job_id
    FROM job_create_log
    WHERE json_valid(response) AND json_type(response::JSON) = 'OBJECT'
      AND json_type(response::JSON, '$.job_id') IN ('BIGINT', 'UBIGINT')),
g AS (SELECT workspace_id, old_job_id, count(*)::BIGINT AS n_created, arg_max(new_job_id, attempt_at) AS kept_new_job_id,
             max(attempt_at) AS kept_at
      FROM ids GROUP BY ALL HAVING count(*) >= 2)
SELECT g.workspace_id, g.old_job_id, g.n_created, g.kept_new_job_id,
       list_sort(list(i.new_job_id) FILTER (WHERE i.attempt_at <> g.kept_at)) AS extra_new_job_ids
FROM g JOIN ids i USING (workspace_id, old_job_id)
GROUP BY g.workspace_id, g.old_job_id, g.n_created, g.kept_new_job_id

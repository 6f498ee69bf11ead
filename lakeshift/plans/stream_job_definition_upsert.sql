-- The latest fetched definition of every job.
SELECT DISTINCT ON (workspace_id, job_id) workspace_id, job_id, fetched_at, body
FROM job_exports ORDER BY workspace_id, job_id, fetched_at DESC

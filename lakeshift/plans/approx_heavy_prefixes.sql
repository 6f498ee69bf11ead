-- Top-level directories holding at least 5% of their account's source objects (exact counts).
WITH objs AS (SELECT DISTINCT account, container, path FROM blob_listing WHERE side = 'source'),
c AS (SELECT account, container, split_part(path, '/', 1) AS prefix, count(*) AS est_files FROM objs GROUP BY ALL),
tot AS (SELECT account, sum(est_files) AS n FROM c GROUP BY account)
SELECT account, container, prefix, est_files::BIGINT AS est_files
FROM c JOIN tot USING (account) WHERE est_files >= 0.05 * n

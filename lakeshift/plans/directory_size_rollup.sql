-- Recursive size of every directory of every source container.
WITH objs AS (SELECT DISTINCT account, container, path, size_bytes
              FROM blob_listing WHERE side = 'source'),
parts AS (SELECT account, container, path, size_bytes, string_split(path, '/') AS seg FROM objs),
dirs AS (
    SELECT DISTINCT account, container, path, size_bytes,
           array_to_string(seg[1:i], '/') AS directory
    FROM parts, range(0, len(seg)) AS r(i))
SELECT account, container, directory,
       (CASE WHEN directory = '' THEN 0 ELSE len(string_split(directory, '/')) END)::INTEGER AS depth,
       count(*)::BIGINT AS n_files, sum(size_bytes)::BIGINT AS bytes
FROM dirs GROUP BY account, container, directory

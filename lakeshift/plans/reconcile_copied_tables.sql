-- CSV tables of both sides compared as multisets of lines, per account pair.
WITH pair AS (SELECT source_account, arg_max(target_account, (requested_at, pair_id)) AS target_account
              FROM sync_pairs GROUP BY source_account),
file AS (SELECT DISTINCT p.source_account, b.container, regexp_extract(b.path, '^(.*)/', 1) AS table_path, b.side, b.path,
                decode(b.content) AS text
         FROM blob_contents b JOIN pair p
           ON (b.side = 'source' AND b.account = p.source_account) OR (b.side = 'target' AND b.account = p.target_account)
         WHERE b.path LIKE '%.csv'),
split AS (SELECT *, CASE WHEN coalesce(text, '') = '' THEN []
                         ELSE string_split(CASE WHEN text LIKE '%' || chr(10) THEN text[:-2] ELSE text END, chr(10)) END AS lines
          FROM file),
counted AS (SELECT source_account, container, table_path, line, count(*) FILTER (WHERE side = 'source') AS s,
                   count(*) FILTER (WHERE side = 'target') AS d
            FROM (SELECT source_account, container, table_path, side, unnest(lines[2:]) AS line FROM split) GROUP BY ALL),
headers AS (SELECT source_account, container, table_path,
                   coalesce(list_sort(list_distinct(list(lines[1]) FILTER (WHERE side = 'source' AND len(lines) > 0))), []) =
                   coalesce(list_sort(list_distinct(list(lines[1]) FILTER (WHERE side = 'target' AND len(lines) > 0))), []) AS schema_equal
            FROM split GROUP BY ALL)
SELECT source_account, container, table_path, coalesce(sum(s), 0)::BIGINT AS n_src, coalesce(sum(d), 0)::BIGINT AS n_dst,
       coalesce(sum(greatest(s - d, 0)), 0)::BIGINT AS n_missing, coalesce(sum(greatest(d - s, 0)), 0)::BIGINT AS n_extra, schema_equal
FROM headers LEFT JOIN counted USING (source_account, container, table_path)
GROUP BY source_account, container, table_path, schema_equal

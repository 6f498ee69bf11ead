-- Profile of each account's raw listing.
WITH raw AS (SELECT account, count(*)::BIGINT AS n_rows FROM blob_listing GROUP BY account),
objs AS (SELECT DISTINCT account, container, path, size_bytes, content_md5 FROM blob_listing)
SELECT o.account, r.n_rows, count(*)::BIGINT AS n_objects,
       (r.n_rows - count(*))::BIGINT AS n_repeated,
       count(*) FILTER (WHERE size_bytes = 0)::BIGINT AS n_zero_byte,
       count(*) FILTER (WHERE content_md5 IS NULL)::BIGINT AS n_no_md5,
       count(*) FILTER (WHERE regexp_matches(path, '(^|/)[._]'))::BIGINT AS n_hidden,
       count(*) FILTER (WHERE regexp_matches(path, '[^\x00-\x7F]'))::BIGINT AS n_non_ascii,
       max(length(path))::INTEGER AS max_path_chars
FROM objs o JOIN raw r ON o.account = r.account
GROUP BY o.account, r.n_rows

-- The merged manifest: one row per distinct (account, container, path).
SELECT DISTINCT account, container, path, side, size_bytes, mtime, content_md5
FROM blob_listing

-- One manifest row per distinct (account, container, path), both sides.
SELECT DISTINCT account, container, path, side, size_bytes, mtime, content_md5
FROM blob_listing

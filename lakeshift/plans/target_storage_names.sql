-- Target storage account name per lake account of each migrated workspace.
WITH w AS (SELECT DISTINCT ON (workspace_id) workspace_id, subscription, resource_group
           FROM workspace_exports ORDER BY workspace_id, exported_at DESC),
lakes AS (SELECT subscription, resource_group, name, ordinal FROM storage_accounts WHERE isHnsEnabled),
r AS (SELECT t.workspace_id, t.target_workspace_name,
             CASE WHEN t.storage_name IS NULL OR t.storage_name IN ('', 'null') THEN NULL ELSE t.storage_name END AS req,
             l.name AS source_account,
             (row_number() OVER (PARTITION BY t.workspace_id ORDER BY l.ordinal, l.name) - 1)::INTEGER AS i,
             count(*) OVER (PARTITION BY t.workspace_id) AS n
      FROM migration_targets t JOIN w USING (workspace_id)
      JOIN lakes l ON l.subscription = w.subscription AND l.resource_group = w.resource_group),
named AS (SELECT workspace_id, i, source_account,
                 CASE WHEN n = 1 AND req IS NOT NULL THEN req
                      ELSE left(regexp_replace(translate(target_workspace_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                                         'abcdefghijklmnopqrstuvwxyz'), '[^a-z0-9]', '', 'g')
                                || 'adls' || i::VARCHAR, 24) END AS storage_name
          FROM r)
SELECT workspace_id, i, source_account, storage_name,
       count(*) OVER (PARTITION BY storage_name) > 1 AS name_collision
FROM named

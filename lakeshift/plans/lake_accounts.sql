-- Hierarchical-namespace storage accounts with defaults applied.
SELECT subscription, resource_group, name, ordinal, sku.name AS sku, kind,
       coalesce(accessTier, 'Hot') AS access_tier,
       coalesce(networkRuleSet.defaultAction, 'Allow') AS network_default_action,
       coalesce(containers, []::VARCHAR[]) AS containers,
       coalesce(cors, '[]') AS cors, coalesce(networkRules, '{}') AS network_rules
FROM storage_accounts WHERE isHnsEnabled

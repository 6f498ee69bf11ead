-- Each workspace's latest export flattened, with its network's address space.
WITH w AS (SELECT DISTINCT ON (workspace_id) * FROM workspace_exports ORDER BY workspace_id, exported_at DESC),
f AS (SELECT workspace_id, subscription, resource_group, name, location, sku.name AS sku,
             coalesce(publicNetworkAccess, 'Enabled') AS public_network_access,
             coalesce(requiredNsgRules, 'AllRules') AS required_nsg_rules,
             parameters.enableNoPublicIp.value AS enable_no_public_ip,
             coalesce(parameters.customVirtualNetworkId.value NOT IN ('', 'null'), false) AS has_vnet_injection,
             CASE WHEN coalesce(parameters.customVirtualNetworkId.value NOT IN ('', 'null'), false)
                  THEN regexp_extract(parameters.customVirtualNetworkId.value, '[^/]*$') END AS vnet_name,
             parameters.customPublicSubnetName.value AS host_subnet,
             parameters.customPrivateSubnetName.value AS container_subnet
      FROM w),
n AS (SELECT DISTINCT ON (subscription, resource_group, name) subscription, resource_group, name, properties
      FROM resource_listing WHERE type = 'network/virtualNetworks'
      ORDER BY subscription, resource_group, name, listed_at DESC, ordinal DESC)
SELECT f.*,
       CASE WHEN json_valid(n.properties) AND json_type(json_extract(n.properties::JSON, '$.addressSpace.addressPrefixes[0]')) = 'VARCHAR'
            THEN json_extract_string(n.properties::JSON, '$.addressSpace.addressPrefixes[0]') END AS vnet_address_space
FROM f LEFT JOIN n ON n.subscription = f.subscription AND n.resource_group = f.resource_group AND n.name = f.vnet_name

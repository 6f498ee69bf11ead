-- Distinct security groups of each injected workspace's subnets, numbered from 0.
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
      ORDER BY subscription, resource_group, name, listed_at DESC, ordinal DESC),
inj AS (SELECT f.workspace_id, n.properties::JSON AS p FROM f
        JOIN n ON n.subscription = f.subscription AND n.resource_group = f.resource_group AND n.name = f.vnet_name
        WHERE f.has_vnet_injection AND json_valid(n.properties)
          AND json_type(json_extract(n.properties::JSON, '$.subnets')) = 'ARRAY'),
s AS (SELECT workspace_id, i AS position, json_extract(p, '$.subnets[' || i || ']') AS s
      FROM (SELECT *, unnest(range(json_array_length(json_extract(p, '$.subnets'))::BIGINT)) AS i FROM inj))
, ids AS (SELECT DISTINCT workspace_id, json_extract_string(s, '$.networkSecurityGroup.id') AS nsg_id FROM s
         WHERE json_type(s, '$.networkSecurityGroup.id') = 'VARCHAR'
           AND json_extract_string(s, '$.networkSecurityGroup.id') <> '')
SELECT workspace_id, (row_number() OVER (PARTITION BY workspace_id ORDER BY nsg_id COLLATE "C") - 1)::INTEGER AS idx,
       nsg_id, regexp_extract(nsg_id, '[^/]*$') AS nsg_name
FROM ids

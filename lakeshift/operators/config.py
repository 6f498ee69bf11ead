"""The six-section migration config per source workspace, and the full list of
target resources derived from it.

Children (subnets, lake accounts, connectors) are aggregated per workspace or
scope before they are joined, so each join is one row per workspace.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshift.operators.inventory import SCOPE, ZONE

PLAN_COLUMNS = ["workspace_id", "kind", "name", "parent", "attrs"]


def _ordered(df: DataFrame, keys: list[str], order: str, fields: list) -> DataFrame:
    return (df.groupBy(*keys)
            .agg(F.array_sort(F.collect_list(F.struct(F.col(order).alias("_o"), *fields))).alias("items"))
            .select(*keys, F.transform("items", lambda x: x.dropFields("_o")).alias("items")))


def source_config(normalized: DataFrame, subnets: DataFrame, lakes: DataFrame,
                  connectors: DataFrame, endpoints: DataFrame) -> DataFrame:
    """(workspace_id, config struct) with sections source, workspace, network,
    privateEndpoint, privateDns and storage."""
    subnet_items = _ordered(subnets, ["workspace_id"], "position", [
        F.col("subnet_name").alias("name"), F.col("address_prefix").alias("addressPrefix"),
        F.col("delegations"), F.col("has_nsg").alias("hasNsg")]).withColumnRenamed("items", "subnets")
    lake_items = _ordered(lakes, SCOPE, "ordinal", [
        "name", "sku", "kind", F.col("access_tier").alias("accessTier"), F.lit(True).alias("isHnsEnabled"),
        "containers", "cors", F.col("network_default_action").alias("networkDefaultAction"),
        F.col("network_rules").alias("networkRules")]).withColumnRenamed("items", "accounts")
    conn_items = _ordered(connectors, ["workspace_id"], "ordinal", ["name", "location", "identity"]
                          ).withColumnRenamed("items", "connectors")
    empty_subnets = F.array().cast(subnet_items.schema["subnets"].dataType)
    empty_accounts = F.array().cast(lake_items.schema["accounts"].dataType)
    empty_conns = F.array().cast(conn_items.schema["connectors"].dataType)
    j = (normalized.join(subnet_items, "workspace_id", "left").join(lake_items, SCOPE, "left")
         .join(conn_items, "workspace_id", "left").join(endpoints, "workspace_id", "left"))
    accounts = F.coalesce("accounts", empty_accounts)
    conns = F.coalesce("connectors", empty_conns)
    config = F.struct(
        F.struct(F.col("subscription"), F.col("resource_group").alias("resourceGroup"),
                 F.col("name").alias("workspaceName")).alias("source"),
        F.struct("location", "sku", F.col("public_network_access").alias("publicNetworkAccess"),
                 F.col("required_nsg_rules").alias("requiredNsgRules"),
                 F.col("enable_no_public_ip").alias("enableNoPublicIp")).alias("workspace"),
        F.struct(F.col("has_vnet_injection").alias("hasVnetInjection"), F.col("vnet_name").alias("vnetName"),
                 F.col("vnet_address_space").alias("vnetAddressSpace"), F.col("host_subnet").alias("hostSubnet"),
                 F.col("container_subnet").alias("containerSubnet"),
                 F.coalesce("subnets", empty_subnets).alias("subnets")).alias("network"),
        F.struct(F.coalesce("enabled", F.lit(False)).alias("enabled"), F.col("subnet"),
                 F.col("group_id").alias("groupId")).alias("privateEndpoint"),
        F.struct(F.when(F.col("zone_present"), F.lit(ZONE)).alias("zoneName")).alias("privateDns"),
        F.struct((F.size(accounts) > 0).alias("hasAdlsGen2"), accounts.alias("storageAccounts"),
                 (F.size(conns) > 0).alias("hasAccessConnector"), conns.alias("accessConnectors"),
                 F.array().cast("array<string>").alias("mountPoints")).alias("storage"))
    return j.select("workspace_id", config.alias("config"))


def write_config(config: DataFrame, path: str) -> None:
    """Write one JSON document per workspace as JSON Lines (nulls kept)."""
    (config.select(F.to_json(F.struct("workspace_id", "config"), {"ignoreNullFields": "false"}).alias("value"))
     .write.mode("overwrite").text(path))


def _rows(df: DataFrame, kind: str, name, parent, attrs: dict) -> DataFrame:
    return df.select("workspace_id", F.lit(kind).alias("kind"), F.col(name).alias("name") if isinstance(name, str)
                     else name.alias("name"),
                     (F.col(parent) if isinstance(parent, str) else parent).cast("string").alias("parent"),
                     F.to_json(F.struct(*[(F.col(v) if isinstance(v, str) else v).alias(k)
                                          for k, v in attrs.items()])).alias("attrs"))


def target_resources(workspace_plan: DataFrame, network_plan: DataFrame, names: DataFrame,
                     containers: DataFrame, firewall: DataFrame, grants: DataFrame,
                     connector_plan: DataFrame) -> DataFrame:
    """Every resource the target should contain, one row each."""
    nets = network_plan.select("workspace_id", "vnet_name", "vnet_cidr").distinct()
    nsgs = network_plan.filter(F.col("nsg_name").isNotNull()).select("workspace_id", "nsg_name", "vnet_name").distinct()
    conn = connector_plan.join(workspace_plan.select("workspace_id", "resource_group"), "workspace_id")
    parts = [
        _rows(workspace_plan, "resource_group", "resource_group", "target_subscription", {"location": "location"}),
        _rows(workspace_plan, "workspace", "workspace_name", "resource_group",
              {"location": "location", "sku": "sku", "no_public_ip": "no_public_ip", "vnet": "vnet_name"}),
        _rows(nets, "network", "vnet_name", F.lit(None), {"cidr": "vnet_cidr"}),
        _rows(network_plan, "subnet", "subnet_name", "vnet_name",
              {"address_prefix": "address_prefix", "delegation": "delegation", "nsg": "nsg_name",
               "inside_cidr": "inside_cidr"}),
        _rows(nsgs, "security_group", "nsg_name", "vnet_name", {}),
        _rows(names, "storage_account", "storage_name", F.lit(None),
              {"index": "i", "source_account": "source_account", "name_collision": "name_collision"}),
        _rows(containers, "container", "container", "storage_name", {"position": "position"}),
        _rows(firewall, "firewall_rule", "subnet_name", "storage_name", {"vnet": "vnet_name"}),
        _rows(grants, "role_grant", "principal_id", "storage_name", {"principal_kind": "principal_kind"}),
        _rows(conn.filter(F.col("connector_name").isNotNull()), "access_connector", "connector_name",
              "resource_group", {}),
        _rows(conn.filter(F.col("endpoint_name").isNotNull()), "private_endpoint", "endpoint_name",
              "resource_group", {"connection": "connection_name", "group_id": "group_id"}),
        _rows(conn.filter(F.col("dns_zone").isNotNull()), "private_dns_zone", "dns_zone", "resource_group",
              {"link": "dns_link", "zone_group": "zone_group"}),
    ]
    return reduce(DataFrame.unionByName, parts)

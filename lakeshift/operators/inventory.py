"""Source resource inventories, normalised for the migration config.

Inputs are exported resource tables covering many workspaces. Each workspace
uses its latest export; each scope (subscription, resource group) its latest
resource listing. Joins are keyed by workspace or scope and touch metadata
only, so they stay small next to storage listings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshift.functions import json as J
from lakeshift.functions.columns import last_segment, present

SCOPE = ["subscription", "resource_group"]
# Group ID used when no private endpoint targets the workspace.
DEFAULT_GROUP = "ui_api"
# Private DNS zone of the workspace endpoint.
ZONE = "privatelink.analytics.example.net"

NORMALIZED_COLUMNS = ["workspace_id", "subscription", "resource_group", "name", "location", "sku",
                      "public_network_access", "required_nsg_rules", "enable_no_public_ip",
                      "has_vnet_injection", "vnet_name", "host_subnet", "container_subnet",
                      "vnet_address_space"]

VNET_TYPE = "network/virtualNetworks"
ENDPOINT_TYPE = "network/privateEndpoints"
DNS_ZONE_TYPE = "network/privateDnsZones"
CONNECTOR_TYPE = "analytics/accessConnectors"


def latest_workspaces(exports: DataFrame) -> DataFrame:
    """Each workspace's most recent export (ties are identical copies)."""
    cols = [c for c in exports.columns if c != "workspace_id"]
    latest = F.max_by(F.struct(*cols), F.col("exported_at"))
    return (exports.groupBy("workspace_id").agg(latest.alias("w"))
            .select("workspace_id", *[F.col(f"w.{c}").alias(c) for c in cols]))


def latest_scope_listing(listing: DataFrame) -> DataFrame:
    """Resource rows of each scope's latest listing, repeats once."""
    last = listing.groupBy(*SCOPE).agg(F.max("listed_at").alias("listed_at"))
    return listing.join(last, [*SCOPE, "listed_at"], "left_semi").dropDuplicates(["id", "listed_at"])


def latest_networks(listing: DataFrame) -> DataFrame:
    """Latest listed properties of each virtual network by scope and name."""
    latest = F.max_by("properties", F.struct("listed_at", "ordinal"))
    return (listing.filter(F.col("type") == VNET_TYPE)
            .groupBy(*SCOPE, "name").agg(latest.alias("properties")))


def normalize_workspaces(exports: DataFrame, listing: DataFrame) -> DataFrame:
    """Location, SKU, access settings, injection and network per workspace."""
    w = latest_workspaces(exports)
    vnet_id = F.col("parameters.customVirtualNetworkId.value")
    injected = present(vnet_id).isNotNull()
    flat = w.select(
        "workspace_id", *SCOPE, "name", "location",
        F.col("sku.name").alias("sku"),
        F.coalesce("publicNetworkAccess", F.lit("Enabled")).alias("public_network_access"),
        F.coalesce("requiredNsgRules", F.lit("AllRules")).alias("required_nsg_rules"),
        F.col("parameters.enableNoPublicIp.value").alias("enable_no_public_ip"),
        injected.alias("has_vnet_injection"),
        F.when(injected, last_segment(vnet_id)).alias("vnet_name"),
        F.col("parameters.customPublicSubnetName.value").alias("host_subnet"),
        F.col("parameters.customPrivateSubnetName.value").alias("container_subnet"))
    nets = latest_networks(listing).select(
        *SCOPE, F.col("name").alias("vnet_name"),
        J.as_string(J.parse(F.col("properties")), "$.addressSpace.addressPrefixes[0]")
        .alias("vnet_address_space"))
    return flat.join(nets, SCOPE + ["vnet_name"], "left").select(*NORMALIZED_COLUMNS)


def normalize_subnets(normalized: DataFrame, listing: DataFrame) -> DataFrame:
    """Subnets of each injected workspace's network, in listing order."""
    nets = latest_networks(listing).withColumnRenamed("name", "vnet_name")
    injected = normalized.filter(F.col("has_vnet_injection")).select("workspace_id", *SCOPE, "vnet_name")
    subnets = J.as_array(J.parse(F.col("properties")), "$.subnets")
    s = F.col("s")
    nsg = J.get(s, "$.networkSecurityGroup")
    delegations = J.as_array(s, "$.delegations")
    return (injected.join(nets, SCOPE + ["vnet_name"])
            .select("workspace_id", F.posexplode(subnets).alias("position", "s"))
            .select("workspace_id", F.col("position").cast("int").alias("position"),
                    J.as_string(s, "$.name").alias("subnet_name"),
                    J.as_string(s, "$.addressPrefix").alias("address_prefix"),
                    F.coalesce(F.transform(
                        F.filter(delegations, lambda d: J.as_string(d, "$.serviceName").isNotNull()),
                        lambda d: J.as_string(d, "$.serviceName")),
                        F.array().cast("array<string>")).alias("delegations"),
                    (nsg.isNotNull() & ~F.coalesce(F.is_variant_null(nsg), F.lit(False))).alias("has_nsg"),
                    J.as_string(s, "$.networkSecurityGroup.id").alias("nsg_id")))


def distinct_security_groups(subnets: DataFrame) -> DataFrame:
    """Distinct non-empty security group IDs per workspace, sorted by code
    point and numbered from 0."""
    ids = (subnets.filter(F.col("nsg_id").isNotNull() & (F.col("nsg_id") != ""))
           .groupBy("workspace_id").agg(F.array_sort(F.collect_set("nsg_id")).alias("ids")))
    return (ids.select("workspace_id", F.posexplode("ids").alias("idx", "nsg_id"))
            .select("workspace_id", F.col("idx").cast("int").alias("idx"), "nsg_id",
                    last_segment("nsg_id").alias("nsg_name")))


def lake_accounts(accounts: DataFrame) -> DataFrame:
    """Hierarchical-namespace accounts with defaults applied."""
    return (accounts.filter(F.col("isHnsEnabled") == F.lit(True))
            .select(*SCOPE, "name", "ordinal", F.col("sku.name").alias("sku"), "kind",
                    F.coalesce("accessTier", F.lit("Hot")).alias("access_tier"),
                    F.coalesce("networkRuleSet.defaultAction", F.lit("Allow")).alias("network_default_action"),
                    F.coalesce("containers", F.array().cast("array<string>")).alias("containers"),
                    F.coalesce("cors", F.lit("[]")).alias("cors"),
                    F.coalesce("networkRules", F.lit("{}")).alias("network_rules")))


def match_private_endpoints(exports: DataFrame, listing: DataFrame) -> DataFrame:
    """Each workspace's private endpoint: the last endpoint in listing order
    whose first connection targets the workspace, and whether the DNS zone exists."""
    w = latest_workspaces(exports).select("workspace_id", *SCOPE, "resource_id")
    scoped = latest_scope_listing(listing)
    v = J.parse(F.col("properties"))
    first = J.get(v, "$.privateLinkServiceConnections[0]")
    endpoints = (scoped.filter(F.col("type") == ENDPOINT_TYPE)
                 .select(*SCOPE, "ordinal", "name",
                         J.as_string(first, "$.privateLinkServiceId").alias("resource_id"),
                         last_segment(J.as_string(v, "$.subnet.id")).alias("subnet"),
                         J.as_string(first, "$.groupIds[0]").alias("group_id"))
                 .filter(F.col("resource_id").isNotNull()))
    winners = (w.join(endpoints, SCOPE + ["resource_id"])
               .groupBy("workspace_id")
               .agg(F.max_by(F.struct("name", "subnet", "group_id"), "ordinal").alias("m")))
    zones = (scoped.filter((F.col("type") == DNS_ZONE_TYPE) & (F.col("name") == ZONE))
             .select(*SCOPE).distinct().withColumn("zone_present", F.lit(True)))
    return (w.join(winners, "workspace_id", "left").join(zones, SCOPE, "left")
            .select("workspace_id", F.col("m").isNotNull().alias("enabled"),
                    F.col("m.name").alias("endpoint_name"), F.col("m.subnet").alias("subnet"),
                    F.when(F.col("m").isNull(), F.lit(DEFAULT_GROUP)).otherwise(F.col("m.group_id"))
                    .alias("group_id"),
                    F.coalesce("zone_present", F.lit(False)).alias("zone_present")))


def access_connectors(exports: DataFrame, listing: DataFrame) -> DataFrame:
    """Access connectors in each workspace's scope: name, location, position
    and identity as JSON text."""
    w = latest_workspaces(exports).select("workspace_id", *SCOPE)
    identity = J.get(J.parse(F.col("properties")), "$.identity")
    conns = (latest_scope_listing(listing).filter(F.col("type") == CONNECTOR_TYPE)
             .select(*SCOPE, "name", "location", "ordinal",
                     F.when(~F.is_variant_null(identity), J.to_text(identity)).alias("identity")))
    return w.join(conns, SCOPE).select("workspace_id", "name", "location", "ordinal", "identity")

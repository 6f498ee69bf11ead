"""Target resources derived from the source inventory and the move requests.

Nothing here calls a cloud API: each function states, as rows, what the target
must contain so that provisioning can be planned, reviewed and diffed. A
target field that is NULL, '' or 'null' counts as absent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeshift.functions.columns import ascii_lower, present
from lakeshift.functions.network import cidr_within
from lakeshift.operators.inventory import SCOPE, ZONE, latest_workspaces

STORAGE_NAME_LIMIT = 24


def target_storage_names(targets: DataFrame, exports: DataFrame, lakes: DataFrame) -> DataFrame:
    """One target storage name per lake account of each migrated workspace's
    scope, numbered ``i`` by listing order, with collisions flagged.

    A requested name is used only when the scope has exactly one lake account;
    otherwise the name is the workspace name reduced to [a-z0-9], plus
    ``adls<i>``, cut to 24 characters.
    """
    scope = latest_workspaces(exports).select("workspace_id", *SCOPE)
    per_ws = Window.partitionBy("workspace_id")
    rows = (targets.select("workspace_id", "target_workspace_name", "storage_name")
            .join(scope, "workspace_id")
            .join(lakes.select(*SCOPE, F.col("name").alias("source_account"), "ordinal"), SCOPE)
            .withColumn("i", (F.row_number().over(per_ws.orderBy("ordinal", "source_account")) - 1).cast("int"))
            .withColumn("n_lakes", F.count(F.lit(1)).over(per_ws)))
    derived = F.substring(F.concat(F.regexp_replace(ascii_lower("target_workspace_name"), "[^a-z0-9]", ""),
                                   F.lit("adls"), F.col("i").cast("string")), 1, STORAGE_NAME_LIMIT)
    requested = present("storage_name")
    named = rows.select("workspace_id", "i", "source_account",
                        F.when((F.col("n_lakes") == 1) & requested.isNotNull(), requested)
                        .otherwise(derived).alias("storage_name"))
    return named.withColumn("name_collision",
                            F.count(F.lit(1)).over(Window.partitionBy("storage_name")) > 1)


def target_network_plan(targets: DataFrame, normalized: DataFrame, subnets: DataFrame) -> DataFrame:
    """Target network, subnet and security group of each migrated injected
    workspace, one row per source subnet, with a fit check against the CIDR."""
    ws = (targets.join(normalized.filter(F.col("has_vnet_injection"))
                       .select("workspace_id", "vnet_address_space"), "workspace_id")
          .select("workspace_id", "target_workspace_name",
                  F.coalesce(present("vnet_name"), F.concat(F.lit("vnet-"), F.col("target_workspace_name")))
                  .alias("vnet_name"),
                  F.coalesce(present("vnet_cidr"), F.col("vnet_address_space")).alias("vnet_cidr")))
    return (ws.join(subnets, "workspace_id")
            .select("workspace_id", "subnet_name", "vnet_name", "vnet_cidr", "address_prefix",
                    F.get(F.col("delegations"), 0).alias("delegation"),
                    F.when(F.col("has_nsg"), F.concat(F.lit("nsg-"), F.col("target_workspace_name")))
                    .alias("nsg_name"),
                    cidr_within(F.col("address_prefix"), F.col("vnet_cidr")).alias("inside_cidr")))


def planned_vnet_names(targets: DataFrame, normalized: DataFrame) -> DataFrame:
    """Planned target network name of each migrated injected workspace."""
    return (targets.join(normalized.filter(F.col("has_vnet_injection")).select("workspace_id"), "workspace_id")
            .select("workspace_id",
                    F.coalesce(present("vnet_name"), F.concat(F.lit("vnet-"), F.col("target_workspace_name")))
                    .alias("vnet_name")))


def target_workspace_plan(targets: DataFrame, normalized: DataFrame) -> DataFrame:
    """Target resource group and workspace per migrated workspace."""
    n = normalized.select("workspace_id", F.col("location").alias("source_location"), "sku",
                          "has_vnet_injection", "enable_no_public_ip")
    return (targets.drop("vnet_name").join(n, "workspace_id", "left")
            .join(planned_vnet_names(targets, normalized).withColumnRenamed("vnet_name", "planned_vnet"),
                  "workspace_id", "left")
            .select("workspace_id", "target_subscription",
                    F.col("target_resource_group").alias("resource_group"),
                    F.col("target_workspace_name").alias("workspace_name"),
                    F.coalesce(present("location"), F.col("source_location")).alias("location"),
                    "sku", "has_vnet_injection",
                    F.when(F.col("has_vnet_injection"), F.col("enable_no_public_ip")).alias("no_public_ip"),
                    F.when(F.col("has_vnet_injection"), F.col("planned_vnet")).alias("vnet_name")))


def target_container_plan(names: DataFrame, lakes: DataFrame) -> DataFrame:
    """Containers to create in each target account, in source listing order."""
    return (names.join(lakes.select(F.col("name").alias("source_account"), "containers"), "source_account")
            .select("workspace_id", "i", "storage_name",
                    F.posexplode("containers").alias("position", "container"))
            .withColumn("position", F.col("position").cast("int")))


def target_firewall_rules(names: DataFrame, lakes: DataFrame, subnets: DataFrame,
                          vnets: DataFrame) -> DataFrame:
    """Firewall rules: each denying lake account of a migrated injected
    workspace with each of its source subnets."""
    denying = (names.join(lakes.select(F.col("name").alias("source_account"), "network_default_action"),
                          "source_account")
               .filter(F.col("network_default_action") == "Deny"))
    return (denying.join(vnets, "workspace_id")
            .join(subnets.select("workspace_id", "subnet_name"), "workspace_id")
            .select("workspace_id", "i", "storage_name", "subnet_name", "vnet_name"))


def target_role_grants(names: DataFrame, targets: DataFrame) -> DataFrame:
    """Role grants of each present workspace or connector principal on each
    target storage account."""
    principals = targets.select("workspace_id", F.explode(F.array(
        F.struct(F.lit("workspace").alias("principal_kind"), present("workspace_principal").alias("principal_id")),
        F.struct(F.lit("connector").alias("principal_kind"), present("connector_principal").alias("principal_id")),
    )).alias("p")).select("workspace_id", "p.principal_kind", F.col("p.principal_id").alias("principal_id"))
    return (names.join(principals.filter(F.col("principal_id").isNotNull()), "workspace_id")
            .select("workspace_id", "i", "storage_name", "principal_kind", "principal_id"))


def target_connector_and_endpoint_plan(targets: DataFrame, normalized: DataFrame, exports: DataFrame,
                                       lakes: DataFrame, connectors: DataFrame, endpoints: DataFrame,
                                       vnets: DataFrame) -> DataFrame:
    """Access connector, private endpoint and DNS resources per migrated
    workspace, following the source's connector, storage and endpoint findings."""
    scope = latest_workspaces(exports).select("workspace_id", *SCOPE)
    has_lake = (scope.join(lakes.select(*SCOPE), SCOPE, "left_semi").select("workspace_id")
                .withColumn("has_lake", F.lit(True)))
    has_conn = connectors.select("workspace_id").distinct().withColumn("has_connector", F.lit(True))
    ws = F.col("target_workspace_name")
    base = (targets.select("workspace_id", "target_workspace_name")
            .join(has_lake, "workspace_id", "left").join(has_conn, "workspace_id", "left")
            .join(normalized.select("workspace_id", "has_vnet_injection"), "workspace_id", "left")
            .join(endpoints.select("workspace_id", "enabled", "group_id"), "workspace_id", "left")
            .join(vnets, "workspace_id", "left"))
    with_pe = F.coalesce(F.col("enabled") & F.col("has_vnet_injection"), F.lit(False))
    return base.select(
        "workspace_id",
        F.when(F.coalesce("has_lake", F.lit(False)) | F.coalesce("has_connector", F.lit(False)),
               F.concat(F.lit("ac-"), ws)).alias("connector_name"),
        F.when(with_pe, F.concat(F.lit("pe-"), ws)).alias("endpoint_name"),
        F.when(with_pe, F.concat(F.lit("pe-conn-"), ws)).alias("connection_name"),
        F.when(with_pe, F.col("group_id")).alias("group_id"),
        F.when(with_pe, F.lit(ZONE)).alias("dns_zone"),
        F.when(with_pe, F.concat(F.lit("link-"), F.col("vnet_name"))).alias("dns_link"),
        F.when(with_pe, F.lit("default")).alias("zone_group"))

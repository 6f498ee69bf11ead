"""Jobs over resource inventories: normalising the source and planning the target."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeshift.operators import inventory, targets
from lakeshift.sources.tables import read_table


class _Inputs:
    """The inventory tables and their normalised forms for one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.exports = read_table(spark, root, "workspace_exports")
        self.listing = read_table(spark, root, "resource_listing")
        self.accounts = read_table(spark, root, "storage_accounts")
        self.targets = read_table(spark, root, "migration_targets")

    @property
    def normalized(self) -> DataFrame:
        return inventory.normalize_workspaces(self.exports, self.listing)

    @property
    def subnets(self) -> DataFrame:
        return inventory.normalize_subnets(self.normalized, self.listing)

    @property
    def lakes(self) -> DataFrame:
        return inventory.lake_accounts(self.accounts)

    @property
    def names(self) -> DataFrame:
        return targets.target_storage_names(self.targets, self.exports, self.lakes)

    @property
    def vnets(self) -> DataFrame:
        return targets.planned_vnet_names(self.targets, self.normalized)


def normalize_workspaces(spark: SparkSession, root: str) -> DataFrame:
    return _Inputs(spark, root).normalized


def normalize_subnets(spark: SparkSession, root: str) -> DataFrame:
    return _Inputs(spark, root).subnets.drop("nsg_id")


def distinct_security_groups(spark: SparkSession, root: str) -> DataFrame:
    return inventory.distinct_security_groups(_Inputs(spark, root).subnets)


def lake_accounts(spark: SparkSession, root: str) -> DataFrame:
    return _Inputs(spark, root).lakes


def match_private_endpoints(spark: SparkSession, root: str) -> DataFrame:
    i = _Inputs(spark, root)
    return inventory.match_private_endpoints(i.exports, i.listing)


def access_connectors(spark: SparkSession, root: str) -> DataFrame:
    i = _Inputs(spark, root)
    return inventory.access_connectors(i.exports, i.listing)


def target_storage_names(spark: SparkSession, root: str) -> DataFrame:
    return _Inputs(spark, root).names


def target_workspace_plan(spark: SparkSession, root: str) -> DataFrame:
    i = _Inputs(spark, root)
    return targets.target_workspace_plan(i.targets, i.normalized)


def target_network_plan(spark: SparkSession, root: str) -> DataFrame:
    i = _Inputs(spark, root)
    return targets.target_network_plan(i.targets, i.normalized, i.subnets)


def target_container_plan(spark: SparkSession, root: str) -> DataFrame:
    i = _Inputs(spark, root)
    return targets.target_container_plan(i.names, i.lakes)


def target_firewall_rules(spark: SparkSession, root: str) -> DataFrame:
    i = _Inputs(spark, root)
    return targets.target_firewall_rules(i.names, i.lakes, i.subnets, i.vnets)


def target_role_grants(spark: SparkSession, root: str) -> DataFrame:
    i = _Inputs(spark, root)
    return targets.target_role_grants(i.names, i.targets)


def target_connector_and_endpoint_plan(spark: SparkSession, root: str) -> DataFrame:
    i = _Inputs(spark, root)
    return targets.target_connector_and_endpoint_plan(
        i.targets, i.normalized, i.exports, i.lakes,
        inventory.access_connectors(i.exports, i.listing),
        inventory.match_private_endpoints(i.exports, i.listing), i.vnets)

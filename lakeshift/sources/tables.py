"""Explicit schemas for the migration inventory tables and a reader for them.

Reading with a fixed schema keeps jobs independent of file footers, makes a
drifted export fail early, and lets the scan prune columns and push filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "workspace_exports": (
        "workspace_id bigint, resource_id string, subscription string, resource_group string, "
        "name string, location string, sku struct<name: string>, publicNetworkAccess string, "
        "requiredNsgRules string, parameters struct<enableNoPublicIp: struct<value: boolean>, "
        "customVirtualNetworkId: struct<value: string>, customPublicSubnetName: struct<value: string>, "
        "customPrivateSubnetName: struct<value: string>>, exported_at timestamp"),
    "storage_accounts": (
        "id string, subscription string, resource_group string, name string, ordinal int, "
        "location string, sku struct<name: string>, kind string, accessTier string, "
        "isHnsEnabled boolean, networkRuleSet struct<defaultAction: string>, cors string, "
        "networkRules string, containers array<string>"),
    "resource_listing": (
        "id string, type string, subscription string, resource_group string, name string, "
        "location string, ordinal int, properties string, listed_at timestamp"),
    "migration_targets": (
        "workspace_id bigint, target_subscription string, target_resource_group string, "
        "target_workspace_name string, vnet_name string, location string, vnet_cidr string, "
        "storage_name string, workspace_principal string, connector_principal string"),
    "workspace_objects": (
        "workspace_id bigint, side string, path string, object_type string, language string, "
        "size_bytes bigint, modified_at timestamp, content_sha256 string"),
    "api_documents": (
        "doc_id bigint, workspace_id bigint, side string, kind string, scope string, page int, "
        "fetched_at timestamp, body string"),
    "job_exports": "workspace_id bigint, job_id bigint, fetched_at timestamp, body string",
    "job_create_log": "workspace_id bigint, old_job_id bigint, attempt_at timestamp, response string",
    "table_catalog": (
        "workspace_id bigint, full_name string, table_type string, data_format string, "
        "location string, partition_columns array<string>, size_bytes bigint, num_files bigint, "
        "created_at timestamp, listed_at timestamp"),
    "sync_pairs": (
        "pair_id bigint, workspace_id bigint, source_account string, target_account string, "
        "requested_at timestamp"),
    "blob_listing": (
        "account string, container string, path string, side string, size_bytes bigint, "
        "mtime timestamp, content_md5 string, access_tier string, listed_at timestamp"),
    "blob_contents": (
        "account string, container string, path string, side string, size_bytes bigint, "
        "mtime timestamp, content binary"),
    "copy_ledger": (
        "entry_id bigint, run_id bigint, workspace_id bigint, source_account string, "
        "target_account string, container string, path string, attempt int, status string, "
        "bytes_copied bigint, started_at timestamp, finished_at timestamp, logged_at timestamp, "
        "error_code string"),
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under an inventory folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read inventory table ``name`` from ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Inventory:
    """Lazy access to every inventory table under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)

"""Jobs over storage listings: sizing, profiling, sync planning and reconciling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeshift.operators import manifest, storage, sync
from lakeshift.session import run_dir
from lakeshift.sources.tables import read_table


def scan_blob_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Both sides' listings as one manifest row per object, written partitioned
    by account and read back."""
    out = f"{run_dir(spark, 'manifest')}/manifest"
    manifest.write_manifest(manifest.scan_manifest(read_table(spark, root, "blob_listing")), out)
    return manifest.read_manifest(spark, out)


def container_sizes(spark: SparkSession, root: str) -> DataFrame:
    return storage.container_sizes(read_table(spark, root, "blob_listing"),
                                   read_table(spark, root, "storage_accounts"))


def small_files_by_container(spark: SparkSession, root: str) -> DataFrame:
    return storage.small_files_by_container(read_table(spark, root, "blob_listing"))


def stale_data_by_container(spark: SparkSession, root: str) -> DataFrame:
    return storage.stale_data_by_container(read_table(spark, root, "blob_listing"))


def directory_size_rollup(spark: SparkSession, root: str) -> DataFrame:
    return storage.directory_size_rollup(read_table(spark, root, "blob_listing"))


def duplicate_content_groups(spark: SparkSession, root: str) -> DataFrame:
    return storage.duplicate_content_groups(read_table(spark, root, "blob_listing"))


def listing_quality_by_account(spark: SparkSession, root: str) -> DataFrame:
    return storage.listing_quality_by_account(read_table(spark, root, "blob_listing"))


def _plan(spark: SparkSession, root: str) -> DataFrame:
    return sync.sync_plan(read_table(spark, root, "blob_listing"),
                          read_table(spark, root, "sync_pairs"))


def sync_plan(spark: SparkSession, root: str) -> DataFrame:
    """The dry-run plan, written as a table partitioned by action and read back."""
    out = f"{run_dir(spark, 'sync_plan')}/plan"
    sync.write_plan(_plan(spark, root).select(*sync.PLAN_COLUMNS), out)
    return spark.read.parquet(out).select(*sync.PLAN_COLUMNS)


def sync_backlog_by_container(spark: SparkSession, root: str) -> DataFrame:
    return sync.sync_backlog_by_container(_plan(spark, root))


def workspace_sync_volume(spark: SparkSession, root: str) -> DataFrame:
    return sync.workspace_sync_volume(_plan(spark, root))


def reconcile_blob_contents(spark: SparkSession, root: str) -> DataFrame:
    return sync.reconcile_blob_contents(read_table(spark, root, "blob_listing"),
                                        read_table(spark, root, "sync_pairs"))

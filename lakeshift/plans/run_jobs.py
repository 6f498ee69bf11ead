"""Whole-migration jobs: the source config, the target plan and the full run."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.operators import config, inventory, ledger, secrets, sync, tables, targets, workspace
from lakeshift.plans import metadata_jobs, workspace_jobs
from lakeshift.plans.inventory_jobs import _Inputs
from lakeshift.session import run_dir
from lakeshift.sources import mapping_file
from lakeshift.sources.tables import read_table

log = logging.getLogger(__name__)


def _config(spark: SparkSession, root: str) -> DataFrame:
    i = _Inputs(spark, root)
    return config.source_config(i.normalized, i.subnets, i.lakes,
                                inventory.access_connectors(i.exports, i.listing),
                                inventory.match_private_endpoints(i.exports, i.listing))


def export_source_config(spark: SparkSession, root: str) -> DataFrame:
    """One six-section config document per source workspace, written as JSON
    Lines and read back as (workspace_id, config JSON text)."""
    out = f"{run_dir(spark, 'export_source_config')}/config"
    config.write_config(_config(spark, root), out)
    docs = spark.read.text(out)
    return docs.select(F.get_json_object("value", "$.workspace_id").cast("bigint").alias("workspace_id"),
                       F.to_json(F.parse_json(F.get_json_object("value", "$.config"))).alias("config"))


def plan_target_resources(spark: SparkSession, root: str) -> DataFrame:
    """Every resource the target should hold, per migrated workspace."""
    i = _Inputs(spark, root)
    names = i.names
    network = targets.target_network_plan(i.targets, i.normalized, i.subnets)
    return config.target_resources(
        targets.target_workspace_plan(i.targets, i.normalized), network, names,
        targets.target_container_plan(names, i.lakes),
        targets.target_firewall_rules(names, i.lakes, i.subnets, i.vnets),
        targets.target_role_grants(names, i.targets),
        targets.target_connector_and_endpoint_plan(
            i.targets, i.normalized, i.exports, i.lakes, inventory.access_connectors(i.exports, i.listing),
            inventory.match_private_endpoints(i.exports, i.listing), i.vnets))


def workspace_migration_run(spark: SparkSession, root: str) -> DataFrame:
    """End-to-end move of every workspace in the inventory.

    Writes, under one run folder: the source config, the target resource plan,
    the notebook check, the secret put requests, the cleaned job documents and
    mapping files, the storage sync plan and the remaining copies, the catalog tables' moves, the
    validation checklist and the report. Returns the report. Each artifact is
    written once and later steps read it back, so no step is computed twice.
    """
    folder = run_dir(spark, "workspace_migration_run")
    config.write_config(_config(spark, root), f"{folder}/config")
    plan_target_resources(spark, root).write.mode("overwrite").parquet(f"{folder}/target_resources")
    docs = read_table(spark, root, "api_documents")
    secrets.secret_put_requests(docs, metadata_jobs.RUN_EPOCH).write.mode("overwrite").parquet(
        f"{folder}/secret_put_requests")
    jobs = metadata_jobs.migrated_jobs(spark, root)
    jobs.write.mode("overwrite").parquet(f"{folder}/jobs")
    jobs = spark.read.parquet(f"{folder}/jobs")
    metadata_jobs.write_documents(jobs, f"{folder}/job_requests")
    mapping_file.write_mapping(jobs.select(*metadata_jobs.MAPPING_COLUMNS), f"{folder}/job_mapping")
    listing = read_table(spark, root, "blob_listing")
    pairs = read_table(spark, root, "sync_pairs")
    sync.write_plan(sync.sync_plan(listing, pairs), f"{folder}/sync_plan")
    ledger.resume_plan(listing, pairs, read_table(spark, root, "copy_ledger")).write.mode("overwrite").parquet(
        f"{folder}/remaining_copies")
    tables.migrate_catalog_tables(read_table(spark, root, "table_catalog"), pairs).write.parquet(f"{folder}/tables")
    notebooks = workspace_jobs.migrate_notebooks(spark, root)
    notebooks.write.mode("overwrite").parquet(f"{folder}/notebooks")
    notebooks = spark.read.parquet(f"{folder}/notebooks")
    storage = sync.reconcile_blob_contents(listing, pairs)
    storage.write.mode("overwrite").parquet(f"{folder}/storage_check")
    workspace.validate_migration(notebooks, jobs, spark.read.parquet(f"{folder}/storage_check"), sync.current_pairs(pairs)).write.mode(
        "overwrite").parquet(f"{folder}/validation")
    report = workspace.migration_report(
        notebooks, secrets.migrate_secret_scopes(docs), jobs, workspace_jobs.ledger_containers(spark, root),
        workspace_jobs.paired_source_bytes(spark, root))
    report.write.mode("overwrite").parquet(f"{folder}/report")
    log.info("migration run written to %s", folder)
    return spark.read.parquet(f"{folder}/report")

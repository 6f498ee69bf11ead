"""Jobs over workspace metadata: listings, job definitions and secrets."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.functions import json as J
from lakeshift.operators import jobs, secrets
from lakeshift.session import run_dir, saved
from lakeshift.sources import listings, mapping_file
from lakeshift.sources.tables import read_table

log = logging.getLogger(__name__)

RUN_EPOCH = 1782842400


def write_documents(docs: DataFrame, path: str) -> None:
    """Write each ``doc`` as a line of JSON under its workspace's folder: one file,
    or several for a workspace that is too large for one task."""
    (docs.filter("doc is not null").select("workspace_id", "doc").hint("rebalance", "workspace_id")
     .write.partitionBy("workspace_id").text(path))


def read_listing_documents(spark: SparkSession, root: str) -> DataFrame:
    """Listing responses as one row per element; documents that yield no
    element are counted per kind and logged."""
    docs = read_table(spark, root, "api_documents")
    for row in listings.empty_listing_counts(docs).collect():
        log.info("%s: %d of %d documents give no rows", row.kind, row.n_without_rows, row.n_documents)
    return listings.read_listing_documents(docs)


def read_secret_values(spark: SparkSession, root: str) -> DataFrame:
    return (listings.read_secret_values(read_table(spark, root, "api_documents"))
            .select("doc_id", "workspace_id", "scope", "key", "value"))


def sanitize_job_documents(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned latest job settings, also written as JSON Lines per workspace."""
    docs = saved(jobs.sanitize_job_documents(read_table(spark, root, "job_exports")), "sanitize_job_documents")
    write_documents(docs, f"{run_dir(spark, 'sanitize_job_documents')}/documents")
    return docs


def sanitize_job_tasks(spark: SparkSession, root: str) -> DataFrame:
    return jobs.sanitize_job_tasks(jobs.sanitize_job_documents(read_table(spark, root, "job_exports")))


def remap_cluster_ids(spark: SparkSession, root: str) -> DataFrame:
    return jobs.remap_cluster_ids(read_table(spark, root, "job_exports"),
                                  read_table(spark, root, "api_documents"))


def migrate_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Every source cluster with its definition for re-creation and what the target
    has under its name. Definitions of missing clusters are written as JSON Lines."""
    clusters = saved(jobs.migrate_clusters(read_table(spark, root, "api_documents")), "migrate_clusters")
    write_documents(clusters.filter("status = 'missing'").withColumnRenamed("definition", "doc"),
                    f"{run_dir(spark, 'migrate_clusters')}/requests")
    return clusters


def rewrite_jobs_for_target(spark: SparkSession, root: str) -> DataFrame:
    """Every exported job bound to the target's clusters, also written as JSON Lines
    per workspace."""
    rewritten = saved(jobs.rewrite_jobs(read_table(spark, root, "job_exports"), read_table(spark, root, "api_documents")),
                      "rewrite_jobs_for_target")
    write_documents(rewritten.withColumnRenamed("definition", "doc"), f"{run_dir(spark, 'rewrite_jobs_for_target')}/definitions")
    return rewritten


def job_notebook_check(spark: SparkSession, root: str) -> DataFrame:
    return jobs.check_notebooks(read_table(spark, root, "job_exports"), read_table(spark, root, "workspace_objects"))


def jobs_with_unmapped_clusters(spark: SparkSession, root: str) -> DataFrame:
    return jobs.jobs_with_unmapped_clusters(remap_cluster_ids(spark, root))


def listed_jobs(documents: DataFrame) -> DataFrame:
    """(workspace_id, job_id) of integer job IDs in source job listings."""
    elements = listings.listing_elements(
        documents.filter((F.col("side") == "source") & (F.col("kind") == "job_list")))
    return (elements.select("workspace_id", J.as_integer(F.col("element"), "$.job_id").alias("job_id"))
            .filter(F.col("job_id").isNotNull()))


def migrated_jobs(spark: SparkSession, root: str) -> DataFrame:
    """Listed and exported jobs with cleaned name, task count, behaviour change,
    new ID and cleaned document."""
    return jobs.migrate_jobs(listed_jobs(read_table(spark, root, "api_documents")),
                             read_table(spark, root, "job_exports"),
                             read_table(spark, root, "job_create_log"))


MAPPING_COLUMNS = ["workspace_id", "old_job_id", "new_job_id", "name"]


def migrate_jobs(spark: SparkSession, root: str) -> DataFrame:
    """Recreate listed jobs: writes the cleaned documents (the create requests)
    as JSON Lines and the old,new,name mapping file per workspace, then returns
    the mapping read back with each job's task count and behaviour flag."""
    folder = run_dir(spark, "migrate_jobs")
    summary = saved(migrated_jobs(spark, root), "migrate_jobs")
    write_documents(summary, f"{folder}/requests")
    mapping_file.write_mapping(summary.select(*MAPPING_COLUMNS), f"{folder}/mapping")
    back = mapping_file.read_mapping(spark, f"{folder}/mapping")
    return (back.join(summary.select("workspace_id", "old_job_id", "n_tasks", "behaviour_changed"),
                      ["workspace_id", "old_job_id"])
            .select("workspace_id", "old_job_id", "new_job_id", "name", "n_tasks", "behaviour_changed"))


def job_cutover_plan(spark: SparkSession, root: str) -> DataFrame:
    """Which schedules to switch on in the target once the source jobs are paused."""
    return jobs.cutover_plan(migrated_jobs(spark, root), read_table(spark, root, "job_exports"))


def job_mapping_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Write each workspace's mapping file and read it back."""
    out = f"{run_dir(spark, 'job_mapping')}/mapping"
    mapping_file.write_mapping(migrated_jobs(spark, root).select(*MAPPING_COLUMNS), out)
    return mapping_file.read_mapping(spark, out)


def failed_job_creates(spark: SparkSession, root: str) -> DataFrame:
    return jobs.failed_job_creates(migrated_jobs(spark, root), read_table(spark, root, "job_create_log"))


def duplicate_job_creates(spark: SparkSession, root: str) -> DataFrame:
    return jobs.duplicate_job_creates(read_table(spark, root, "job_create_log"))


def job_name_collisions(spark: SparkSession, root: str) -> DataFrame:
    return jobs.job_name_collisions(migrated_jobs(spark, root))


def migrated_secrets(spark: SparkSession, root: str) -> DataFrame:
    return secrets.migrate_secret_scopes(read_table(spark, root, "api_documents"))


def migrate_secret_scopes(spark: SparkSession, root: str) -> DataFrame:
    """Scopes and keys to recreate, each flagged when it gets a placeholder.

    The put requests are written to the run folder for the target writer, without
    supplied values.
    """
    docs = read_table(spark, root, "api_documents")
    out = f"{run_dir(spark, 'migrate_secret_scopes')}/put_requests"
    secrets.secret_put_requests(docs, RUN_EPOCH).write.mode("overwrite").parquet(out)
    return secrets.migrate_secret_scopes(docs)


def placeholder_secrets_by_scope(spark: SparkSession, root: str) -> DataFrame:
    return secrets.placeholder_secrets_by_scope(migrated_secrets(spark, root))


def unused_secret_values(spark: SparkSession, root: str) -> DataFrame:
    docs = read_table(spark, root, "api_documents")
    return secrets.unused_secret_values(docs, secrets.migrate_secret_scopes(docs))

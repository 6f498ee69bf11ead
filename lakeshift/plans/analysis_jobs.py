"""Jobs that estimate, validate or analyse graphs: sketches, audits, quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeshift.operators import approx, job_graph, quality, sync
from lakeshift.session import run_dir, saved
from lakeshift.sources.tables import read_table


def approx_distinct_objects_by_account(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_distinct_objects_by_account(read_table(spark, root, "blob_listing"))


def approx_size_quantiles_by_container(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_size_quantiles_by_container(read_table(spark, root, "blob_listing"))


def approx_heavy_prefixes(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_heavy_prefixes(read_table(spark, root, "blob_listing"))


def sampled_digest_audit(spark: SparkSession, root: str) -> DataFrame:
    return approx.sampled_digest_audit(saved(sync.reconcile_blob_contents(
        read_table(spark, root, "blob_listing"), read_table(spark, root, "sync_pairs")), "sampled_digest_audit"))


def quarantine_malformed_documents(spark: SparkSession, root: str) -> DataFrame:
    tables = {name: read_table(spark, root, name) for name in quality.DOCUMENT_SOURCES}
    return quality.quarantine_invalid(spark, tables, f"{run_dir(spark, 'quarantine')}")


def task_dependency_depth(spark: SparkSession, root: str) -> DataFrame:
    return job_graph.task_dependency_depth(read_table(spark, root, "job_exports"))


def job_graph_problems(spark: SparkSession, root: str) -> DataFrame:
    return job_graph.job_graph_problems(read_table(spark, root, "job_exports"))

"""Keyed tables kept current from streams of listings and job exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.operators.manifest import MANIFEST_COLUMNS, OBJECT_KEY
from lakeshift.sources.tables import SCHEMAS
from lakeshift.streaming.tables import StreamTable, parquet_stream, run_available

JOB_KEY = ["workspace_id", "job_id"]


def table_stream(spark: SparkSession, name: str, path: str, files_per_batch: int | None = None) -> DataFrame:
    return parquet_stream(spark, SCHEMAS[name], path, files_per_batch)


def manifest_batch(batch: DataFrame) -> DataFrame:
    """A listing micro-batch reduced to one manifest row per object key."""
    return batch.dropDuplicates(OBJECT_KEY).select(*MANIFEST_COLUMNS)


def job_definition_batch(batch: DataFrame) -> DataFrame:
    """A job export micro-batch reduced to the latest fetch per job."""
    latest = F.max_by(F.struct("fetched_at", "body"), "fetched_at")
    return (batch.groupBy(*JOB_KEY).agg(latest.alias("x"))
            .select(*JOB_KEY, "x.fetched_at", "x.body"))


def manifest_table(path: str) -> StreamTable:
    return StreamTable(path, key=OBJECT_KEY)


def job_definition_table(path: str) -> StreamTable:
    return StreamTable(path, key=JOB_KEY, order_by=["fetched_at"])


def upsert_manifest(spark: SparkSession, source: str, table_path: str, checkpoint: str,
                    files_per_batch: int | None = None) -> DataFrame:
    """Merge listing files arriving under ``source`` into a manifest keyed by
    (account, container, path) and return the manifest."""
    table = manifest_table(table_path)
    run_available(table_stream(spark, "blob_listing", source, files_per_batch), table, checkpoint,
                  "append", manifest_batch)
    return table.read(spark).select(*MANIFEST_COLUMNS)


def upsert_job_definitions(spark: SparkSession, source: str, table_path: str, checkpoint: str,
                           files_per_batch: int | None = None) -> DataFrame:
    """Keep the latest fetched definition per job from exports arriving under
    ``source``; an older fetch arriving late changes nothing."""
    table = job_definition_table(table_path)
    run_available(table_stream(spark, "job_exports", source, files_per_batch), table, checkpoint,
                  "append", job_definition_batch)
    return table.read(spark).select(*JOB_KEY, "fetched_at", "body")

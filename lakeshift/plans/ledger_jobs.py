"""Jobs over copy ledgers: final state, failures, throughput and resuming."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeshift.operators import ledger
from lakeshift.session import run_dir, saved
from lakeshift.sources.tables import read_table


def latest_copy_status(spark: SparkSession, root: str) -> DataFrame:
    return ledger.latest_copy_status(read_table(spark, root, "copy_ledger"))


def copy_failure_summary(spark: SparkSession, root: str) -> DataFrame:
    return ledger.copy_failure_summary(read_table(spark, root, "copy_ledger"))


def copy_throughput_hourly(spark: SparkSession, root: str) -> DataFrame:
    return ledger.copy_throughput_hourly(read_table(spark, root, "copy_ledger"))


def sync_summary(spark: SparkSession, root: str) -> DataFrame:
    return ledger.sync_summary(read_table(spark, root, "copy_ledger"),
                               read_table(spark, root, "blob_listing"))


def remaining_copies(spark: SparkSession, root: str) -> DataFrame:
    """Planned copies of the current pairs that the ledger has not completed."""
    return ledger.resume_plan(read_table(spark, root, "blob_listing"),
                              read_table(spark, root, "sync_pairs"),
                              read_table(spark, root, "copy_ledger"))


def resume_storage_sync(spark: SparkSession, root: str) -> DataFrame:
    """The remaining plan after an interrupted sync, written as a table and read
    back; files completed by the earlier run are never planned again."""
    out = f"{run_dir(spark, 'resume_storage_sync')}/remaining"
    remaining_copies(spark, root).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def copy_wave_plan(spark: SparkSession, root: str) -> DataFrame:
    """Remaining copies split into waves of at most 64 GiB per target account,
    written partitioned by wave and read back."""
    out = f"{run_dir(spark, 'copy_wave_plan')}/waves"
    waves = ledger.copy_waves(saved(remaining_copies(spark, root), "copy_wave_plan"))
    waves.repartition("wave", "target_account").write.mode("overwrite").partitionBy("wave").parquet(out)
    return spark.read.parquet(out).select("target_account", "container", "path", "size_bytes", "wave")

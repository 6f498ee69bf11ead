"""Jobs that learn from earlier copy runs and score the remaining work."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.operators import models
from lakeshift.operators.manifest import source_objects
from lakeshift.plans.ledger_jobs import remaining_copies
from lakeshift.session import run_dir, saved
from lakeshift.sources.tables import read_table

log = logging.getLogger(__name__)


def _write_metrics(spark: SparkSession, job: str, metrics: dict[str, float]) -> None:
    row = spark.createDataFrame([tuple(float(v) for v in metrics.values())], ", ".join(f"{k} double" for k in metrics))
    row.write.mode("overwrite").json(f"{run_dir(spark, job)}/metrics")


def copy_failure_risk(spark: SparkSession, root: str) -> DataFrame:
    """Failure probability of every file still to copy, from a model trained on
    final ledger outcomes; the held-out ROC AUC is logged and written."""
    ledger = read_table(spark, root, "copy_ledger")
    listing = read_table(spark, root, "blob_listing")
    model, auc = models.train_failure_model(models.failure_training_rows(ledger, listing))
    _write_metrics(spark, "copy_failure_risk", {"heldout_auc": auc})
    remaining = remaining_copies(spark, root).select(
        F.col("source_account").alias("account"), "container", "path")
    files = remaining.join(source_objects(listing).select("account", "container", "path", "size_bytes",
                                                          "access_tier", "mtime"),
                           ["account", "container", "path"])
    return (models.score_failures(model, files)
            .select(F.col("account").alias("source_account"), "container", "path", "p_fail"))


def copy_duration_model(spark: SparkSession, root: str) -> DataFrame:
    """Predicted copy time of every remaining file. The run's folders hold the held-out
    mean absolute error, next to that of the median, and each target account's backlog."""
    model, mae, baseline = models.train_duration_model(
        models.duration_training_rows(read_table(spark, root, "copy_ledger")))
    _write_metrics(spark, "copy_duration_model", {"heldout_mae": mae, "median_baseline_mae": baseline})
    predictions = saved(models.predict_durations(model, remaining_copies(spark, root)), "copy_duration_model")
    backlog_seconds(predictions).write.parquet(f"{run_dir(spark, 'copy_duration_model')}/backlog")
    return predictions


def backlog_seconds(predictions: DataFrame) -> DataFrame:
    """Predicted seconds of each target account's remaining backlog."""
    return predictions.groupBy("target_account").agg(F.sum("pred_seconds").alias("backlog_seconds"),
                                                     F.count(F.lit(1)).alias("n_files"))

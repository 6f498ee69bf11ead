"""Models learned from earlier copy runs, trained and applied with Spark ML.

Failure risk is a logistic regression over a file's own listing attributes
(size, tier, path shape, account, container). Copy duration is a linear
model with Huber loss over bytes (a fixed overhead plus a transfer rate), with
offsets per account, container and file extension; the robust loss keeps the
many small, noisy copies from being pulled by the few very long ones. Both report their quality on a held-out 20% of the
training rows; scoring is a distributed model transform.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshift.operators.ledger import FILE_KEY, final_entries
from lakeshift.operators.manifest import source_objects
from lakeshift.session import saved

log = logging.getLogger(__name__)

SPLIT_SEED = 7
_CATEGORIES = ["access_tier", "account", "container", "extension"]


def _extension(path) -> F.Column:
    ext = F.lower(F.regexp_extract(path, r"\.([A-Za-z0-9]{1,8})$", 1))
    return F.when(ext != "", ext).otherwise(F.lit("none"))


def file_features(files: DataFrame) -> DataFrame:
    """Numeric and categorical features of files from their listing attributes."""
    size = F.col("size_bytes").cast("double")
    log_size = F.log1p(size)
    return files.select(
        "*",
        log_size.alias("f_log_size"), (log_size * log_size).alias("f_log_size2"),
        F.col("path").rlike(r"(^|/)[._]").cast("double").alias("f_hidden"),
        F.col("path").rlike(r"[^\x{0000}-\x{007F}]").cast("double").alias("f_non_ascii"),
        F.col("path").rlike(r"[ %]").cast("double").alias("f_odd_chars"),
        F.log1p(F.char_length("path").cast("double")).alias("f_log_path_len"),
        (F.size(F.split("path", "/")) - 1).cast("double").alias("f_depth"),
        ((F.unix_seconds("mtime") - F.lit(1767225600)) / F.lit(86400.0)).alias("f_age_days"),
        F.coalesce("access_tier", F.lit("none")).alias("c_access_tier"),
        F.col("account").alias("c_account"), F.col("container").alias("c_container"),
        _extension(F.col("path")).alias("c_extension"))


def _encoders(numeric: list[str]) -> list:
    stages = [StringIndexer(inputCols=[f"c_{c}" for c in _CATEGORIES], outputCols=[f"i_{c}" for c in _CATEGORIES], handleInvalid="keep")]
    stages.append(OneHotEncoder(inputCols=[f"i_{c}" for c in _CATEGORIES],
                                outputCols=[f"o_{c}" for c in _CATEGORIES], handleInvalid="keep"))
    stages.append(VectorAssembler(inputCols=numeric + [f"o_{c}" for c in _CATEGORIES], outputCol="features"))
    return stages


FAILURE_FEATURES = ["f_log_size", "f_log_size2", "f_hidden", "f_non_ascii", "f_odd_chars",
                    "f_log_path_len", "f_depth", "f_age_days"]


def failure_training_rows(ledger: DataFrame, listing: DataFrame) -> DataFrame:
    """Files whose final ledger entry is ok or error, labelled 1 for error, with
    their source listing attributes."""
    final = (final_entries(ledger).filter(F.col("status").isin("ok", "error"))
             .select(*FILE_KEY, (F.col("status") == "error").cast("double").alias("label")))
    files = source_objects(listing).withColumnRenamed("account", "source_account")
    return (final.join(files, FILE_KEY)
            .select(F.col("source_account").alias("account"), "container", "path", "label", "size_bytes", "access_tier", "mtime"))


def train_failure_model(rows: DataFrame) -> tuple[PipelineModel, float]:
    """Fit on a random 80% of files; return the model and its held-out ROC AUC.

    Fitting and testing go over the rows several times, so these are written once."""
    train, test = saved(rows, "failure_training_rows").randomSplit([0.8, 0.2], seed=SPLIT_SEED)
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    model = Pipeline(stages=_encoders(FAILURE_FEATURES) + [lr]).fit(file_features(train))
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                        metricName="areaUnderROC").evaluate(model.transform(file_features(test)))
    log.info("copy failure model: held-out ROC AUC %.4f", auc)
    return model, auc


def score_failures(model: PipelineModel, files: DataFrame) -> DataFrame:
    """p_fail in [0, 1] for each file (account, container, path, size_bytes,
    access_tier, mtime)."""
    scored = model.transform(file_features(files))
    return scored.select("account", "container", "path",
                         F.get(vector_to_array(F.col("probability")), 1).alias("p_fail"))


DURATION_FEATURES = ["f_bytes", "f_log_bytes"]


def duration_features(rows: DataFrame) -> DataFrame:
    b = F.col("bytes").cast("double")
    return rows.select("*", b.alias("f_bytes"), F.log1p(b).alias("f_log_bytes"),
                       F.lit("none").alias("c_access_tier"),
                       F.col("target_account").alias("c_account"), F.col("container").alias("c_container"),
                       _extension(F.col("path")).alias("c_extension"))


def duration_training_rows(ledger: DataFrame) -> DataFrame:
    """Successful copies with their duration in seconds."""
    seconds = (F.unix_micros("finished_at") - F.unix_micros("started_at")) / F.lit(1e6)
    return (ledger.filter(F.col("status") == "ok")
            .select("target_account", "container", "path", F.col("bytes_copied").alias("bytes"),
                    seconds.alias("label")))


def train_duration_model(rows: DataFrame) -> tuple[PipelineModel, float, float]:
    """Fit on a random 80% of entries; return the model, its held-out mean
    absolute error and that of always predicting the training median."""
    train, test = rows.randomSplit([0.8, 0.2], seed=SPLIT_SEED)
    huber = LinearRegression(featuresCol="features", labelCol="label", loss="huber", maxIter=100)
    model = Pipeline(stages=_encoders(DURATION_FEATURES) + [huber]).fit(duration_features(train))
    evaluator = RegressionEvaluator(labelCol="label", predictionCol="prediction", metricName="mae")
    mae = evaluator.evaluate(model.transform(duration_features(test)))
    median = train.agg(F.percentile_approx("label", 0.5)).first()[0]
    baseline = test.agg(F.avg(F.abs(F.col("label") - F.lit(median)))).first()[0]
    log.info("copy duration model: held-out MAE %.4f, median baseline %.4f", mae, baseline)
    return model, mae, baseline


def predict_durations(model: PipelineModel, files: DataFrame) -> DataFrame:
    """pred_seconds >= 0 for files (source_account, target_account, container, path, size_bytes)."""
    rows = files.select("source_account", "target_account", "container", "path", F.col("size_bytes").alias("bytes"))
    return (model.transform(duration_features(rows))
            .select("source_account", "target_account", "container", "path",
                    F.greatest(F.col("prediction"), F.lit(0.0)).alias("pred_seconds")))

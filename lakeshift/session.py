"""Session settings and the shared work folder.

Jobs write plans, ledgers and stream checkpoints under the folder the cluster
names in ``spark.checkpoint.dir``. Only a session that runs in one process (a
laptop or a test) may leave it out; :func:`shared_dir` then picks a temporary
folder and records it in the Spark context, so later calls agree.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "lakeshift",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings these jobs rely on.

    Adaptive execution stays on so shuffle partitions are coalesced at run
    time, skewed joins are split and small join sides become broadcasts only
    after their real size has been measured.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for plans, ledgers and checkpoints.

    Reads ``spark.checkpoint.dir``, then the folder set on the Spark context. A
    session that runs in one process may have neither: it gets a temporary
    folder. A cluster without the setting is refused, because its executors
    could not read each other's files.
    """
    current = spark.conf.get(_CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not current:
        master = spark.sparkContext.master
        if not re.fullmatch(r"local(\[[^\]]*\])?", master):
            raise ValueError(f"set {_CHECKPOINT_KEY} to a folder that the driver and all executors of {master} share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="lakeshift-"))
        current = spark.sparkContext.getCheckpointDir()
    return current.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` inside :func:`shared_dir`."""
    path = f"{shared_dir(spark)}/lakeshift/{job}/{uuid.uuid4().hex[:12]}"
    if "://" not in path and not path.startswith("file:"):
        os.makedirs(path, exist_ok=True)
    return path


def saved(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as Parquet under the shared folder and read back.

    Cuts the lineage like a checkpoint: whatever follows reads the files, so
    nothing above is computed twice and a lost executor costs only its tasks.
    """
    path = f"{run_dir(df.sparkSession, job)}/data"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

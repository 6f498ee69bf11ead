"""Copy ledgers: the final state of every file and what is left to copy.

A file's final entry is the one with the greatest (attempt, finished_at,
entry_id). It is taken with ``max_by`` over a struct, which aggregates
partially on the map side, instead of ranking every entry with a window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeshift.operators import sync

FILE_KEY = ["source_account", "container", "path"]
_ENTRY_FIELDS = ["entry_id", "run_id", "workspace_id", "target_account", "attempt", "status",
                 "bytes_copied", "started_at", "finished_at", "error_code"]


def _final_struct() -> F.Column:
    return F.max_by(F.struct(*_ENTRY_FIELDS), F.struct("attempt", "finished_at", "entry_id"))


def final_entries(ledger: DataFrame) -> DataFrame:
    """One row per file with the fields of its final ledger entry."""
    return (ledger.groupBy(*FILE_KEY).agg(_final_struct().alias("f"))
            .select(*FILE_KEY, *[F.col(f"f.{c}").alias(c) for c in _ENTRY_FIELDS]))


def latest_copy_status(ledger: DataFrame) -> DataFrame:
    """Current copy state of every file the ledger mentions."""
    return (ledger.groupBy(*FILE_KEY)
            .agg(_final_struct().alias("f"), F.count(F.lit(1)).alias("n_entries"),
                 F.countDistinct("run_id").alias("n_runs"))
            .select(*FILE_KEY, "f.target_account", "f.status", "f.attempt", "f.bytes_copied",
                    "f.finished_at", "n_entries", "n_runs"))


def copy_failure_summary(ledger: DataFrame) -> DataFrame:
    """Errors per (source account, error code): entries, files, and files whose
    final entry is still that error."""
    errors = (ledger.filter(F.col("status") == "error")
              .groupBy(*FILE_KEY, "error_code")
              .agg(F.count(F.lit(1)).alias("n")))
    final = (final_entries(ledger).filter(F.col("status") == "error")
             .select(*FILE_KEY, F.col("error_code").alias("final_code"), F.lit(True).alias("still")))
    joined = errors.join(final, FILE_KEY, "left")
    still = F.col("still") & F.col("final_code").eqNullSafe(F.col("error_code"))
    return (joined.groupBy("source_account", "error_code")
            .agg(F.sum("n").cast("bigint").alias("n_entries"),
                 F.count(F.lit(1)).alias("n_files"),
                 F.count_if(F.coalesce(still, F.lit(False))).alias("n_still_failed")))


def copy_throughput_hourly(ledger: DataFrame) -> DataFrame:
    """Files, bytes and busy seconds of successful copies per target account
    and UTC hour."""
    busy = (F.unix_micros("finished_at") - F.unix_micros("started_at")) / F.lit(1e6)
    return (ledger.filter(F.col("status") == "ok")
            .groupBy("target_account", F.timestamp_seconds(F.floor(F.unix_seconds("finished_at") / 3600) * 3600).alias("hour"))
            .agg(F.count(F.lit(1)).alias("n_files"), F.sum("bytes_copied").alias("bytes"),
                 F.sum(busy).alias("busy_seconds"))
            .withColumn("mib_per_busy_second",
                        F.when(F.col("busy_seconds") != 0,
                               F.col("bytes") / F.lit(1048576.0) / F.col("busy_seconds"))))


def sync_summary(ledger: DataFrame, listing: DataFrame) -> DataFrame:
    """Per source account: containers fully copied or not, failed files, bytes
    copied and the account's source bytes."""
    final = final_entries(ledger)
    per_container = (final.groupBy("source_account", "container")
                     .agg(F.count_if(F.col("status") == "error").alias("n_err"),
                          F.sum(F.when(F.col("status") == "ok", F.col("bytes_copied"))).alias("ok_bytes")))
    per_account = (per_container.groupBy("source_account")
                   .agg(F.count_if(F.col("n_err") == 0).alias("n_containers_ok"),
                        F.count_if(F.col("n_err") > 0).alias("n_containers_error"),
                        F.sum("n_err").cast("bigint").alias("n_files_error"),
                        F.coalesce(F.sum("ok_bytes"), F.lit(0)).cast("bigint").alias("bytes_copied")))
    source_bytes = (sync.objects(listing, "source")
                    .groupBy(F.col("account").alias("source_account"))
                    .agg(F.sum("size_bytes").alias("bytes_source")))
    return (per_account.join(source_bytes, "source_account", "left")
            .withColumn("bytes_source", F.coalesce("bytes_source", F.lit(0)).cast("bigint")))


def resume_plan(listing: DataFrame, pairs: DataFrame, ledger: DataFrame) -> DataFrame:
    """Planned copies that no earlier ledger entry completed.

    A copy is complete when an ok entry moved exactly the source's bytes and
    finished no earlier than the source's mtime. The ledger is folded to one row
    per file (its error count and the latest ok finish per byte count), so the
    plan meets it in a single join keyed by path.
    """
    plan = (sync.sync_plan(listing, pairs)
            .filter(F.col("action").isin(*sync.COPY_ACTIONS)))
    per_size = (ledger.filter(F.col("status").isin("ok", "error"))
                .groupBy(*FILE_KEY, "bytes_copied")
                .agg(F.count_if(F.col("status") == "error").alias("n_err"),
                     F.max(F.when(F.col("status") == "ok", F.col("finished_at"))).alias("ok_at")))
    per_file = (per_size.groupBy(*FILE_KEY)
                .agg(F.sum("n_err").alias("n_errors"),
                     F.collect_list(F.when(F.col("ok_at").isNotNull(),
                                           F.struct("bytes_copied", "ok_at"))).alias("oks")))
    j = plan.join(per_file, FILE_KEY, "left")
    done = F.exists(F.coalesce("oks", F.array()),
                    lambda o: (o["bytes_copied"] == F.col("size_bytes"))
                    & (o["ok_at"] >= F.col("source_mtime")))
    return (j.filter(~done)
            .select("workspace_id", "source_account", "target_account", "container", "path",
                    "size_bytes", F.col("action").alias("reason"),
                    F.coalesce("n_errors", F.lit(0)).cast("bigint").alias("n_errors")))


def copy_waves(remaining: DataFrame, cap: int = 64 << 30, rows_per_bucket: int = 1 << 20) -> DataFrame:
    """Split each target account's remaining files into numbered waves of at
    most ``cap`` bytes (a file larger than ``cap`` forms its own wave).

    Files up to half the cap are laid end to end and cut every half cap, so a wave
    holds less than one cap. Files above half the cap follow, each in its own wave.
    That stays within ceil(2 * total / cap) + 1 waves plus one per oversized file.
    Bytes and large files are counted per hash bucket of an account (buckets sized
    from the account's file count), and a prefix sum over the few buckets says where
    each begins, so no account is ever sorted in a single task.
    """
    half, key = cap // 2, ["target_account"]
    small = F.col("size_bytes") <= half
    counts = remaining.groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
    in_bucket = Window.partitionBy(*key, "bucket").orderBy("container", "path").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*key).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    so_far = lambda value, window: F.coalesce(F.sum(value).over(window), F.lit(0))
    placed = (remaining.join(counts, key)
              .withColumn("bucket", F.pmod(F.xxhash64("container", "path"),
                                           F.greatest(F.lit(1), F.ceil(F.col("n") / rows_per_bucket))))
              .withColumns({"start": so_far(F.when(small, F.col("size_bytes")), in_bucket),
                            "nth_large": so_far(F.when(~small, 1), in_bucket) + 1}))
    buckets = (placed.groupBy(*key, "bucket")
               .agg(F.sum(F.when(small, F.col("size_bytes"))).alias("bytes"), F.count_if(~small).alias("n_large"),
                    F.max(F.when(small, F.col("start"))).alias("last_start"))
               .select(*key, "bucket", "last_start", so_far("bytes", earlier).alias("bytes_before"),
                       so_far("n_large", earlier).alias("large_before")))
    wave_at = lambda start: F.expr(f"(bytes_before + {start}) div {half} + 1")
    offsets = buckets.withColumn("small_waves", F.coalesce(F.max(wave_at("last_start")).over(Window.partitionBy(*key)), F.lit(0)))
    wave = F.when(small, wave_at("start")).otherwise(F.col("small_waves") + F.col("large_before") + F.col("nth_large"))
    return (placed.join(offsets.drop("last_start"), [*key, "bucket"])
            .select("target_account", "container", "path", "size_bytes", wave.cast("int").alias("wave")))

"""Sizing and profiling of source storage before a sync.

All of these aggregate distinct source objects. Aggregations combine partially
on the map side, so a container holding a large share of the objects still
sends only one partial row per task through the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshift.functions.columns import path_directories, segment_count
from lakeshift.operators.manifest import source_objects

MIB = 1 << 20
GIB = 1 << 30
SMALL_FILE_BYTES = 1 << 20


def container_sizes(listing: DataFrame, accounts: DataFrame) -> DataFrame:
    """Bytes, whole MiB and whole GiB per (account, container) and per account.

    Containers are those holding source objects plus those named in the
    account's storage listing (which report 0). The account total row has a
    NULL container; its MiB and GiB come from its own byte sum, not a sum of
    floors.
    """
    objs = source_objects(listing).select("account", "container", "size_bytes")
    with_objects = objs.select("account").distinct()
    named = (accounts.select(F.col("name").alias("account"),
                             F.explode("containers").alias("container"))
             .filter(F.col("container").isNotNull())
             .join(with_objects, "account", "left_semi")
             .withColumn("size_bytes", F.lit(0).cast("bigint")))
    sized = (objs.unionByName(named)
             .rollup("account", "container")
             .agg(F.sum("size_bytes").alias("size_bytes"),
                  F.grouping("account").alias("g_account"))
             .filter(F.col("g_account") == 0))
    return sized.select(
        "account", "container", "size_bytes",
        F.floor(F.col("size_bytes") / F.lit(MIB)).cast("bigint").alias("size_mb"),
        F.floor(F.col("size_bytes") / F.lit(GIB)).cast("bigint").alias("size_gb"))


def small_files_by_container(listing: DataFrame, threshold: int = SMALL_FILE_BYTES) -> DataFrame:
    """Objects below ``threshold`` bytes per container: count, bytes and share."""
    small = F.col("size_bytes") < F.lit(threshold)
    return (source_objects(listing)
            .groupBy("account", "container")
            .agg(F.count(F.lit(1)).alias("n_files"),
                 F.count_if(small).alias("n_small"),
                 F.coalesce(F.sum(F.when(small, F.col("size_bytes"))), F.lit(0))
                 .cast("bigint").alias("bytes_small"))
            .withColumn("small_share", F.col("n_small").cast("double") / F.col("n_files")))


def stale_data_by_container(listing: DataFrame, cutoff: str = "2026-04-01T00:00:00Z") -> DataFrame:
    """Per (account, container, access tier): all objects and those not modified
    since ``cutoff``, which names its time zone."""
    stale = F.col("mtime") < F.lit(cutoff).cast("timestamp")
    return (source_objects(listing)
            .groupBy("account", "container", "access_tier")
            .agg(F.count(F.lit(1)).alias("n_files"),
                 F.sum("size_bytes").alias("bytes"),
                 F.count_if(stale).alias("n_stale"),
                 F.coalesce(F.sum(F.when(stale, F.col("size_bytes"))), F.lit(0))
                 .cast("bigint").alias("bytes_stale")))


def directory_size_rollup(listing: DataFrame) -> DataFrame:
    """Recursive file count and bytes of every directory of every container.

    Each object contributes to each of its directories; the root directory of a
    large container is a hot key, which the map-side partial aggregate absorbs.
    """
    return (source_objects(listing)
            .select("account", "container", "size_bytes",
                    F.explode(path_directories("path")).alias("directory"))
            .groupBy("account", "container", "directory")
            .agg(F.count(F.lit(1)).alias("n_files"), F.sum("size_bytes").alias("bytes"))
            .select("account", "container", "directory",
                    segment_count("directory").cast("int").alias("depth"),
                    "n_files", "bytes"))


def duplicate_content_groups(listing: DataFrame) -> DataFrame:
    """Groups of source objects with equal digest and size under two or more
    distinct keys, and the bytes a deduplicating copy could skip."""
    return (source_objects(listing)
            .filter(F.col("content_md5").isNotNull())
            .groupBy("content_md5", "size_bytes")
            .agg(F.count(F.lit(1)).alias("n_objects"),
                 F.countDistinct("account").alias("n_accounts"))
            .filter(F.col("n_objects") >= 2)
            .withColumn("wasted_bytes", (F.col("n_objects") - 1) * F.col("size_bytes")))


def listing_quality_by_account(listing: DataFrame) -> DataFrame:
    """Per account: raw rows, distinct objects, repeats, zero-byte markers,
    missing digests, hidden names, non-ASCII and the longest path."""
    per_object = (listing.groupBy("account", "container", "path")
                  .agg(F.count(F.lit(1)).alias("n_rows"),
                       F.first("size_bytes").alias("size_bytes"),
                       F.first("content_md5", ignorenulls=False).alias("content_md5"),
                       F.count("content_md5").alias("n_md5")))
    p = F.col("path")
    return (per_object.groupBy("account")
            .agg(F.sum("n_rows").alias("n_rows"),
                 F.count(F.lit(1)).alias("n_objects"),
                 F.count_if(F.col("size_bytes") == 0).alias("n_zero_byte"),
                 F.count_if(F.col("n_md5") == 0).alias("n_no_md5"),
                 F.count_if(p.rlike(r"(^|/)[._]")).alias("n_hidden"),
                 F.count_if(p.rlike(r"[^\x{0000}-\x{007F}]")).alias("n_non_ascii"),
                 F.max(F.char_length(p)).cast("int").alias("max_path_chars"))
            .select("account", F.col("n_rows").cast("bigint").alias("n_rows"), "n_objects",
                    (F.col("n_rows") - F.col("n_objects")).cast("bigint").alias("n_repeated"),
                    "n_zero_byte", "n_no_md5", "n_hidden", "n_non_ascii", "max_path_chars"))

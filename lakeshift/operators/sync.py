"""Planning a one-way recursive sync between paired storage accounts.

The plan is one full outer join of source and target objects on
(target account, container, path), so a file of a shared target is only left over if no
source account has it. Pairs are tiny next to listings; adaptive execution turns
the pair join into a broadcast once their size is measured.
The object join is keyed by path, so a hot account or container does not land
in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshift.operators.manifest import objects

PLAN_COLUMNS = ["workspace_id", "source_account", "target_account", "container", "path",
                "action", "size_bytes"]
COPY_ACTIONS = ("copy_new", "copy_changed")
GIB = 1 << 30


def current_pairs(pairs: DataFrame) -> DataFrame:
    """Per source account, the pair requested last (ties: greatest pair_id)."""
    latest = F.max_by(F.struct("pair_id", "workspace_id", "target_account"),
                      F.struct("requested_at", "pair_id"))
    return (pairs.groupBy("source_account").agg(latest.alias("p"))
            .select(F.col("p.pair_id").alias("pair_id"), F.col("p.workspace_id").alias("workspace_id"),
                    "source_account", F.col("p.target_account").alias("target_account")))


def paired_sides(listing: DataFrame, pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct source objects of paired accounts, and distinct objects of their target
    accounts with ``owners``, all pairs that share the account.

    Objects are spread by the key of the join that follows before their repeats are
    dropped, so both need one shuffle per side.
    """
    cur = current_pairs(pairs)
    key = ["target_account", "container", "path"]
    about = [*key, "size_bytes", "mtime", "content_md5"]
    src = (listing.filter(F.col("side") == "source").join(cur.withColumnRenamed("source_account", "account"), "account")
           .select(F.struct("workspace_id", F.col("account").alias("source_account")).alias("owner"), *about)
           .repartition(*key).dropDuplicates([*key, "owner"]))
    shared = cur.groupBy("target_account").agg(F.collect_list(F.struct("workspace_id", "source_account")).alias("owners"))
    dst = (listing.filter(F.col("side") == "target").withColumnRenamed("account", "target_account").join(shared, "target_account")
           .select("owners", *about).repartition(*key).dropDuplicates(key))
    return src, dst


def _match(listing: DataFrame, pairs: DataFrame) -> DataFrame:
    src, dst = paired_sides(listing, pairs)
    s = src.select(*[F.col(c).alias(f"s_{c}") for c in src.columns])
    d = dst.select(*[F.col(c).alias(f"d_{c}") for c in dst.columns])
    cond = ((F.col("s_target_account") == F.col("d_target_account"))
            & (F.col("s_container") == F.col("d_container"))
            & (F.col("s_path") == F.col("d_path")))
    in_source = F.col("s_path").isNotNull()
    j = s.join(d, cond, "full_outer").withColumn("p", F.explode(F.when(in_source, F.array("s_owner")).otherwise(F.col("d_owners"))))
    return j.select(
        "p.workspace_id", "p.source_account",
        F.coalesce("s_target_account", "d_target_account").alias("target_account"),
        F.coalesce("s_container", "d_container").alias("container"),
        F.coalesce("s_path", "d_path").alias("path"),
        in_source.alias("in_source"),
        F.col("d_path").isNotNull().alias("in_target"),
        "s_size_bytes", "d_size_bytes", "s_mtime", "d_mtime", "s_content_md5", "d_content_md5")


def sync_plan(listing: DataFrame, pairs: DataFrame) -> DataFrame:
    """What a one-way sync does per object: copy_new, copy_changed, skip or extra.

    A source object is changed when sizes differ or the source is newer. Target
    objects without a source are reported as extra and never deleted.
    """
    m = _match(listing, pairs)
    action = (F.when(~F.col("in_source"), F.lit("extra"))
              .when(~F.col("in_target"), F.lit("copy_new"))
              .when((F.col("s_size_bytes") != F.col("d_size_bytes"))
                    | (F.col("s_mtime") > F.col("d_mtime")), F.lit("copy_changed"))
              .otherwise(F.lit("skip")))
    return m.select("workspace_id", "source_account", "target_account", "container", "path",
                    action.alias("action"),
                    F.coalesce("s_size_bytes", "d_size_bytes").alias("size_bytes"),
                    F.col("s_mtime").alias("source_mtime"))


def write_plan(plan: DataFrame, path: str) -> None:
    """Persist a plan as Parquet partitioned by action."""
    plan.write.mode("overwrite").partitionBy("action").parquet(path)


def sync_backlog_by_container(plan: DataFrame) -> DataFrame:
    """Files and bytes per (source account, container, action) of a plan."""
    return (plan.groupBy("source_account", "container", "action")
            .agg(F.count(F.lit(1)).alias("n_files"), F.sum("size_bytes").alias("bytes")))


def workspace_sync_volume(plan: DataFrame) -> DataFrame:
    """Per workspace, what the sync must copy against the total source volume."""
    to_copy = F.col("action").isin(*COPY_ACTIONS)
    return (plan.groupBy("workspace_id")
            .agg(F.count_if(to_copy).alias("n_to_copy"),
                 F.coalesce(F.sum(F.when(to_copy, F.col("size_bytes"))), F.lit(0))
                 .cast("bigint").alias("bytes_to_copy"),
                 F.coalesce(F.sum(F.when(F.col("action") != "extra", F.col("size_bytes"))), F.lit(0))
                 .cast("bigint").alias("bytes_source"))
            .withColumn("gb_to_copy", F.floor(F.col("bytes_to_copy") / F.lit(GIB)).cast("bigint")))


def reconcile_blob_contents(listing: DataFrame, pairs: DataFrame) -> DataFrame:
    """Label each file of each pair match, different, missing or extra by size
    and content digest (mtime ignored; a NULL digest equals only NULL)."""
    m = _match(listing, pairs)
    status = (F.when(~F.col("in_target"), F.lit("missing"))
              .when(~F.col("in_source"), F.lit("extra"))
              .when((F.col("s_size_bytes") == F.col("d_size_bytes"))
                    & F.col("s_content_md5").eqNullSafe(F.col("d_content_md5")), F.lit("match"))
              .otherwise(F.lit("different")))
    return m.select("workspace_id", "source_account", "target_account", "container", "path",
                    status.alias("status"))

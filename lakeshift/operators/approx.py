"""Approximate sizing of very large listings.

Sketches aggregate partially on the map side and merge in the reduce, so cost
grows with the data but memory per group stays bounded.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeshift.operators.manifest import source_objects

HLL_LG_K = 14
QUANTILE_ACCURACY = 10000


def approx_distinct_objects_by_account(listing: DataFrame) -> DataFrame:
    """Estimated distinct (container, path) per account from an HLL sketch,
    next to the exact raw row count. The sketch keeps exact coupon lists for
    small accounts and about 0.8% relative error for large ones."""
    key = F.xxhash64("container", "path")
    return (listing.groupBy("account")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(key, HLL_LG_K)).alias("est_objects"),
                 F.count(F.lit(1)).alias("n_rows")))


def approx_size_quantiles_by_container(listing: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile object size per source container from
    a quantile sketch (rank error about 1 / accuracy)."""
    q = F.percentile_approx("size_bytes", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (source_objects(listing).groupBy("account", "container")
            .agg(F.count(F.lit(1)).alias("n_files"), q.alias("q"))
            .select("account", "container", "n_files", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


def approx_heavy_prefixes(listing: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Top-level directories holding at least ``min_share`` of their account's
    source objects. Counts are exact: per-prefix counts combine map-side, and
    only the small per-account totals are joined back."""
    prefix = F.substring_index("path", "/", 1)
    counts = (source_objects(listing).groupBy("account", "container", prefix.alias("prefix"))
              .agg(F.count(F.lit(1)).alias("est_files")))
    totals = counts.groupBy("account").agg(F.sum("est_files").alias("n_account"))
    return (counts.join(totals, "account")
            .filter(F.col("est_files") >= F.lit(min_share) * F.col("n_account"))
            .select("account", "container", "prefix", "est_files"))


def sample_size(n: int, floor: int = 2000, fraction: float = 0.01) -> int:
    """Files to audit out of ``n``: min(n, max(floor, ceil(fraction * n)))."""
    return min(n, max(floor, math.ceil(fraction * n)))


def sampled_digest_audit(reconciled: DataFrame, seed: int = 17, floor: int = 2000,
                         fraction: float = 0.01, bins: int = 4096) -> DataFrame:
    """Estimated share of copied files whose content differs, per target account,
    from a uniform sample without replacement of the copied files.

    Each file gets a pseudo-random key u in [0, 1). The sample is the n_sampled
    files with the smallest u. To find them without sorting an account in one
    task, u is binned: bin counts are summed per account, the bin where the
    running count reaches n_sampled is located, and only that one bin is ranked.
    """
    pop = reconciled.filter(F.col("status").isin("match", "different"))
    u = (F.pmod(F.xxhash64("container", "path", F.lit(seed)), F.lit(1 << 53)).cast("double")
         / F.lit(float(1 << 53)))
    sizes = (pop.groupBy("target_account").agg(F.count(F.lit(1)).alias("n_population"))
             .withColumn("n_sampled", F.least(F.col("n_population"), F.greatest(
                 F.lit(floor), F.ceil(F.lit(fraction) * F.col("n_population")))).cast("bigint"))
             .withColumn("scale", F.least(F.lit(1.0), F.col("n_sampled") * 2.0 / F.col("n_population")
                                          + F.lit(64.0) / F.col("n_population"))))
    keyed = (pop.join(sizes, "target_account")
             .withColumn("u", u)
             .withColumn("bin", F.least(F.floor(F.col("u") / F.col("scale") * bins), F.lit(bins)).cast("int")))
    per_bin = keyed.groupBy("target_account", "bin").agg(F.count(F.lit(1)).alias("n_bin"))
    running = Window.partitionBy("target_account").orderBy("bin")
    cut = (per_bin.withColumn("through", F.sum("n_bin").over(running))
           .join(sizes.select("target_account", "n_sampled"), "target_account")
           .withColumn("before", F.col("through") - F.col("n_bin"))
           .filter((F.col("before") < F.col("n_sampled")) & (F.col("through") >= F.col("n_sampled")))
           .select("target_account", F.col("bin").alias("cut_bin"), (F.col("n_sampled") - F.col("before"))
                   .alias("take")))
    marked = keyed.join(cut, "target_account")
    inside = marked.filter(F.col("bin") < F.col("cut_bin"))
    edge = (marked.filter(F.col("bin") == F.col("cut_bin"))
            .withColumn("r", F.row_number().over(Window.partitionBy("target_account").orderBy("u", "container", "path")))
            .filter(F.col("r") <= F.col("take")).drop("r"))
    sample = inside.unionByName(edge)
    return (sample.groupBy("target_account", "n_population", "n_sampled")
            .agg(F.count_if(F.col("status") == "different").alias("n_diff"))
            .select("target_account", "n_population", "n_sampled",
                    (F.col("n_diff") / F.col("n_sampled")).cast("double").alias("est_different_share")))

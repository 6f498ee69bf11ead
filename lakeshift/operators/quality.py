"""Validation of raw JSON documents with a quarantine for malformed ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.functions.json import is_strict_json

# Document column of each source table, and the column naming its kind (or a
# fixed kind, in quotes).
DOCUMENT_SOURCES = {
    "api_documents": ("body", "kind"),
    "job_exports": ("body", "'job'"),
    "resource_listing": ("properties", "type"),
}


def _kind(spec: str):
    return F.lit(spec.strip("'")) if spec.startswith("'") else F.col(spec)


def quarantine_invalid(spark: SparkSession, tables: dict[str, DataFrame], folder: str) -> DataFrame:
    """Write every document that is not one valid JSON text, unchanged, to
    ``folder/<table>``, and count rows and invalid rows per (table, kind). Documents
    without a kind are counted together, under null.

    The validator runs once per row, while writing the quarantine; invalid
    counts are read back from it, next to raw counts taken from the sources.
    """
    counts = []
    for name, df in tables.items():
        column, spec = DOCUMENT_SOURCES[name]
        kind = _kind(spec)
        flagged = df.withColumn("_kind", kind).withColumn("_valid", is_strict_json(F.col(column)))
        (flagged.filter(~F.col("_valid")).drop("_valid")
         .write.mode("overwrite").parquet(f"{folder}/{name}"))
        bad = (spark.read.parquet(f"{folder}/{name}").groupBy(F.col("_kind").alias("bad_kind"))
               .agg(F.count(F.lit(1)).alias("n_invalid")))
        raw = df.groupBy(kind.alias("kind")).agg(F.count(F.lit(1)).alias("n_rows"))
        counts.append(raw.join(bad, F.col("kind").eqNullSafe(F.col("bad_kind")), "left").select(
            F.lit(name).alias("source_table"), "kind", "n_rows",
            F.coalesce("n_invalid", F.lit(0)).cast("bigint").alias("n_invalid")))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def valid_documents(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` holds one valid JSON text, to pass downstream."""
    return df.filter(is_strict_json(F.col(column)))

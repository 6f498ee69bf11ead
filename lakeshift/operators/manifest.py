"""Object manifests built from raw storage listings.

A listing may repeat an object when the lister retried a page; every repeat of
(account, container, path) is an identical row, so collapsing on that key is
enough. The collapse is one shuffle keyed by the full object key, which spreads
evenly even when one container holds most of the objects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshift.sources.tables import SCHEMAS

OBJECT_KEY = ["account", "container", "path"]
MANIFEST_COLUMNS = ["account", "container", "path", "side", "size_bytes", "mtime", "content_md5"]


def objects(listing: DataFrame, side: str | None = None) -> DataFrame:
    """Distinct objects of a listing, optionally of one side only."""
    if side is not None:
        listing = listing.filter(F.col("side") == side)
    return listing.dropDuplicates(OBJECT_KEY)


def source_objects(listing: DataFrame) -> DataFrame:
    """Distinct source-side objects."""
    return objects(listing, "source")


def scan_manifest(listing: DataFrame) -> DataFrame:
    """One manifest row per listed object, both sides, with listed values as is.

    Hidden names, zero-byte markers and odd characters are kept; paths are not
    decoded or case-folded.
    """
    return objects(listing).select(*MANIFEST_COLUMNS)


def write_manifest(manifest: DataFrame, path: str) -> None:
    """Persist a manifest as Parquet partitioned by account; large accounts are
    split over several tasks and files."""
    (manifest.hint("rebalance", "account")
     .write.mode("overwrite").partitionBy("account").parquet(path))


def read_manifest(spark, path: str) -> DataFrame:
    """Read a manifest written by :func:`write_manifest` in its column order."""
    schema = spark.createDataFrame([], SCHEMAS["blob_listing"]).select(*MANIFEST_COLUMNS).schema
    return spark.read.schema(schema).parquet(path).select(*MANIFEST_COLUMNS)

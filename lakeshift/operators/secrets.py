"""Secret scopes and keys to recreate in a target workspace.

Values are joined in only to decide whether a key gets its supplied value or a
dated placeholder; outputs carry the decision (``is_placeholder``), never the
value. The writer that stores them in the target looks them up itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshift.functions import json as J
from lakeshift.sources.listings import listing_elements, read_secret_values

PLACEHOLDER_PREFIX = "PLACEHOLDER_MIGRATE_ME_"


def _listed_names(elements: DataFrame, field: str) -> F.Column:
    e = F.col("element")
    return (F.when(J.kind(e) == "string", J.as_string(e))
            .when(J.kind(e) == "object", J.as_string(e, f"$.{field}")))


def secret_catalog(documents: DataFrame) -> DataFrame:
    """(workspace_id, scope, key) of the source side's latest listings; a scope
    without keys keeps one row with a NULL key."""
    src = documents.filter(F.col("side") == "source")
    latest_scopes = (src.filter(F.col("kind") == "scope_list").groupBy("workspace_id")
                     .agg(F.max_by("doc_id", F.struct("fetched_at", "doc_id")).alias("doc_id")))
    latest_keys = (src.filter(F.col("kind") == "secret_list").groupBy("workspace_id", "scope")
                   .agg(F.max_by("doc_id", F.struct("fetched_at", "doc_id")).alias("doc_id")))
    elements = listing_elements(src)
    scopes = (elements.join(latest_scopes, ["workspace_id", "doc_id"], "left_semi")
              .select("workspace_id", _listed_names(elements, "name").alias("scope"))
              .filter(F.col("scope").isNotNull() & (F.col("scope") != ""))
              .distinct())
    keys = (elements.join(latest_keys.drop("scope"), ["workspace_id", "doc_id"], "left_semi")
            .select("workspace_id", "scope", _listed_names(elements, "key").alias("key"))
            .filter(F.col("key").isNotNull() & (F.col("key") != ""))
            .distinct())
    return scopes.join(keys, ["workspace_id", "scope"], "left")


def latest_secret_values(documents: DataFrame) -> DataFrame:
    """(workspace_id, scope, key, value) of each workspace's latest source-side
    values document."""
    src = documents.filter((F.col("side") == "source") & (F.col("kind") == "secret_values"))
    latest = (src.groupBy("workspace_id")
              .agg(F.max_by("doc_id", F.struct("fetched_at", "doc_id")).alias("doc_id")))
    return (read_secret_values(src).join(latest, ["workspace_id", "doc_id"], "left_semi")
            .select("workspace_id", "scope", "key", "value"))


def _resolved(documents: DataFrame) -> DataFrame:
    values = latest_secret_values(documents)
    return secret_catalog(documents).join(values, ["workspace_id", "scope", "key"], "left")


def migrate_secret_scopes(documents: DataFrame) -> DataFrame:
    """Every listed scope and key with whether it will get a placeholder."""
    supplied = F.col("value").isNotNull() & (F.col("value") != "")
    return _resolved(documents).select("workspace_id", "scope", "key",
                                       (~F.coalesce(supplied, F.lit(False))).alias("is_placeholder"))


def secret_put_requests(documents: DataFrame, run_epoch: int) -> DataFrame:
    """What to create per listed key: ``placeholder`` is
    ``PLACEHOLDER_MIGRATE_ME_<run_epoch>`` where no value is supplied. Where it is
    NULL, whoever stores the key looks the value up in the supplied document; values
    never enter a written table."""
    missing = F.coalesce(F.col("value"), F.lit("")) == ""
    value = F.when(missing, F.lit(f"{PLACEHOLDER_PREFIX}{run_epoch}"))
    return (_resolved(documents).filter(F.col("key").isNotNull())
            .select("workspace_id", "scope", "key", value.alias("placeholder")))


def placeholder_secrets_by_scope(migrated: DataFrame) -> DataFrame:
    """Per scope: keys, keys with placeholders, and whether all are placeholders."""
    return (migrated.groupBy("workspace_id", "scope")
            .agg(F.count("key").alias("n_keys"),
                 F.count_if(F.col("key").isNotNull() & F.col("is_placeholder")).alias("n_placeholders"))
            .withColumn("all_placeholders",
                        (F.col("n_keys") > 0) & (F.col("n_placeholders") == F.col("n_keys"))))


def unused_secret_values(documents: DataFrame, migrated: DataFrame) -> DataFrame:
    """Supplied values whose scope and key are not listed; no value is output."""
    values = latest_secret_values(documents).select("workspace_id", "scope", "key")
    listed_keys = migrated.filter(F.col("key").isNotNull()).select("workspace_id", "scope", "key")
    listed_scopes = migrated.select("workspace_id", "scope").distinct().withColumn("scope_listed", F.lit(True))
    return (values.join(listed_keys, ["workspace_id", "scope", "key"], "left_anti")
            .join(listed_scopes, ["workspace_id", "scope"], "left")
            .select("workspace_id", "scope", "key",
                    F.coalesce("scope_listed", F.lit(False)).alias("scope_listed")))

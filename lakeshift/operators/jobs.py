"""Job definitions: cleaning, cluster remapping and create bookkeeping.

Job documents stay JSON text at rest and are edited as variants: top-level
keys are removed with ``map_filter`` over ``map<string, variant>``, so unknown
keys, explicit nulls, nested objects and 16-digit integers survive exactly.
Every step is a column expression over one document; nothing is exploded or
shuffled except where rows are meant to fan out (one row per task).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshift.functions import json as J

JOB_KEY = ["workspace_id", "job_id"]

# Read-only top-level keys of a job's settings that the create call rejects.
READ_ONLY_JOB_KEYS = ("job_id", "created_time", "creator_user_name", "run_as_user_name", "run_as",
                      "effective_budget_policy_id", "budget_policy_id", "deployment", "edit_mode")
# Top-level keys of a listed cluster that the create call does not take.
READ_ONLY_CLUSTER_KEYS = ("cluster_id", "state", "creator_user_name")
# Task keys that bind a task to source compute or to run conditions.
TASK_BINDING_KEYS = ("existing_cluster_id", "run_if")
# Key removed from every depends_on entry of a task.
DEPENDENCY_OUTCOME_KEY = "outcome"


def latest_exports(exports: DataFrame) -> DataFrame:
    """The most recently fetched definition of each (workspace, job)."""
    latest = F.max_by(F.struct("fetched_at", "body"), F.col("fetched_at"))
    return (exports.groupBy(*JOB_KEY).agg(latest.alias("x"))
            .select(*JOB_KEY, F.col("x.fetched_at").alias("fetched_at"), F.col("x.body").alias("body")))


def settings_object(body: Column) -> Column:
    """The body's ``settings`` object if it has one, else the body itself, as a
    map of variants; NULL when the body is not a JSON object."""
    return J.once(J.parse(body), lambda v: F.coalesce(J.as_object(v, "$.settings"), J.as_object(v)))


def without_keys(m: Column, keys) -> Column:
    return F.map_filter(m, lambda k, _: ~k.isin(*keys))


def clean_task(task: Column) -> dict[str, Column]:
    """Columns describing one task variant after removing its compute binding,
    run condition and dependency outcomes (one level deep only)."""
    tm = J.as_object(task)
    deps = F.when(tm.isNotNull(), J.as_array(task, "$.depends_on"))
    new_deps = F.transform(deps, lambda d: F.when(
        J.as_object(d).isNotNull(),
        F.to_variant_object(without_keys(J.as_object(d), [DEPENDENCY_OUTCOME_KEY]))).otherwise(d))
    n_outcomes = F.coalesce(F.size(F.filter(
        deps, lambda d: F.coalesce(F.map_contains_key(J.as_object(d), DEPENDENCY_OUTCOME_KEY), F.lit(False)))),
        F.lit(0))
    kept = without_keys(tm, TASK_BINDING_KEYS)
    cleaned = F.when(deps.isNull(), kept).otherwise(F.map_concat(
        without_keys(kept, ["depends_on"]),
        F.create_map(F.lit("depends_on"), F.to_variant_object(new_deps))))
    removed_cluster = F.coalesce(F.map_contains_key(tm, "existing_cluster_id"), F.lit(False))
    removed_run_if = F.coalesce(F.map_contains_key(tm, "run_if"), F.lit(False))
    return {
        "task": F.when(tm.isNull(), J.to_text(task)).otherwise(J.to_text(cleaned)),
        "task_variant": F.when(tm.isNull(), task).otherwise(F.to_variant_object(cleaned)),
        "task_key": J.as_string(task, "$.task_key"),
        "removed_cluster_id": removed_cluster,
        "removed_run_if": removed_run_if,
        "n_outcomes_removed": n_outcomes.cast("int"),
        "behaviour_changed": removed_cluster | removed_run_if | (n_outcomes > 0),
    }


def sanitize_job_documents(exports: DataFrame) -> DataFrame:
    """Each job's latest settings without its read-only top-level keys.

    ``doc`` is NULL (and ``n_removed`` 0) when the body is not a JSON object.
    """
    return (latest_exports(exports)
            .select(*JOB_KEY, settings_object(F.col("body")).alias("settings"))
            .select(*JOB_KEY, "settings", without_keys(F.col("settings"), READ_ONLY_JOB_KEYS).alias("kept"))
            .select(*JOB_KEY, J.to_text(F.col("kept")).alias("doc"),
                    F.coalesce(F.size("settings") - F.size("kept"), F.lit(0)).cast("int").alias("n_removed")))


def sanitize_job_tasks(documents: DataFrame) -> DataFrame:
    """One row per task of each sanitized document, at its 0-based position,
    with bindings and run conditions removed and the removals flagged."""
    tasks = J.as_array(J.parse(F.col("doc")), "$.tasks")
    exploded = documents.select(*JOB_KEY, F.posexplode(tasks).alias("position", "t"))
    c = clean_task(F.col("t"))
    return exploded.select(*JOB_KEY, F.col("position").cast("int").alias("position"),
                           c["task_key"].alias("task_key"), c["task"].alias("task"),
                           c["removed_cluster_id"].alias("removed_cluster_id"),
                           c["removed_run_if"].alias("removed_run_if"),
                           c["n_outcomes_removed"].alias("n_outcomes_removed"),
                           c["behaviour_changed"].alias("behaviour_changed"))


def clean_job_documents(exports: DataFrame) -> DataFrame:
    """Latest definition of each job fully cleaned for re-creation: read-only
    keys removed and every task cleaned in place, with its name, task count and
    whether any task lost a binding."""
    def cleaned(task: Column) -> Column:
        c = clean_task(task)
        return F.struct(c["task_variant"].alias("task"), c["behaviour_changed"].alias("changed"))

    tasks = F.to_variant_object(F.transform("tasks", lambda t: t["task"]))
    doc = F.when(F.col("tasks").isNull(), F.col("m")).otherwise(F.map_concat(
        without_keys(F.col("m"), ["tasks"]), F.create_map(F.lit("tasks"), tasks)))
    return (latest_exports(exports)
            .select(*JOB_KEY, without_keys(settings_object(F.col("body")), READ_ONLY_JOB_KEYS).alias("m"))
            .select(*JOB_KEY, "m", F.transform(J.as_array(F.to_variant_object("m"), "$.tasks"), cleaned).alias("tasks"))
            .select(*JOB_KEY,
                    F.coalesce(J.as_string(F.to_variant_object("m"), "$.name"), F.lit("unknown")).alias("name"),
                    F.coalesce(F.size("tasks"), F.lit(0)).cast("int").alias("n_tasks"),
                    F.coalesce(F.exists("tasks", lambda t: t["changed"]), F.lit(False)).alias("behaviour_changed"),
                    J.to_text(doc).alias("doc")))


def response_job_id(response: Column) -> Column:
    """The integer ``job_id`` of a create response that is a JSON object."""
    v = J.parse(response)
    return F.when(J.as_object(v).isNotNull(), J.as_integer(v, "$.job_id"))


def new_job_ids(create_log: DataFrame) -> DataFrame:
    """Per (workspace, old job), the ID of the latest create response holding one."""
    with_id = create_log.withColumn("new_job_id", response_job_id(F.col("response")))
    return (with_id.filter(F.col("new_job_id").isNotNull())
            .groupBy("workspace_id", "old_job_id")
            .agg(F.max_by("new_job_id", "attempt_at").alias("new_job_id")))


def migrate_jobs(listed: DataFrame, exports: DataFrame, create_log: DataFrame) -> DataFrame:
    """One row per listed source job that was exported: its cleaned name, task
    count, whether cleaning changed behaviour, and its new ID if created.

    ``listed`` holds (workspace_id, job_id) of listed jobs.
    """
    cleaned = clean_job_documents(exports).join(listed.distinct(), JOB_KEY, "left_semi")
    return (cleaned.withColumnRenamed("job_id", "old_job_id")
            .join(new_job_ids(create_log), ["workspace_id", "old_job_id"], "left")
            .select("workspace_id", "old_job_id", "new_job_id", "name", "n_tasks",
                    "behaviour_changed", "doc"))


def failed_job_creates(jobs: DataFrame, create_log: DataFrame) -> DataFrame:
    """Migrated jobs without a new ID and why: no attempt, an error text, or a
    response without an integer ID."""
    key = ["workspace_id", "old_job_id"]
    attempts = (create_log.groupBy(*key)
                .agg(F.count(F.lit(1)).alias("n_attempts"),
                     F.max_by("response", "attempt_at").alias("last_response")))
    failed = jobs.filter(F.col("new_job_id").isNull()).select(*key).join(attempts, key, "left")
    reason = (F.when(F.coalesce("n_attempts", F.lit(0)) == 0, F.lit("no_attempt"))
              .when(J.parse(F.col("last_response")).isNull(), F.lit("error_text"))
              .otherwise(F.lit("no_id")))
    return failed.select(*key, F.coalesce("n_attempts", F.lit(0)).cast("bigint").alias("n_attempts"),
                         reason.alias("reason"))


def duplicate_job_creates(create_log: DataFrame) -> DataFrame:
    """Source jobs created two or more times: the copy to keep (latest attempt)
    and the extra IDs to delete, ascending."""
    ids = (create_log.withColumn("new_job_id", response_job_id(F.col("response")))
           .filter(F.col("new_job_id").isNotNull()))
    grouped = (ids.groupBy("workspace_id", "old_job_id")
               .agg(F.count(F.lit(1)).alias("n_created"),
                    F.max_by("new_job_id", "attempt_at").alias("kept_new_job_id"),
                    F.max("attempt_at").alias("kept_at"),
                    F.collect_list(F.struct("attempt_at", "new_job_id")).alias("all"))
               .filter(F.col("n_created") >= 2))
    extras = F.array_sort(F.transform(
        F.filter("all", lambda x: x["attempt_at"] != F.col("kept_at")), lambda x: x["new_job_id"]))
    return grouped.select("workspace_id", "old_job_id", "n_created", "kept_new_job_id",
                          extras.alias("extra_new_job_ids"))


def job_name_collisions(jobs: DataFrame) -> DataFrame:
    """Names shared by two or more migrated jobs of one workspace."""
    return (jobs.filter(F.col("name") != "unknown")
            .groupBy("workspace_id", "name")
            .agg(F.count(F.lit(1)).alias("n_jobs"),
                 F.array_sort(F.collect_list("old_job_id")).alias("old_job_ids"))
            .filter(F.col("n_jobs") >= 2))


def cluster_lists(documents: DataFrame) -> DataFrame:
    """Clusters of each workspace side's latest cluster listing:
    (workspace_id, side, position, cluster_id, cluster_name, definition), the last
    without the keys that only describe the running cluster."""
    latest = (documents.filter(F.col("kind") == "cluster_list")
              .groupBy("workspace_id", "side")
              .agg(F.max_by("body", F.struct("fetched_at", "doc_id")).alias("body")))
    clusters = J.as_array(J.parse(F.col("body")), "$.clusters")
    return (latest.select("workspace_id", "side", F.posexplode(clusters).alias("position", "c"))
            .select("workspace_id", "side", "position",
                    J.as_string(F.col("c"), "$.cluster_id").alias("cluster_id"),
                    J.as_string(F.col("c"), "$.cluster_name").alias("cluster_name"),
                    J.to_text(without_keys(J.as_object(F.col("c")), READ_ONLY_CLUSTER_KEYS)).alias("definition")))


def migrate_clusters(documents: DataFrame) -> DataFrame:
    """Each source cluster with its definition and ``status``: whether the target has
    no cluster of its name (missing), one (exists) or several (ambiguous)."""
    clusters = (cluster_lists(documents).filter(F.col("cluster_id") != "")
                .groupBy("workspace_id", "side", "cluster_id")
                .agg(F.min_by(F.struct("cluster_name", "definition"), "position").alias("c"))
                .select("workspace_id", "side", "cluster_id", "c.*"))
    named = (clusters.filter((F.col("side") == "target") & F.col("cluster_name").isNotNull())
             .groupBy("workspace_id", "cluster_name")
             .agg(F.count(F.lit(1)).alias("n"), F.min("cluster_id").alias("target_id")))
    return (clusters.filter(F.col("side") == "source").join(named, ["workspace_id", "cluster_name"], "left")
            .select("workspace_id", "cluster_id", "cluster_name", "definition",
                    F.when(F.col("n") == 1, "exists").when(F.col("n") > 1, "ambiguous").otherwise("missing").alias("status"),
                    F.when(F.col("n") == 1, F.col("target_id")).alias("target_cluster_id")))


def remap_cluster_ids(exports: DataFrame, documents: DataFrame) -> DataFrame:
    """Map each task's old cluster ID to the one target cluster with the same
    name; NULL when the name is unknown, absent or not unique in the target."""
    latest = latest_exports(exports)
    tasks = J.as_array(F.to_variant_object(settings_object(F.col("body"))), "$.tasks")
    refs = (latest.select(*JOB_KEY, F.posexplode(tasks).alias("position", "t"))
            .select(*JOB_KEY, F.col("position").cast("int").alias("position"),
                    J.as_string(F.col("t"), "$.existing_cluster_id").alias("old_cluster_id"))
            .filter(F.col("old_cluster_id").isNotNull()))
    clusters = cluster_lists(documents)
    source_names = (clusters.filter((F.col("side") == "source") & F.col("cluster_id").isNotNull())
                    .groupBy("workspace_id", "cluster_id")
                    .agg(F.min_by("cluster_name", "position").alias("old_name"))
                    .withColumnRenamed("cluster_id", "old_cluster_id"))
    target_ids = (clusters.filter((F.col("side") == "target") & F.col("cluster_name").isNotNull())
                  .groupBy("workspace_id", F.col("cluster_name").alias("old_name"))
                  .agg(F.count(F.lit(1)).alias("n"), F.first("cluster_id").alias("cid"))
                  .select("workspace_id", "old_name",
                          F.when(F.col("n") == 1, F.col("cid")).alias("new_cluster_id")))
    return (refs.join(source_names, ["workspace_id", "old_cluster_id"], "left")
            .join(target_ids, ["workspace_id", "old_name"], "left")
            .select(*JOB_KEY, "position", "old_cluster_id", "old_name", "new_cluster_id",
                    F.col("new_cluster_id").isNotNull().alias("mapped")))


def rewrite_jobs(exports: DataFrame, documents: DataFrame) -> DataFrame:
    """Each exported job's settings with its tasks bound to the target's clusters.

    Tasks are cleaned as for :func:`sanitize_job_tasks`, but one that ran on an existing
    cluster gets the ID of its counterpart, if there is exactly one. ``n_mapped`` and
    ``n_unmapped`` count such tasks with and without a counterpart."""
    found = (remap_cluster_ids(exports, documents).groupBy(*JOB_KEY)
             .agg(F.map_from_entries(F.collect_list(F.struct("position", "new_cluster_id"))).alias("ids"),
                  F.count_if("mapped").alias("n_mapped"), F.count_if(~F.col("mapped")).alias("n_unmapped")))
    settings = without_keys(settings_object(F.col("body")), READ_ONLY_JOB_KEYS)
    jobs = latest_exports(exports).select(*JOB_KEY, settings.alias("settings")).join(found, JOB_KEY, "left")
    tasks = J.as_array(F.to_variant_object("settings"), "$.tasks")

    def rebound(task: Column, position: Column) -> Column:
        cleaned, new_id = clean_task(task)["task_variant"], F.element_at("ids", position)
        return F.when(new_id.isNull(), cleaned).otherwise(F.to_variant_object(F.map_concat(
            J.as_object(cleaned), F.create_map(F.lit("existing_cluster_id"), new_id.cast("variant")))))

    definition = F.when(tasks.isNull(), F.col("settings")).otherwise(F.map_concat(
        without_keys(F.col("settings"), ["tasks"]), F.create_map(F.lit("tasks"), F.to_variant_object(F.transform(tasks, rebound)))))
    return jobs.select(*JOB_KEY, J.to_text(definition).alias("definition"),
                       *[F.coalesce(n, F.lit(0)).cast("int").alias(n) for n in ("n_mapped", "n_unmapped")])


def schedules(exports: DataFrame) -> DataFrame:
    """Per exported job: whether it runs on a schedule, and its ``cron`` and ``timezone``."""
    schedule = F.to_variant_object(J.as_object(F.to_variant_object(settings_object(F.col("body"))), "$.schedule"))
    return latest_exports(exports).select(*JOB_KEY, schedule.isNotNull().alias("scheduled"),
                                          J.as_string(schedule, "$.quartz_cron_expression").alias("cron"),
                                          J.as_string(schedule, "$.timezone_id").alias("timezone"))


def cutover_plan(migrated: DataFrame, exports: DataFrame) -> DataFrame:
    """What happens to each migrated job's schedule when its source job is paused:
    activate it in the target, or nothing if there is none; ``no_target`` marks
    scheduled jobs that would stop running, as the target lacks them."""
    action = (F.when(~F.col("scheduled"), "no_schedule").when(F.col("new_job_id").isNull(), "no_target").otherwise("activate"))
    return (migrated.select("workspace_id", F.col("old_job_id").alias("job_id"), "new_job_id").join(schedules(exports), JOB_KEY)
            .select("workspace_id", F.col("job_id").alias("old_job_id"), "new_job_id", "cron", "timezone", action.alias("action")))


def _called_notebooks(exports: DataFrame) -> DataFrame:
    """How many tasks of each job call which workspace notebook."""
    tasks = J.as_array(F.to_variant_object(settings_object(F.col("body"))), "$.tasks")
    return (latest_exports(exports).select(*JOB_KEY, F.explode(tasks).alias("t"))
            .select(*JOB_KEY, J.as_string(F.col("t"), "$.notebook_task.notebook_path").alias("notebook_path"))
            .filter(F.col("notebook_path").startswith("/"))
            .groupBy(*JOB_KEY, "notebook_path").agg(F.count(F.lit(1)).cast("int").alias("n_tasks")))


def check_notebooks(exports: DataFrame, objects: DataFrame) -> DataFrame:
    """Each notebook that a job calls, and whether the target has it (present), only
    the source does (not_copied), or neither (missing). Jobs name notebooks without
    the extension of their exported file."""
    sides = (objects.filter("object_type = 'NOTEBOOK'")
             .select("workspace_id", F.regexp_replace("path", r"(?s)\.[^./]*+\z", "").alias("notebook_path"), "side")
             .groupBy("workspace_id", "notebook_path").agg(F.max(F.col("side") == "target").alias("in_target"),
                                                           F.max(F.col("side") == "source").alias("in_source")))
    status = F.when(F.col("in_target"), "present").when(F.col("in_source"), "not_copied").otherwise("missing")
    return (_called_notebooks(exports).join(sides, ["workspace_id", "notebook_path"], "left")
            .select(*JOB_KEY, "notebook_path", "n_tasks", status.alias("status")))


def jobs_with_unmapped_clusters(remapped: DataFrame) -> DataFrame:
    """Per job: cluster references, unmapped ones and their distinct old IDs."""
    return (remapped.groupBy(*JOB_KEY)
            .agg(F.count(F.lit(1)).alias("n_refs"),
                 F.count_if(~F.col("mapped")).alias("n_unmapped"),
                 F.array_sort(F.collect_set(F.when(~F.col("mapped"), F.col("old_cluster_id"))))
                 .alias("unmapped_ids")))

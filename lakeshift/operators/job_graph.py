"""Task dependency graphs of job definitions.

A job's tasks arrive in one document, so each job's graph is evaluated inside
its own row with higher-order array functions: no explode, shuffle or Python.
Depths are relaxed once per task: after n rounds every task outside a cycle
has its depth, and the rest are blocked by a cycle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshift.functions import json as J
from lakeshift.operators.jobs import JOB_KEY, latest_exports, settings_object


def _tasks(body: Column) -> Column:
    tasks = J.as_array(F.to_variant_object(settings_object(body)), "$.tasks")
    return F.transform(tasks, lambda t, i: F.struct(
        i.alias("position"), J.as_string(t, "$.task_key").alias("key"),
        F.coalesce(F.transform(J.as_array(t, "$.depends_on"), lambda d: J.as_string(d, "$.task_key")),
                   F.array().cast("array<string>")).alias("named")))


def _depths(tasks: Column, keys: Column) -> Column:
    def lookup(acc: Column) -> Column:
        entries = F.filter(F.transform(tasks, lambda x, i: F.struct(x["key"].alias("k"), acc[i].alias("v"))),
                           lambda e: e["k"].isNotNull())
        return F.map_from_entries(entries)

    def relax(acc: Column, _: Column) -> Column:
        m = lookup(acc)
        return F.transform(tasks, lambda x, i: F.coalesce(acc[i], F.when(
            F.forall(x["deps"], lambda d: F.element_at(m, d).isNotNull()),
            F.array_max(F.transform(x["deps"], lambda d: F.element_at(m, d))) + 1)))

    init = F.transform(tasks, lambda x: F.when(F.size(x["deps"]) == 0, F.lit(0)))
    return F.aggregate(F.sequence(F.lit(1), F.greatest(F.size(tasks), F.lit(1))), init, relax)


def task_graph(exports: DataFrame) -> DataFrame:
    """Per job with unique task keys: its tasks with valid dependency edges and
    dangling counts, and each task's depth (NULL when blocked by a cycle)."""
    jobs = latest_exports(exports).select(*JOB_KEY, _tasks(F.col("body")).alias("raw"))
    keys = F.transform("raw", lambda x: x["key"])
    non_null = F.filter(keys, lambda k: k.isNotNull())
    unique = F.size(F.array_distinct(non_null)) == F.size(non_null)
    with_edges = (jobs.filter(F.col("raw").isNotNull() & unique)
                  .withColumn("keys", keys)
                  .withColumn("tasks", F.transform("raw", lambda x: F.struct(
                      x["position"].alias("position"), x["key"].alias("key"),
                      F.filter(x["named"], lambda d: d.isNotNull() & F.array_contains(F.col("keys"), d))
                      .alias("deps"),
                      F.size(x["named"]).alias("n_named")))))
    return with_edges.withColumn("depths", _depths(F.col("tasks"), F.col("keys")))


def task_dependency_depth(exports: DataFrame) -> DataFrame:
    """Depth of each task in its job's dependency graph; tasks on or behind a
    cycle are blocked with NULL depth."""
    g = task_graph(exports)
    return (g.select(*JOB_KEY, F.posexplode(F.arrays_zip("tasks", "depths")).alias("i", "z"))
            .select(*JOB_KEY, F.col("z.tasks.position").cast("int").alias("position"),
                    F.col("z.tasks.key").alias("task_key"), F.col("z.depths").cast("int").alias("depth"),
                    F.col("z.depths").isNull().alias("blocked")))


def job_graph_problems(exports: DataFrame) -> DataFrame:
    """Per job with tasks: dangling dependencies, cycles, roots and the
    greatest depth (NULL when any task is blocked)."""
    g = task_graph(exports).filter(F.size("tasks") > 0)
    blocked = F.exists("depths", lambda d: d.isNull())
    return g.select(
        *JOB_KEY, F.size("tasks").cast("int").alias("n_tasks"),
        F.aggregate("tasks", F.lit(0), lambda acc, x: acc + x["n_named"] - F.size(x["deps"]))
        .cast("int").alias("n_dangling"),
        blocked.alias("has_cycle"),
        F.size(F.filter("tasks", lambda x: F.size(x["deps"]) == 0)).cast("int").alias("n_roots"),
        F.when(~blocked, F.array_max("depths")).cast("int").alias("max_depth"))

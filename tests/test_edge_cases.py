"""Literal edge cases on small rows built here, including odd ones."""

import datetime as dt
import glob
import json
import math
import os

from pyspark.sql import functions as F

from lakeshift.functions.json import is_strict_json
from lakeshift.operators import approx, job_graph, jobs, ledger, storage, sync
from lakeshift.plans import metadata_jobs

T0 = dt.datetime(2026, 1, 1)


def _exports(spark, bodies):
    rows = [(1, i + 1, T0, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "workspace_id bigint, job_id bigint, fetched_at timestamp, body string")


def test_sanitize_keeps_unknown_keys_nulls_and_big_integers(spark):
    body = '{"job_id":1,"settings":{"name":"n","run_as":{},"x":{"job_id":9007199254740993,"y":null}}}'
    bad = '{"a":1} trailing'
    rows = {r.job_id: r for r in jobs.sanitize_job_documents(_exports(spark, [body, bad, "[1,2]"])).collect()}
    assert json.loads(rows[1].doc) == {"name": "n", "x": {"job_id": 9007199254740993, "y": None}}
    assert rows[1].n_removed == 1
    assert rows[2].doc is None and rows[2].n_removed == 0
    assert rows[3].doc is None and rows[3].n_removed == 0


def test_inlined_settings_lose_read_only_keys(spark):
    body = json.dumps({"job_id": 5, "created_time": 1, "creator_user_name": "a", "edit_mode": "UI_LOCKED",
                       "name": "inline", "tags": {"k": "v"}})
    row = jobs.sanitize_job_documents(_exports(spark, [body])).collect()[0]
    assert json.loads(row.doc) == {"name": "inline", "tags": {"k": "v"}}
    assert row.n_removed == 4


def test_task_cleaning_one_level_and_flags(spark):
    task = {"task_key": "b", "existing_cluster_id": "c", "run_if": "ALL_DONE",
            "depends_on": [{"task_key": "a", "outcome": "true"}], "nested": {"run_if": "keep"}}
    plain = {"task_key": "a", "new_cluster": {"num_workers": 2}}
    body = json.dumps({"settings": {"name": "j", "tasks": [plain, task]}})
    docs = jobs.sanitize_job_documents(_exports(spark, [body]))
    rows = sorted(jobs.sanitize_job_tasks(docs).collect(), key=lambda r: r.position)
    assert json.loads(rows[0].task) == plain and not rows[0].behaviour_changed
    assert json.loads(rows[1].task) == {"task_key": "b", "depends_on": [{"task_key": "a"}],
                                        "nested": {"run_if": "keep"}}
    assert rows[1].removed_cluster_id and rows[1].removed_run_if and rows[1].n_outcomes_removed == 1


def test_task_depths_dangling_and_cycles(spark):
    tasks = [{"task_key": "a"}, {"task_key": "b", "depends_on": [{"task_key": "a"}, {"task_key": "ghost"}]},
             {"task_key": "c", "depends_on": [{"task_key": "b"}, {"task_key": "a"}]},
             {"task_key": "x", "depends_on": [{"task_key": "y"}]}, {"task_key": "y", "depends_on": [{"task_key": "x"}]},
             {"task_key": "z", "depends_on": [{"task_key": "y"}]}, {"notebook": "no key"}]
    dup = [{"task_key": "a"}, {"task_key": "a"}]
    ex = _exports(spark, [json.dumps({"settings": {"tasks": tasks}}), json.dumps({"tasks": dup})])
    depth = {r.position: (r.depth, r.blocked) for r in job_graph.task_dependency_depth(ex).collect()}
    assert depth == {0: (0, False), 1: (1, False), 2: (2, False), 3: (None, True), 4: (None, True),
                     5: (None, True), 6: (0, False)}
    problems = job_graph.job_graph_problems(ex).collect()
    assert len(problems) == 1
    p = problems[0]
    assert (p.n_tasks, p.n_dangling, p.has_cycle, p.n_roots, p.max_depth) == (7, 1, True, 2, None)


def test_documents_of_a_workspace_share_a_file(spark, scratch):
    docs = spark.range(400).selectExpr("id % 5 AS workspace_id", "concat('{\"n\":', id, '}') AS doc")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        metadata_jobs.write_documents(docs, f"{scratch}/documents")
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(glob.glob(f"{scratch}/documents/*/*.txt")) == 5
    back = spark.read.text(f"{scratch}/documents").selectExpr("workspace_id", "value AS doc")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, docs.collect()))


def test_container_sizes_total_is_not_a_sum_of_floors(spark):
    mib = 1 << 20
    listing = spark.createDataFrame(
        [("acc", "a", "x", "source", 600 * mib, T0, None, None, T0),
         ("acc", "b", "y", "source", 600 * mib, T0, None, None, T0),
         ("acc", "b", "y", "source", 600 * mib, T0, None, None, T0)],
        "account string, container string, path string, side string, size_bytes bigint, mtime timestamp, "
        "content_md5 string, access_tier string, listed_at timestamp")
    accounts = spark.createDataFrame([("acc", ["a", "b", "empty"])], "name string, containers array<string>")
    got = {r.container: (r.size_mb, r.size_gb) for r in storage.container_sizes(listing, accounts).collect()}
    assert got == {"a": (600, 0), "b": (600, 0), "empty": (0, 0), None: (1200, 1)}


def test_copy_waves_bounded_and_complete(spark):
    cap = 1000
    sizes = [1, 499, 500, 501, 999, 1000, 1001, 2500, 0, 250, 250, 250, 250, 7, 300, 700]
    rows = [("t1", "c", f"p{i}", s) for i, s in enumerate(sizes)] + [("t2", "c", f"q{i}", 400) for i in range(9)]
    df = spark.createDataFrame(rows, "target_account string, container string, path string, size_bytes bigint")
    waves = ledger.copy_waves(df, cap=cap, rows_per_bucket=3).collect()
    assert sorted((r.target_account, r.path) for r in waves) == sorted((r[0], r[2]) for r in rows)
    for account in ("t1", "t2"):
        mine = [r for r in waves if r.target_account == account]
        per_wave = {}
        for r in mine:
            per_wave.setdefault(r.wave, []).append(r.size_bytes)
        assert min(per_wave) == 1
        for files in per_wave.values():
            assert sum(files) <= cap or len(files) == 1
        total = sum(r.size_bytes for r in mine if r.size_bytes <= cap)
        large = sum(1 for r in mine if r.size_bytes > cap)
        assert len(per_wave) <= math.ceil(2 * total / cap) + 1 + large


def test_sampled_audit_is_exact_for_small_and_sized_for_large(spark):
    small = [("t1", "c", f"s{i}", "different" if i % 4 == 0 else "match") for i in range(100)]
    large = [("t2", "c", f"l{i}", "different" if i % 10 == 0 else "match") for i in range(6000)]
    extra = [("t1", "c", "e", "extra"), ("t1", "c", "m", "missing")]
    df = spark.createDataFrame(small + large + extra, "target_account string, container string, path string, "
                                                      "status string")
    got = {r.target_account: r for r in approx.sampled_digest_audit(df).collect()}
    assert got["t1"].n_population == 100 and got["t1"].n_sampled == 100
    assert got["t1"].est_different_share == 0.25
    assert got["t2"].n_sampled == 2000 and abs(got["t2"].est_different_share - 0.1) < 0.03


def test_distinct_estimate_is_exact_for_small_accounts(spark):
    rows = [("a", "c", f"p{i}", "source", 1, T0, None, None, T0) for i in range(60)] * 2
    df = spark.createDataFrame(rows, "account string, container string, path string, side string, "
                                     "size_bytes bigint, mtime timestamp, content_md5 string, "
                                     "access_tier string, listed_at timestamp")
    r = approx.approx_distinct_objects_by_account(df).collect()[0]
    assert (r.est_objects, r.n_rows) == (60, 120)


def test_final_ledger_entry_order(spark):
    rows = [(1, 1, "ok", T0, 5), (2, 2, "error", T0, 5), (3, 2, "ok", T0, 5), (4, 2, "error", T0, 6)]
    df = spark.createDataFrame(
        [(eid, 1, 1, "s", "t", "c", "p", att, st, 1, fin, fin, fin, None) for eid, att, st, fin, _ in rows],
        "entry_id bigint, run_id bigint, workspace_id bigint, source_account string, target_account string, "
        "container string, path string, attempt int, status string, bytes_copied bigint, started_at timestamp, "
        "finished_at timestamp, logged_at timestamp, error_code string")
    final = ledger.final_entries(df).collect()[0]
    assert final.entry_id == 4
    assert df.filter(F.col("attempt") == 2).count() == 3


def test_files_of_a_shared_target_are_left_over_only_if_no_account_has_them(spark):
    at = dt.datetime(2026, 1, 1)
    pairs = spark.createDataFrame([(1, 7, "a", "t", at), (2, 8, "b", "t", at)],
                                  "pair_id long, workspace_id long, source_account string, target_account string, requested_at timestamp")
    rows = [("a", "x", "source"), ("b", "y", "source"), ("b", "both", "source"), ("a", "both", "source"),
            ("t", "x", "target"), ("t", "y", "target"), ("t", "both", "target"), ("t", "z", "target")]
    listing = spark.createDataFrame([(account, "c", path, side, 1, at, "m") for account, path, side in rows * 2],
                                    "account string, container string, path string, side string, size_bytes long, mtime timestamp, content_md5 string")
    wanted = {("a", "x"): "skip", ("b", "y"): "skip", ("a", "both"): "skip", ("b", "both"): "skip", ("a", "z"): "extra", ("b", "z"): "extra"}
    plan = sync.sync_plan(listing, pairs).collect()
    assert {(r.source_account, r.path): r.action for r in plan} == wanted and len(plan) == len(wanted)
    status = sync.reconcile_blob_contents(listing, pairs).collect()
    assert {(r.source_account, r.path) for r in status if r.status == "extra"} == {("a", "z"), ("b", "z")} and len(status) == len(wanted)


def test_json_is_checked_at_any_length_and_depth(spark):
    deep = "[" * 90000 + "{}" + "]" * 90000
    texts = {"1" * 5000: True, deep: True, deep + "]": False, deep[1:]: False, deep.replace("{}", '{"a":1,}'): False,
             deep.replace("{}", '{"a" : [ ], "b":-0.1e+5}, null'): True, deep.replace("{}", "01"): False, deep.replace("{}", '"\\x"'): False,
             deep.replace("{}", "1 2"): False, deep.replace("{}", '{"a":1,2}'): False, "": False, "NaN": False, " {} ": True, "{} {}": False}
    rows = spark.createDataFrame(list(texts.items()), "text string, valid boolean")
    assert rows.filter(is_strict_json("text") != F.col("valid")).count() == 0


_CLUSTERS = [("source", '{"clusters":[{"cluster_id":"s1","cluster_name":"Etl"},{"cluster_id":"s2","cluster_name":"two"},{"cluster_id":"s3"}]}'),
             ("target", '{"clusters":[{"cluster_id":"t1","cluster_name":"Etl"},{"cluster_id":"t2","cluster_name":"two"},{"cluster_id":"t3","cluster_name":"two"}]}')]


def test_jobs_are_rewritten_for_target_clusters(spark):
    clusters = spark.createDataFrame([(i, 1, side, "cluster_list", T0, body) for i, (side, body) in enumerate(_CLUSTERS)],
                                     "doc_id long, workspace_id long, side string, kind string, fetched_at timestamp, body string")
    tasks = [{"task_key": "a", "existing_cluster_id": "s1", "run_if": "x", "depends_on": [{"task_key": "b", "outcome": "1"}, 7], "z": {"run_if": None}},
             {"existing_cluster_id": "s2"}, "odd", {"existing_cluster_id": 5, "q": 10**40}, {"existing_cluster_id": "s1"}]
    exports = _exports(spark, [json.dumps({"job_id": 1, "settings": {"name": "n", "tasks": tasks, "run_as": 1}}), '{"tasks":null,"x":1}', "[]", '{"tasks":[]}'])
    got = {r.job_id: (json.loads(r.definition) if r.definition else None, r.n_mapped, r.n_unmapped) for r in jobs.rewrite_jobs(exports, clusters).collect()}
    wanted = [{"task_key": "a", "existing_cluster_id": "t1", "depends_on": [{"task_key": "b"}, 7], "z": {"run_if": None}},
              {}, "odd", {"q": 10**40}, {"existing_cluster_id": "t1"}]
    assert got == {1: ({"name": "n", "tasks": wanted}, 2, 1), 2: ({"tasks": None, "x": 1}, 0, 0), 3: (None, 0, 0), 4: ({"tasks": []}, 0, 0)}


def test_cutover_names_scheduled_jobs_that_would_stop(spark):
    exports = _exports(spark, ['{"settings":{"schedule":{"quartz_cron_expression":"0 0 * * * ?","timezone_id":"UTC"}}}',
                               '{"schedule":{"quartz_cron_expression":5}}', '{"settings":{"schedule":"daily"},"schedule":{}}', '{"settings":{}}', "oops"])
    migrated = spark.createDataFrame([(1, 1, 11), (1, 2, None), (1, 3, 13), (1, 4, None), (1, 5, 15)], "workspace_id long, old_job_id long, new_job_id long")
    got = {r.old_job_id: (r.new_job_id, r.cron, r.timezone, r.action) for r in jobs.cutover_plan(migrated, exports).collect()}
    assert got == {1: (11, "0 0 * * * ?", "UTC", "activate"), 2: (None, None, None, "no_target"), 3: (13, None, None, "no_schedule"),
                   4: (None, None, None, "no_schedule"), 5: (15, None, None, "no_schedule")}


def test_notebooks_that_jobs_call_are_looked_up_without_extension(spark):
    path = lambda *paths: json.dumps({"settings": {"tasks": [{"notebook_task": {"notebook_path": p}} for p in paths] + [{"x": 1}]}})
    exports = _exports(spark, [path("/A b/n.v1", "/A b/n.v1", "/only", "rel", 5), path("/x.y/none", "/a b/n.v1")])
    objects = spark.createDataFrame([(1, "target", "/A b/n.v1.py", "NOTEBOOK"), (1, "source", "/A b/n.v1.py", "NOTEBOOK"), (1, "source", "/only.sql", "NOTEBOOK"),
                                     (1, "target", "/only", "FILE"), (2, "target", "/only.py", "NOTEBOOK"), (1, "target", "/x", "NOTEBOOK")],
                                    "workspace_id long, side string, path string, object_type string")
    assert {(r.job_id, r.notebook_path): (r.n_tasks, r.status) for r in jobs.check_notebooks(exports, objects).collect()} == {
        (1, "/A b/n.v1"): (2, "present"), (1, "/only"): (1, "not_copied"), (2, "/x.y/none"): (1, "missing"), (2, "/a b/n.v1"): (1, "missing")}

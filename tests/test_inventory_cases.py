"""Rows made up for single rules of the jobs."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from lakeshift.functions import json as J
from lakeshift.operators import jobs, ledger, manifest, secrets, storage, sync
from lakeshift.sources.tables import SCHEMAS

_T = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("text, expected", [
    ('{"a":1}', '{"a":1}'), ('\n {"a":1}\n', '{"a":1}'), ("null", "null"), ("[1,2]", "[1,2]"),
    ('{"a":1}}', None), ('{"a":1} {"b":2}', None), ('{"a":1},{"b":2}', None), ("1],[2", None), ("429 Too Many", None),
    ("", None), (None, None)])
def test_only_one_whole_json_value_parses(spark, text, expected):
    row = spark.createDataFrame([(text,)], "t string").select(F.to_json(J.parse("t")).alias("j"), J.parse("t").isNull().alias("n")).first()
    assert (None if row.n else row.j) == expected


def _object(account, path, side, size=1):
    return (account, "c", path, side, size, _T, None, "hot", _T)


def test_accounts_that_share_a_target_keep_their_files(spark):
    listing = spark.createDataFrame(
        [_object("s1", "x", "source"), _object("s2", "x", "source"), _object("t", "x", "target"), _object("s2", "y", "source")],
        SCHEMAS["blob_listing"])
    pairs = spark.createDataFrame([(1, 1, "s1", "t", _T), (2, 2, "s2", "t", _T)], SCHEMAS["sync_pairs"])
    got = {(r.source_account, r.path, r.action) for r in sync.sync_plan(listing, pairs).collect()}
    assert got == {("s1", "x", "skip"), ("s2", "x", "skip"), ("s2", "y", "copy_new")}


def test_put_requests_hold_no_supplied_value(spark):
    # The values are made up for this test.
    bodies = [("scope_list", None, '{"scopes":["s"]}'), ("secret_list", "s", '["k","m"]'), ("secret_values", None, '{"s":{"k":"made-up-value"}}')]
    docs = spark.createDataFrame([(i, 1, "source", kind, scope, 1, _T, body) for i, (kind, scope, body) in enumerate(bodies)],
                                 SCHEMAS["api_documents"])
    got = {r["key"]: r["placeholder"] for r in secrets.secret_put_requests(docs, 7).collect()}
    assert got == {"k": None, "m": "PLACEHOLDER_MIGRATE_ME_7"}


def test_cutoff_and_hours_are_utc_in_any_session(spark):
    listing = spark.createDataFrame([("a", "c", "p", "source", 5, dt.datetime(2026, 3, 31, 23, 30, tzinfo=dt.timezone.utc), None, "hot", _T)],
                                    SCHEMAS["blob_listing"])
    done = dt.datetime(2026, 3, 1, 10, 40, tzinfo=dt.timezone.utc)
    entries = spark.createDataFrame([(1, 1, 1, "s", "t", "c", "p", 1, "ok", 5, _T, done, done, None)], SCHEMAS["copy_ledger"])
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        assert storage.stale_data_by_container(listing).first().n_stale == 1
        hour = ledger.copy_throughput_hourly(entries).select(F.unix_seconds("hour")).first()[0]
        assert hour == int(done.replace(minute=0).timestamp())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_manifest_keeps_numeric_account_names(spark, scratch):
    listing = spark.createDataFrame([_object("007", "x", "source")], SCHEMAS["blob_listing"])
    manifest.write_manifest(manifest.scan_manifest(listing), f"{scratch}/m")
    assert manifest.read_manifest(spark, f"{scratch}/m").first().account == "007"


def test_clusters_are_cleaned_and_looked_up_by_name(spark):
    source = {"clusters": [
        {"cluster_id": "a", "cluster_name": "one", "state": "RUNNING", "creator_user_name": "u", "size": {"state": None}},
        {"cluster_id": "b", "cluster_name": "two"}, {"cluster_id": "c", "cluster_name": "One"},
        {"cluster_id": "d"}, {"cluster_id": "a", "cluster_name": "repeat"}, {"cluster_id": ""}, 5]}
    target = {"clusters": [{"cluster_id": "x", "cluster_name": "one"}, {"cluster_id": "y", "cluster_name": "two"},
                           {"cluster_id": "z", "cluster_name": "two"}]}
    docs = spark.createDataFrame([(i, 1, side, "cluster_list", None, 1, _T, json.dumps(body))
                                  for i, (side, body) in enumerate([("source", source), ("target", target)])], SCHEMAS["api_documents"])
    rows = {r.cluster_id: r for r in jobs.migrate_clusters(docs).collect()}
    assert {k: (r.status, r.target_cluster_id) for k, r in rows.items()} == {
        "a": ("exists", "x"), "b": ("ambiguous", None), "c": ("missing", None), "d": ("missing", None)}
    assert json.loads(rows["a"].definition) == {"cluster_name": "one", "size": {"state": None}}

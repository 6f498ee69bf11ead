"""Named jobs over a small inventory with known answers.

All names, ids and documents are made up for these tests."""

import datetime as dt
import json

import pytest

from lakeshift.operators.inventory import ZONE
from lakeshift.plans.catalog import JOBS
from lakeshift.sources.tables import SCHEMAS, table_path

_T = dt.datetime(2026, 3, 1)
_EARLIER = dt.datetime(2026, 2, 1)
_G1 = {"subscription": "s", "resource_group": "g1"}
_G2 = {"subscription": "s", "resource_group": "g2"}


def _endpoint(*connections):
    return json.dumps({"subnet": {"id": "/net/pub"}, "privateLinkServiceConnections": [
        {"privateLinkServiceId": target, "groupIds": ["front"]} for target in connections]})


def _workspace(id_, scope, location, network, at=_T):
    value = lambda v: {"value": v}
    return {"workspace_id": id_, "resource_id": f"/w/{id_}", **scope, "name": f"w{id_}", "location": location, "sku": {"name": "premium"},
            "parameters": {"enableNoPublicIp": value(True), "customVirtualNetworkId": value(network)}, "exported_at": at}


def _resource(kind, scope, name, ordinal, properties="{}", at=_T):
    return {"id": f"/{name}", "type": kind, **scope, "name": name, "location": "east", "ordinal": ordinal, "properties": properties, "listed_at": at}


_NETWORK = json.dumps({"addressSpace": {"addressPrefixes": ["10.0.0.0/16"]}, "subnets": [
    {"name": "pub", "addressPrefix": "10.0.1.0/24", "delegations": [{"serviceName": "svc"}], "networkSecurityGroup": {"id": "/n/nsg"}},
    {"name": "priv", "addressPrefix": "10.0.99.0/24"}]})
_JOBS = {
    10: {"settings": {"name": "load", "schedule": {"quartz_cron_expression": "0 0 1", "timezone_id": "UTC"}, "tasks": [
        {"task_key": "a", "existing_cluster_id": "c1", "run_if": "ALL_DONE", "notebook_task": {"notebook_path": "/N/v1.2/one"}},
        {"task_key": "b", "existing_cluster_id": "gone", "notebook_task": {"notebook_path": "/N/two"},
         "depends_on": [{"task_key": "a", "outcome": "true"}]},
        {"task_key": "c", "existing_cluster_id": 5, "notebook_task": {"notebook_path": "/N/three"}}]}},
    11: {"job_id": 11, "name": "load", "tasks": None, "big": 12345678901234567890123456789012345678901},
    12: {"settings": {"name": "late", "schedule": {"quartz_cron_expression": 5}, "tasks": [{"task_key": "a"}]}}}

_TABLES = {
    "workspace_exports": [_workspace(1, _G1, "old", None, _EARLIER), _workspace(1, _G1, "east", "/x/net"), _workspace(2, _G2, "west", "null"),
                          _workspace(3, {"subscription": "s", "resource_group": "g3"}, "west", "")],
    "storage_accounts": [
        {"id": name, **_G1, "name": name, "ordinal": i, "isHnsEnabled": hns, "networkRuleSet": {"defaultAction": rule}, "containers": containers}
        for i, (name, hns, rule, containers) in enumerate([("open", True, "Allow", None), ("shut", True, "Deny", ["b", "a"]), ("plain", None, "Deny", ["z"])])],
    "resource_listing": [
        _resource("network/virtualNetworks", _G1, "net", 0, _NETWORK), _resource("network/privateDnsZones", _G1, ZONE, 1),
        _resource("network/privateEndpoints", _G1, "first", 2, _endpoint("/w/1")), _resource("network/privateEndpoints", _G1, "last", 3, _endpoint("/w/1")),
        _resource("network/privateEndpoints", _G1, "second-only", 4, _endpoint("/w/9", "/w/1")),
        _resource("network/privateEndpoints", _G1, "other-case", 5, _endpoint("/W/1")),
        _resource("network/privateEndpoints", _G1, "cut", 6, '{"subnet":'), _resource("network/privateEndpoints", _G1, "gone", 7, _endpoint("/w/1"), _EARLIER),
        _resource("analytics/accessConnectors", _G2, "link", 0, '{"identity":{"type":"own"}}'),
        _resource("analytics/accessConnectors", _G2, "link", 0, '{"identity":{"type":"own"}}')],
    "migration_targets": [
        {"workspace_id": 1, "target_subscription": "t", "target_resource_group": "r1", "target_workspace_name": "New One", "vnet_name": "null",
         "location": "", "vnet_cidr": "10.0.0.0/20", "storage_name": "wanted", "workspace_principal": "p1", "connector_principal": ""},
        {"workspace_id": 2, "target_subscription": "t", "target_resource_group": "r2", "target_workspace_name": "two", "location": "north",
         "connector_principal": "p2"}],
    "api_documents": [
        {"doc_id": i, "workspace_id": 1, "side": side, "kind": kind, "page": 1, "fetched_at": _T, "body": json.dumps(body)}
        for i, (side, kind, body) in enumerate([
            ("source", "job_list", {"jobs": [{"job_id": 10}, {"job_id": 11}, {"job_id": 12}, {"job_id": 10}, {"job_id": 99}]}),
            ("source", "cluster_list", {"clusters": [{"cluster_id": "c1", "cluster_name": "main"}]}),
            ("target", "cluster_list", {"clusters": [{"cluster_id": "k1", "cluster_name": "main"}, {"cluster_id": "k2", "cluster_name": "Main"}]})])],
    "job_exports": [{"workspace_id": 1, "job_id": id_, "fetched_at": _T, "body": json.dumps(body)} for id_, body in _JOBS.items()]
                   + [{"workspace_id": 1, "job_id": 10, "fetched_at": _EARLIER, "body": '{"name":"earlier"}'}],
    "job_create_log": [{"workspace_id": 1, "old_job_id": old, "attempt_at": at, "response": text} for old, at, text in [
        (10, _EARLIER, '{"job_id":99}'), (10, _T, '{"job_id":100}'), (11, _EARLIER, '{"job_id":110}'), (11, _T, "{}"), (12, _T, "429 Too Many")]],
    "workspace_objects": [{"workspace_id": 1, "side": side, "path": path, "object_type": "NOTEBOOK", "size_bytes": 4, "modified_at": _T} for side, path in [
        ("source", "/N/v1.2/one.py"), ("target", "/N/v1.2/one.py"), ("source", "/N/two.sql"), ("source", "/N/two.sql")]],
    "table_catalog": [{"workspace_id": w, "full_name": f"c.s.t{w}", "table_type": "EXTERNAL", "location": f"abfss://b@{account}.dfs.store.example/t"}
                      for w, account in [(2, "shut"), (3, "nobody")]],
    "sync_pairs": [{"pair_id": 1, "workspace_id": 1, "source_account": "shut", "target_account": "new", "requested_at": _T}],
    "blob_listing": [{"account": account, "container": "b", "path": path, "side": "source", "size_bytes": 3 << 29, "mtime": _T, "listed_at": _T}
                     for account, path in [("shut", "x"), ("shut", "x"), ("shut", "y"), ("open", "x")]],
    "copy_ledger": [
        {"entry_id": i, "run_id": 1, "workspace_id": 1, "source_account": "shut", "target_account": "new", "container": container, "path": "x",
         "attempt": attempt, "status": status, "bytes_copied": size, "started_at": _T, "finished_at": _T, "logged_at": _T}
        for i, (container, attempt, status, size) in enumerate([("b", 1, "error", 1), ("b", 2, "ok", 7), ("c", 1, "ok", 5), ("c", 2, "error", 2)])],
}


@pytest.fixture(scope="module")
def rows(spark, tmp_path_factory):
    """Runs a named job over the inventory and returns its rows as a set."""
    root = str(tmp_path_factory.mktemp("inventory"))
    for name, schema in SCHEMAS.items():
        columns = spark.createDataFrame([], schema).schema
        spark.createDataFrame([[row.get(c) for c in columns.names] for row in _TABLES.get(name, [])], columns).coalesce(1).write.parquet(table_path(root, name))

    def run(job):
        found = [tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in JOBS[job](spark, root).collect()]
        assert len(found) == len(set(found))
        return set(found)
    return run


def test_workspaces_inherit_what_their_target_leaves_open(rows):
    assert rows("target_workspace_plan") == {
        (1, "t", "r1", "New One", "east", "premium", True, True, "vnet-New One"), (2, "t", "r2", "two", "north", "premium", False, None, None)}


def test_subnets_keep_their_range_in_the_target_network(rows):
    assert rows("target_network_plan") == {
        (1, "pub", "vnet-New One", "10.0.0.0/20", "10.0.1.0/24", "svc", "nsg-New One", True),
        (1, "priv", "vnet-New One", "10.0.0.0/20", "10.0.99.0/24", None, None, False)}


def test_target_accounts_get_containers_rules_and_grants(rows):
    assert rows("target_container_plan") == {(1, 1, "newoneadls1", 0, "b"), (1, 1, "newoneadls1", 1, "a")}
    assert rows("target_firewall_rules") == {(1, 1, "newoneadls1", subnet, "vnet-New One") for subnet in ("pub", "priv")}
    assert rows("target_role_grants") == {(1, i, f"newoneadls{i}", "workspace", "p1") for i in (0, 1)}


def test_the_last_endpoint_whose_first_connection_matches_wins(rows):
    assert rows("match_private_endpoints") == {
        (1, True, "last", "pub", "front", True), (2, False, None, None, "ui_api", False), (3, False, None, None, "ui_api", False)}
    assert rows("access_connectors") == {(2, "link", "east", 0, '{"type":"own"}')}
    assert rows("target_connector_and_endpoint_plan") == {
        (1, "ac-New One", "pe-New One", "pe-conn-New One", "front", ZONE, "link-vnet-New One", "default"),
        (2, "ac-two", None, None, None, None, None, None)}


def test_jobs_are_created_once_and_keep_their_names(rows):
    assert rows("migrate_jobs") == {(1, 10, 100, "load", 3, True), (1, 11, 110, "load", 0, False), (1, 12, None, "late", 1, False)}
    assert rows("job_name_collisions") == {(1, "load", 2, (10, 11))}
    assert rows("job_cutover_plan") == {
        (1, 10, 100, "0 0 1", "UTC", "activate"), (1, 11, 110, None, None, "no_schedule"), (1, 12, None, None, None, "no_target")}


def test_tasks_move_to_the_cluster_of_the_same_name(rows):
    assert rows("remap_cluster_ids") == {(1, 10, 0, "c1", "main", "k1", True), (1, 10, 1, "gone", None, None, False)}
    assert rows("jobs_with_unmapped_clusters") == {(1, 10, 2, 1, ("gone",))}
    found = {job: (json.loads(text), *counts) for _, job, text, *counts in rows("rewrite_jobs_for_target")}
    notebook = lambda path: {"notebook_task": {"notebook_path": path}}
    assert found[10] == ({"name": "load", "schedule": _JOBS[10]["settings"]["schedule"], "tasks": [
        {"task_key": "a", "existing_cluster_id": "k1", **notebook("/N/v1.2/one")},
        {"task_key": "b", "depends_on": [{"task_key": "a"}], **notebook("/N/two")}, {"task_key": "c", **notebook("/N/three")}]}, 1, 1)
    assert found[11] == ({"name": "load", "tasks": None, "big": _JOBS[11]["big"]}, 0, 0) and found[12][1:] == (0, 0)


def test_called_notebooks_are_looked_up_without_extension(rows):
    assert rows("job_notebook_check") == {
        (1, 10, "/N/v1.2/one", 1, "present"), (1, 10, "/N/two", 1, "not_copied"), (1, 10, "/N/three", 1, "missing")}


def test_source_config_has_a_section_for_each_part_of_a_workspace(rows):
    found = {id_: json.loads(text) for id_, text in rows("export_source_config")}
    assert {id_: set(config) for id_, config in found.items()} == dict.fromkeys(
        (1, 2, 3), {"source", "workspace", "network", "privateEndpoint", "privateDns", "storage"})
    assert found[1]["source"] == {"subscription": "s", "resourceGroup": "g1", "workspaceName": "w1"}
    assert found[1]["network"]["vnetAddressSpace"] == "10.0.0.0/16" and [n["name"] for n in found[1]["network"]["subnets"]] == ["pub", "priv"]
    assert [(a["name"], a["containers"]) for a in found[1]["storage"]["storageAccounts"]] == [("open", []), ("shut", ["b", "a"])]
    assert found[2]["storage"]["hasAccessConnector"] and not found[2]["network"]["hasVnetInjection"]


def test_target_resources_hang_on_their_parents(rows):
    found = rows("plan_target_resources")
    names = {(id_, name) for id_, _, name, _, _ in found}
    assert all((id_, parent) in names for id_, kind, _, parent, _ in found if parent and kind != "resource_group")
    assert {r[1:4] for r in found if r[0] == 2} == {
        ("resource_group", "r2", "t"), ("workspace", "two", "r2"), ("access_connector", "ac-two", "r2")}
    assert {r[2:4] for r in found if r[:2] == (1, "container")} == {("a", "newoneadls1"), ("b", "newoneadls1")}

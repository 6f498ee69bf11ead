"""What catalog tables and whole workspaces need before the source can go.

All names are made up for these tests."""

import datetime as dt

import pytest
from lakeshift.plans import model_jobs
from lakeshift.sources.tables import SCHEMAS

_T = dt.datetime(2026, 3, 1)
_URL = "abfss://{}@{}.dfs.store.example{}"


def _rows(spark, name, rows):
    """Rows of an inventory table, given by name; other columns are null."""
    empty = spark.createDataFrame([], SCHEMAS[name])
    return spark.createDataFrame([[row.get(c) for c in empty.columns] for row in rows], empty.schema)


@pytest.fixture(scope="module")
def catalog(spark):
    table = lambda ws, name, location, kind="EXTERNAL", size=5: {
        "workspace_id": ws, "full_name": name, "table_type": kind, "location": location, "size_bytes": size, "data_format": "parquet"}
    return _rows(spark, "table_catalog", [
        table(1, "c.s.done", _URL.format("raw", "a", "/t/done/")), table(1, "c.s.late", _URL.format("raw", "a", "/t/late")),
        table(1, "c.s.left", _URL.format("raw", "a", "/t/left")), table(1, "c.`s.x`.all", _URL.format("raw", "a", "")),
        table(1, "c.s.stays", _URL.format("raw", "b", "/x")), table(2, "c.s.stays", _URL.format("raw", "b", "/x")),
        table(2, "c.s.shared", _URL.format("own", "a", "/y")), table(2, "c.s.managed", _URL.format("own", "a", "/z"), "MANAGED"),
        table(1, "é", "/mnt/Lake/x"), table(1, "z", "/mnt/Lake", size=None), table(1, "Z", "/mnt/lake/"), table(2, "z", "/mnt/Lake/x/y"),
        table(1, "n1", "/mnt//x"), table(1, "n2", "/mnt/"), table(1, "n3", "x/mnt/a"), table(1, "n4", None, "VIEW")])


@pytest.fixture(scope="module")
def pairs(spark):
    return _rows(spark, "sync_pairs", [{"pair_id": i, "workspace_id": 1, "source_account": "a", "target_account": t, "requested_at": _T}
                                       for i, t in enumerate(["old", "new"])])


def test_predicted_durations_name_both_accounts(spark, sf):
    predicted = model_jobs.copy_duration_model(spark, sf)
    assert predicted.columns == ["source_account", "target_account", "container", "path", "pred_seconds"]
    backlog = {r.target_account: r.n_files for r in model_jobs.backlog_seconds(predicted).collect()}
    assert sum(backlog.values()) == predicted.select("source_account", "container", "path").distinct().count() > 0

"""Comparison of job results with reference SQL results, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter

import duckdb
import numpy as np
import pandas as pd

from lakeshift.sources.tables import SCHEMAS, table_path


def _norm(value, as_json=False):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if as_json:
        if isinstance(value, float) and math.isnan(value):
            return None
        return json.dumps(json.loads(value), sort_keys=True)
    if isinstance(value, (float, np.floating)):
        if math.isnan(value):
            return None
        return round(float(value), 9)
    if isinstance(value, (np.integer,)):
        return int(value)
    if isinstance(value, (np.bool_,)):
        return bool(value)
    if isinstance(value, (list, tuple, np.ndarray)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if isinstance(value, pd.Timestamp) or isinstance(value, dt.datetime):
        ts = pd.Timestamp(value)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if value is pd.NaT:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    return value


def rows_of(frame: pd.DataFrame, columns, json_cols=()) -> Counter:
    out = Counter()
    for rec in frame[list(columns)].itertuples(index=False, name=None):
        out[tuple(_norm(v, c in json_cols) for v, c in zip(rec, columns))] += 1
    return out


def duck_connection(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(root, name)}')")
    return con


def spark_rows(df, json_cols=()):
    pdf = df.toPandas()
    return list(pdf.columns), rows_of(pdf, list(pdf.columns), json_cols)


def assert_same(df, sql: str, root: str, json_cols=()):
    columns, got = spark_rows(df, json_cols)
    con = duck_connection(root)
    expected_frame = con.execute(sql).df()
    assert list(expected_frame.columns) == columns, (list(expected_frame.columns), columns)
    expected = rows_of(expected_frame, columns, json_cols)
    missing = expected - got
    extra = got - expected
    assert not missing and not extra, (
        f"{sum(missing.values())} expected rows missing, {sum(extra.values())} unexpected; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}")

"""Every job with reference SQL returns the same rows as the SQL, at sf0.01 and
over the small table copies with nulls, repeats and repeated keys."""

import os

import pytest

from lakeshift.plans import catalog
from lakeshift.plans.reference_sql import load_reference_sql
from tests.helpers import assert_same

SQL = load_reference_sql()
JSON_COLUMNS = catalog.JSON_COLUMNS


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    root = os.path.join(data_root, folder)
    df = catalog.JOBS[name](spark, root)
    assert_same(df, SQL[name], root, JSON_COLUMNS.get(name, ()))

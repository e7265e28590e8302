"""Every analysis with DuckDB reference SQL returns the same rows as that SQL."""

import os

import pytest

from compare import diff
from datadirs import data_dir
from platebook.operators.reference_sql import reference_sql
from platebook.plans import jobs

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, name):
    folder = data_dir("sf0.01")
    assert diff(getattr(jobs, name)(spark, folder), folder, SQL[name]) is None


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql_on_dirty_tables(spark, name):
    folder = data_dir("odd")
    if not os.path.isdir(folder):
        pytest.skip("no dirty copy of the tables")
    assert diff(getattr(jobs, name)(spark, folder), folder, SQL[name]) is None

"""Every query with DuckDB SQL returns the same multiset of rows as that SQL."""

import os

import pytest

from retailkit.plans import sql

from .compare import diff, duck
from .registry import runner

NAMES = sql.available()


@pytest.fixture(scope="module")
def cons(data_root):
    return {d: duck(os.path.join(data_root, d)) for d in ("sf0.01", "odd")}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_sql(spark, data_root, cons, name, folder):
    tables = os.path.join(data_root, folder)
    result = runner(name)(spark, tables)
    problem = diff(result, cons[folder], sql.load(name))
    assert problem is None, problem

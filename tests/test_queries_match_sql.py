"""Check that each query with a reference SQL implementation returns exactly the same rows."""

import importlib

import pytest

from tests.comparing import assert_same_table, run_sql
from tramlake.queries.registry import all_queries

QUERIES = all_queries()
REFERENCE_SQL = {
    name: sql
    for name, query in QUERIES.items()
    if (
        sql := getattr(
            importlib.import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, data_dir, name):
    assert_same_table(
        QUERIES[name](spark, data_dir), run_sql(REFERENCE_SQL[name], data_dir)
    )

"""Check that each query with a SQL equivalent returns the same results, on a mix of typical and edge-case rows."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from cabstand.cli import discover_queries
from tests.support import assert_matches_sql


def get_queries_with_sql() -> list:
    cases = []
    for name, query in discover_queries().items():
        sql_module = query.__module__.replace(".queries", ".sql")
        sql = (
            getattr(import_module(sql_module), name.upper(), None)
            if find_spec(sql_module)
            else None
        )
        if sql:
            cases.append(pytest.param(query, sql, id=name))
    return cases


@pytest.mark.parametrize(("query", "sql"), get_queries_with_sql())
def test_query_matches_reference_sql(spark, tables, query, sql):
    assert_matches_sql(query(spark, tables), sql, tables)

"""Tests that every query with a reference SQL implementation returns the same rows as that SQL."""

from importlib import import_module

import pytest

from tests.helpers import assert_same_rows, run_sql

MODULES = (
    "deliveries",
    "cleaning",
    "exploration",
    "features",
    "scoring",
    "runs",
    "streams",
)


def iter_queries_with_sql():
    for module in MODULES:
        queries = vars(import_module(f"scoremill.queries.{module}"))
        for name, sql in vars(import_module(f"scoremill.queries.{module}_sql")).items():
            if (
                name.isupper()
                and name[0] != "_"
                and callable(queries.get(name.lower()))
            ):
                yield pytest.param(queries[name.lower()], sql, id=name.lower())


@pytest.mark.parametrize("tables", ["tiny_dir", "odd_dir"])
@pytest.mark.parametrize(("query", "sql"), list(iter_queries_with_sql()))
def test_query_matches_reference_sql(spark, request, tables, query, sql):
    data_dir = request.getfixturevalue(tables)
    expected = run_sql(data_dir, sql)
    assert expected
    assert_same_rows(query(spark, data_dir), expected)

"""Test corpus queries against their reference SQL, where an equivalent exists."""

import pytest

from scoremill.llm import queries, queries_sql
from scoremill.llm.__main__ import main
from tests.helpers import assert_same_rows, run_sql


@pytest.mark.parametrize("name", [name for name in vars(queries_sql) if name.isupper()])
def test_query_matches_reference_sql(spark, sample_dir, name):
    result_df = getattr(queries, name.lower())(spark, sample_dir)
    assert_same_rows(result_df, run_sql(sample_dir, getattr(queries_sql, name)))


def test_cli_writes_query_result(spark, tiny_dir, tmp_path):
    main(["exact_copies", "--data-dir", tiny_dir, "--output", f"{tmp_path}/copies"])
    expected = run_sql(tiny_dir, queries_sql.EXACT_COPIES)
    assert_same_rows(spark.read.parquet(f"{tmp_path}/copies"), expected)

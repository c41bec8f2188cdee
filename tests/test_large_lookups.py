"""Tests for the fallback paths used when a lookup table is too large to broadcast."""

import pytest

from scoremill.operators.lookup import LookupTable
from scoremill.queries import (
    cleaning,
    cleaning_sql,
    exploration,
    exploration_sql,
    features,
    features_sql,
)
from tests.helpers import assert_same_rows, run_sql

pytestmark = pytest.mark.usefixtures("no_broadcast")


@pytest.mark.parametrize("how", ["left", "inner"])
def test_attach_matches_regular_join(spark, how):
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 50 END AS key"
    df = spark.range(300).selectExpr("id", key_expr)
    lookup_df = spark.range(40).selectExpr("id AS key", "id * 2 AS figure")
    assert_same_rows(
        LookupTable(lookup_df, ["key"]).attach(df, how), df.join(lookup_df, "key", how)
    )


def test_size_estimate_includes_strings_nested_in_structs(spark):
    lookup_df = spark.range(10).selectExpr(
        "struct(concat(id, repeat('x', 999)) AS name) AS key"
    )
    assert LookupTable(lookup_df, ["key"]).observed["bytes"] > 10_000


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (features.loan_multi_hot, features_sql.LOAN_MULTI_HOT),
        (features.occupation_one_hot, features_sql.OCCUPATION_ONE_HOT),
        (exploration.value_counts, exploration_sql.VALUE_COUNTS),
        (exploration.duplicate_records, exploration_sql.DUPLICATE_RECORDS),
        (
            cleaning.impute_income_by_occupation,
            cleaning_sql.IMPUTE_INCOME_BY_OCCUPATION,
        ),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_sql_without_broadcast(spark, odd_dir, query, sql):
    assert_same_rows(query(spark, odd_dir), run_sql(odd_dir, sql))

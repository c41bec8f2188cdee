"""Tests for the exploration, cleaning and preparation jobs, and their output for training."""

import json
import math

import numpy as np
import pandas as pd
import pytest
from scoremill.jobs.explore import explore
from scoremill.plans.recipes import CleaningRule
from scoremill.queries import cleaning_sql, features, features_sql
from scoremill.schema import LOAN_FLAGS, NUMERIC_COLUMNS, OCCUPATION_FLAGS
from scoremill.sources.tables import read_table, table_path
from tests.helpers import collect_by_key, run_sql


def encode_with_sql(data_dir):
    cleaned, codes = (
        pd.DataFrame(run_sql(data_dir, sql)).set_index("row_id").sort_index()
        for sql in (cleaning_sql.CLEAN_CREDIT_RECORDS, features_sql.ENCODE_CATEGORIES)
    )
    return codes.join(cleaned[[*NUMERIC_COLUMNS, "loan_count"]]).assign(
        **{
            name: [loan in loans for loans in cleaned.loan_types]
            for name, loan in LOAN_FLAGS.items()
        },
        **{
            name: cleaned.occupation == value
            for name, value in OCCUPATION_FLAGS.items()
        },
    )


def test_learned_flags_get_distinct_positions(spark, odd_dir):
    encoded = collect_by_key(
        features.encode_with_learned_flags(spark, odd_dir), "row_id"
    )
    loans, occupations = (
        collect_by_key(run_sql(odd_dir, sql), "row_id")
        for sql in (features_sql.LOAN_MULTI_HOT, features_sql.OCCUPATION_ONE_HOT)
    )
    assert encoded.keys() == loans.keys()
    for row_id, row in encoded.items():
        flags = [0] * 23 + loans[row_id]["flags"] + occupations[row_id]["flags"]
        assert row["feature_count"] == len(flags)
        assert row["flag_positions"] == np.flatnonzero(flags).tolist()


def test_cleaning_rule_requires_fence_from_to_cap_outliers():
    with pytest.raises(ValueError, match="fence_from"):
        CleaningRule(cap_outliers=True)


def test_exploration_writes_every_table_in_manifest(spark, odd_dir, tmp_path):
    manifest = explore(
        spark, table_path(odd_dir, "credit_records"), str(tmp_path)
    ).collect()
    row_counts = {
        row.table_name: len(pd.read_parquet(tmp_path / row.table_name))
        for row in manifest
    }
    assert row_counts == {row.table_name: row.row_count for row in manifest}
    assert min(row_counts.values()) > 0
    assert row_counts["number_profiles"] == 2 * len(NUMERIC_COLUMNS)

"""Tests for stratified train/test splits and k-fold assignment."""

import math

import pandas as pd
import pytest

from scoremill.operators.splitting import Strata
from scoremill.queries import features


def make_labelled_rows(spark, size):
    label_expr = "CASE WHEN id % 10 < 5 THEN 0 WHEN id % 10 < 8 THEN 1 WHEN id % 10 = 8 THEN 2 END"
    return spark.range(size).selectExpr("id * 7 - 50 AS id", f"{label_expr} AS label")


def parts(df, build_split_expr):
    strata = Strata(df, "label", [0, 1, 2], "id")
    return (
        strata.rows.selectExpr("*", f"{build_split_expr(strata)} AS part")
        .orderBy("id")
        .toPandas()
    )


@pytest.mark.parametrize("size", [1, 9, 1234])
def test_split_preserves_class_proportions(spark, size):
    rows = parts(
        make_labelled_rows(spark, size), lambda strata: strata.split_name(0.2, 42)
    )
    expected_test_size = math.ceil(len(rows) / 5)
    assert (rows.part == "test").sum() == expected_test_size
    for _, class_rows in rows.groupby("label"):
        assert (
            abs(
                (class_rows.part == "test").sum()
                - expected_test_size * len(class_rows) / len(rows)
            )
            < 1
        )


@pytest.mark.parametrize("size", [3, 9, 1234])
@pytest.mark.parametrize("seed", [None, 42])
def test_folds_differ_by_at_most_one_row(spark, size, seed):
    rows = parts(
        make_labelled_rows(spark, size), lambda strata: strata.fold_no(5, seed)
    )
    counts = pd.crosstab(rows.part, rows.label).reindex(range(5), fill_value=0)
    counts["all"] = counts.sum(axis=1)
    assert (counts.max() - counts.min()).max() <= 1


def test_fold_assignment_depends_on_seed_not_partitioning(spark):
    df = make_labelled_rows(spark, 2000)
    baseline = parts(df, lambda strata: strata.fold_no(5, 42))
    assert baseline.equals(
        parts(df.repartition(13), lambda strata: strata.fold_no(5, 42))
    )
    assert not baseline.equals(parts(df, lambda strata: strata.fold_no(5, 43)))
    assert abs(baseline.id.corr(baseline.part)) < 0.1


def test_rejects_invalid_test_fraction(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        parts(make_labelled_rows(spark, 10), lambda strata: strata.split_name(1.0, 42))


def test_splits_include_only_rows_with_exact_label_match(spark, odd_dir):
    split = features.stratified_split(spark, odd_dir).toPandas()
    assert set(split.credit_score) == {"Poor", "Standard", "Good"}
    assert (split.split_name == "test").sum() == math.ceil(len(split) / 5)
    folds = features.shuffled_stratified_folds(spark, odd_dir).toPandas()
    assert set(folds.credit_score) == {0, 1, 2}
    assert set(folds.fold_no) == set(range(5))

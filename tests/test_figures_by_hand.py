"""Tests for metrics, charts and encodings against hand-computed results on synthetic rows."""

import math

import pytest

from scoremill.functions.sql import assign, literal
from scoremill.operators import metrics, profile
from scoremill.operators.charts import histogram
from scoremill.operators.correlation import correlation_matrix
from scoremill.plans import forms, runs
from scoremill.schema import NUMERIC_COLUMNS
from scoremill.sources.tables import create_small_dataframe


def numbers(spark, *values):
    return create_small_dataframe(spark, [(value,) for value in values], "x double")


def counted(spark, y_true: str, y_pred: str):
    rows = [
        (1, int(label), int(prediction)) for label, prediction in zip(y_true, y_pred)
    ]
    df = create_small_dataframe(
        spark, rows, "run int, true_class int, predicted_class int"
    )
    return metrics.confusion_counts(df, ["run"])


def test_overall_scores_and_classification_report(spark):
    counts_df = counted(spark, "0001112222", "0011121100")
    scores = metrics.overall_scores(counts_df, []).first()
    assert tuple(scores) == pytest.approx((10, 0.4, 0.3, 4 / 9, 5 / 14, 0.4))
    report = {
        row[0]: row[1:]
        for row in metrics.classification_report(counts_df, []).collect()
    }
    assert report == {
        "0": pytest.approx((1 / 2, 2 / 3, 4 / 7, 3)),
        "1": pytest.approx((2 / 5, 2 / 3, 1 / 2, 3)),
        "2": (0, 0, 0, 4),
        "accuracy": (None, None, pytest.approx(0.4), 10),
        "macro avg": pytest.approx((0.3, 4 / 9, 5 / 14, 10)),
        "weighted avg": pytest.approx((0.27, 0.4, 9 / 28, 10)),
    }


def test_tied_runs_share_a_rank_and_lowest_run_id_is_best(spark):
    scores = {4: 0.8, 2: 0.8 - 1e-12, 3: 0.7, 1: None}
    rows = [
        (run_id, 1, "forest", 5 * bool(score), score)
        for run_id, score in scores.items()
    ]
    schema = "run_id long, experiment_id long, model_type string, fold_count int"
    ranked_df = runs.rank_within_family(
        create_small_dataframe(spark, rows, f"{schema}, cv_mean_f1_macro double")
    )
    actual = sorted(ranked_df.select("run_id", "score_rank", "is_best").collect())
    assert actual == [(1, None, False), (2, 1, True), (3, 3, False), (4, 1, False)]


def test_box_plot(spark):
    stats_df = profile.profile_numeric_columns(
        numbers(spark, 1, 2, 2, 3, 4, 5, 6, 50, -40), ["x"]
    )
    assert stats_df.select(*profile.BOX_PLOT_STATS).first() == (9, 2, 3, 5, 1, 6, 1, 1)


def test_histogram_bins_are_left_closed_and_last_bin_includes_max(spark):
    bins_df = histogram(numbers(spark, 0, 1, 2, 2, 6, 7, 8, 8, None), ["x"]).drop(
        "column_name"
    )
    assert sorted(bins_df.collect()) == [
        (0, 4, 0, 2, 2),
        (1, 4, 2, 4, 2),
        (3, 4, 6, 8, 4),
    ]


def test_correlation_excludes_missing_values_pairwise(spark):
    rows = [(1, 1, 5), (2, 3, 5), (3, 2, 5), (None, 9, 5), (7, math.nan, 5)]
    matrix_df = correlation_matrix(
        create_small_dataframe(spark, rows, "x double, y double, z double"), "xyz"
    )
    pairs = {row.column_a + row.column_b: row[2:] for row in matrix_df.collect()}
    assert pairs["xy"] == pairs["yx"] == (3, pytest.approx(0.5))
    assert (pairs["xx"], pairs["xz"]) == ((4, 1), (4, None))


def test_form_encoding_differs_from_training_encoding(spark):
    form_values = {
        "month_name": "March",
        "occupation": "Doctor",
        "credit_mix": "Good",
        "payment_of_min_amount": "Not Mentioned",
        "payment_behaviour": "High_spent_Medium_value_payments",
        "type_of_loan": ["Payday_Loan", "Credit Builder Loan", "Payday_Loan"],
        **dict.fromkeys(NUMERIC_COLUMNS, 30),
    }
    request_df = assign(
        spark.range(1), **{name: literal(value) for name, value in form_values.items()}
    )
    row = forms.compare_encodings(request_df).first()
    assert {
        name: (row.sent[name], row.trained[name]) for name in row.changed_features
    } == {
        "credit_mix": (2, 3),
        "payment_of_min_amount": (2, 0.5),
        "spending_level": (1, 2),
        "payment_size": (1, 2),
        "loan_payday_loan": (0, 1),
    }
    matching_features = (
        "month_index",
        "loan_count",
        "loan_credit_builder_loan",
        "occ_doctor",
        "occ_writer",
    )
    assert [row.sent[name] for name in matching_features] == [2, 3, 1, 1, 0]

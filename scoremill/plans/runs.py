"""Compare past training runs using their logged predictions.

``runs`` has one row per run with its experiment, model family and parameters. ``predictions`` has
each run's per-sample predictions; ``fold_no`` is set for cross-validation, null for the test set.
"""

from pyspark.sql import DataFrame

from scoremill.functions.sql import aggregate, assign, literal, select
from scoremill.operators.metrics import confusion_counts, overall_scores
from scoremill.schema import CLASS_INDICES, MODEL_FAMILIES

IS_HOLDOUT = "fold_no IS NULL"
IS_CV_FOLD = "fold_no IS NOT NULL"
# Round scores before comparing so that floating-point summation order cannot break a tie.
SCORE_DIGITS = 9
_MISSING_SCORE = "-1D"


def deduplicate_predictions(predictions: DataFrame) -> DataFrame:
    """Drop duplicates caused by repeated logging, keeping one prediction per run and sample."""
    return predictions.dropDuplicates(["run_id", "sample_id"])


def compute_run_confusion_counts(predictions: DataFrame) -> DataFrame:
    """Compute confusion matrix counts per run and fold."""
    return confusion_counts(deduplicate_predictions(predictions), ["run_id", "fold_no"])


def with_scores(runs: DataFrame, predictions: DataFrame) -> DataFrame:
    """Add ``fold_count`` and test/CV accuracy and macro-F1; scores without predictions are null."""
    scores = aggregate(
        overall_scores(
            compute_run_confusion_counts(predictions), ["run_id", "fold_no"]
        ).groupBy("run_id"),
        fold_count="count(fold_no)",
        test_accuracy=f"max(accuracy) FILTER (WHERE {IS_HOLDOUT})",
        test_f1_macro=f"max(f1_macro) FILTER (WHERE {IS_HOLDOUT})",
        cv_mean_accuracy=f"avg(accuracy) FILTER (WHERE {IS_CV_FOLD})",
        cv_mean_f1_macro=f"avg(f1_macro) FILTER (WHERE {IS_CV_FOLD})",
    )
    return assign(
        runs.join(scores, "run_id", "left"), fold_count="int(coalesce(fold_count, 0))"
    )


def rank_within_family(scored_runs: DataFrame) -> DataFrame:
    """Rank the runs of each experiment and family by cross-validated macro-F1; flag the best."""
    window_spec = f"""PARTITION BY experiment_id, model_type
                 ORDER BY round(cv_mean_f1_macro, {SCORE_DIGITS}) DESC"""
    return select(
        scored_runs,
        "run_id",
        "experiment_id",
        "model_type",
        "fold_count",
        cv_f1_macro="cv_mean_f1_macro",
        score_rank=f"IF(fold_count > 0, rank() OVER ({window_spec}), NULL)",
        is_best=f"fold_count > 0 AND row_number() OVER ({window_spec}, run_id) = 1",
    )


def select_best_family(scored_runs: DataFrame) -> DataFrame:
    """Return each family's best score (-1 if missing) and the best family per experiment.

    Ties are broken by the order of ``MODEL_FAMILIES``.
    """
    score_column = "cv_mean_f1_macro"
    sort_key = f"nvl2({score_column}, struct(round({score_column}, {SCORE_DIGITS}), ~run_id), NULL)"
    aggregations = {}
    for family in MODEL_FAMILIES:
        family_filter = f"FILTER (WHERE model_type = {literal(family)})"
        aggregations[f"{family}_score"] = (
            f"coalesce(max({score_column}) {family_filter}, {_MISSING_SCORE})"
        )
        aggregations[f"{family}_run"] = f"max_by(run_id, {sort_key}) {family_filter}"
    candidates = ", ".join(
        f"""struct(round({family}_score, {SCORE_DIGITS}) AS rounded, {-i} AS precedence,
                   {literal(family)} AS family, {family}_score AS score, {family}_run AS run)"""
        for i, family in enumerate(MODEL_FAMILIES)
    )
    per_experiment = aggregate(scored_runs.groupBy("experiment_id"), **aggregations)
    return select(
        assign(per_experiment, winner=f"greatest({candidates})"),
        "experiment_id",
        *(f"{family}_score" for family in MODEL_FAMILIES),
        best_model_type="winner.family",
        best_score="winner.score",
        best_run_id="winner.run",
    )


def count_lending_errors(runs: DataFrame, predictions: DataFrame) -> DataFrame:
    """Count misclassified Poor and correctly classified Good borrowers in each run's test set."""
    poor, standard, good = CLASS_INDICES
    conditions = {
        "poor_rows": f"true_class = {poor}",
        "poor_as_standard": f"true_class = {poor} AND predicted_class = {standard}",
        "poor_as_good": f"true_class = {poor} AND predicted_class = {good}",
        "good_rows": f"true_class = {good}",
        "good_found": f"true_class = {good} AND predicted_class = {good}",
    }
    counts = runs.join(
        compute_run_confusion_counts(predictions.filter(IS_HOLDOUT)), "run_id", "left"
    )
    totals = aggregate(
        counts.groupBy("run_id", "model_type"),
        **{
            name: f"sum(IF({condition}, row_count, 0))"
            for name, condition in conditions.items()
        },
    )
    return totals.selectExpr(
        "run_id",
        "model_type",
        "poor_rows",
        "poor_as_standard",
        "poor_as_good",
        "try_divide(poor_as_standard + poor_as_good, poor_rows) AS risky_share",
        "good_rows",
        "good_found",
        "try_divide(good_found, good_rows) AS good_recall",
    )

"""Queries on earlier training runs and their logged predictions."""

from pyspark.sql import DataFrame, SparkSession

from scoremill.jobs import run_reports
from scoremill.operators import metrics
from scoremill.plans import runs
from scoremill.sources.scratch import new_scratch_path
from scoremill.sources.tables import read_table

_RUN_KEYS = ["run_id"]


def _read_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_runs")


def _read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_predictions")


def _compute_holdout_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.compute_run_confusion_counts(
        _read_predictions(spark, data_dir).filter(runs.IS_HOLDOUT)
    ).drop("fold_no")


def _score_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.with_scores(
        _read_runs(spark, data_dir), _read_predictions(spark, data_dir)
    )


def holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's five evaluation metrics on the holdout set."""
    return metrics.overall_scores(_compute_holdout_counts(spark, data_dir), _RUN_KEYS)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's per-class holdout metrics and their averages."""
    return metrics.classification_report(
        _compute_holdout_counts(spark, data_dir), _RUN_KEYS
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's holdout confusion matrix, including zero-count cells."""
    return metrics.confusion_matrix(_compute_holdout_counts(spark, data_dir), _RUN_KEYS)


def cv_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each run's cross-validation metrics and write one CSV report per run."""
    return run_reports.write_fold_reports(
        _read_predictions(spark, data_dir), new_scratch_path(spark, "runs")
    )


def correct_examples_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select three correctly predicted holdout samples per run and class to use as test cases."""
    holdout_df = runs.deduplicate_predictions(
        _read_predictions(spark, data_dir).filter(runs.IS_HOLDOUT)
    )
    return metrics.summarize_correct_predictions(holdout_df, _RUN_KEYS, "sample_id")


def lending_risk_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the runs on misclassifications that are costly to a lender."""
    return runs.count_lending_errors(
        _read_runs(spark, data_dir), _read_predictions(spark, data_dir)
    )


def rank_tuning_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each model family's logged hyperparameter settings by cross-validated macro-F1."""
    return runs.rank_within_family(_score_runs(spark, data_dir))


def select_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best model family and run for each experiment."""
    return runs.select_best_family(_score_runs(spark, data_dir))


def log_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each run's parameters and summary metrics to a run log and return the entries."""
    input_dfs = _read_runs(spark, data_dir), _read_predictions(spark, data_dir)
    run_log_df = run_reports.log_runs(*input_dfs, new_scratch_path(spark, "runs"))
    return run_log_df.drop("experiment_id", "run_name", "started_at")


def format_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the logged predictions as service responses and write them as JSON Lines."""
    return run_reports.write_responses(
        _read_predictions(spark, data_dir), new_scratch_path(spark, "runs")
    )

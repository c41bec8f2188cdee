"""Generate reports from previous training runs and their logged predictions."""

from pyspark.sql import DataFrame

from scoremill.operators.metrics import summarize_folds
from scoremill.plans import messages
from scoremill.plans.runs import (
    IS_CV_FOLD,
    deduplicate_predictions,
    compute_run_confusion_counts,
    with_scores,
)
from scoremill.sources.run_log import RunLog
from scoremill.sources.scratch import checkpoint
from scoremill.sources.tables import write_table


def log_runs(runs: DataFrame, predictions: DataFrame, output_dir: str) -> DataFrame:
    """Append each run's parameters and summary metrics to ``run_log`` and return the full log."""
    run_log = RunLog(runs.sparkSession, f"{output_dir}/run_log")
    run_log.append(
        with_scores(runs, predictions).withColumnRenamed("model_type", "run_name")
    )
    return run_log.read()


def write_fold_reports(predictions: DataFrame, output_dir: str) -> DataFrame:
    """Write cross-validation metrics to ``cv_reports``, with one CSV file per run."""
    report = checkpoint(
        summarize_folds(
            compute_run_confusion_counts(predictions.filter(IS_CV_FOLD)), ["run_id"]
        )
    )
    partitioned_df = report.repartition("run_id").sortWithinPartitions(
        "run_id", "metric"
    )
    partitioned_df.write.partitionBy("run_id").csv(
        f"{output_dir}/cv_reports", "overwrite", header=True
    )
    return report


def write_responses(predictions: DataFrame, output_dir: str) -> DataFrame:
    """Write logged predictions to ``responses`` and ``response_lines`` in the service's format."""
    deduplicated_df = deduplicate_predictions(
        predictions.filter("predicted_class IS NOT NULL")
    )
    responses = messages.build_responses(deduplicated_df, "run_id", "sample_id")
    saved_responses = write_table(responses, f"{output_dir}/responses")
    saved_responses.select("response_json").write.mode("overwrite").text(
        f"{output_dir}/response_lines"
    )
    return saved_responses

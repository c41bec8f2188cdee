"""Train a model as a tracked run and save the artifacts needed for run reports."""

import uuid
from collections.abc import Mapping
from dataclasses import replace
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from scoremill.functions.sql import assign, literal, select
from scoremill.jobs.evaluate import locations, write_reports
from scoremill.models.blocks import NO_FOLD
from scoremill.models.evaluation import evaluations
from scoremill.models.scorer import Scorer, fit_scaler
from scoremill.models.settings import DEFAULTS, SETTINGS_SCHEMA, validate_model_type
from scoremill.models.training import LabeledDataset, Model, fit_fold_models, predict
from scoremill.operators.metrics import confusion_counts
from scoremill.plans.runs import IS_CV_FOLD
from scoremill.schema import NUM_FOLDS, LABEL, SEED
from scoremill.sources.run_log import RunLog, new_experiment_id, run_id_of
from scoremill.sources.tables import create_small_dataframe, table_path
from scoremill.sources.training_sets import read_sets


def track_run(
    spark: SparkSession,
    sets_path: str,
    output_dir: str,
    model_type: str = "boost_a",
    parameters: Mapping[str, object] | None = None,
    seed: int = SEED,
    experiment_id: int | None = None,
) -> DataFrame:
    """Fit a scaler and a model on unscaled datasets, evaluate them, and log a new run.

    The model, scaler and reports are saved to ``runs/<run_id>``. The run is appended to
    ``run_log``, ``model_runs`` and ``run_predictions``, so run queries can read ``output_dir``.
    Returns the run's predictions with the four summary metrics added to each row.
    """
    validate_model_type(model_type)
    settings = replace(DEFAULTS[model_type], seed=seed, **(parameters or {}))
    experiment_id = new_experiment_id() if experiment_id is None else experiment_id
    run_name = f"{model_type}_{uuid.uuid4().hex}"
    started_at = datetime.now(UTC).replace(tzinfo=None)
    run_id = run_id_of(experiment_id, run_name)
    run_dir = f"{output_dir}/runs/{run_id}"
    predictions_path = table_path(output_dir, "run_predictions")

    datasets = read_sets(spark, sets_path)
    scaler = fit_scaler(datasets)
    examples = LabeledDataset(scaler.transform(datasets))
    model, *fold_models = fit_fold_models(
        examples.in_folds(seed), settings, [NO_FOLD, *range(NUM_FOLDS)]
    )
    Scorer(scaler, model).save(spark, run_dir)
    saved_scorer = Scorer.load(spark, run_dir)

    prediction_dfs = [
        _build_predictions(saved_scorer.model, examples.test, run_id, None)
    ]
    for fold, fold_model in enumerate(fold_models):
        validation_df = examples.train.filter(
            f"{examples.fold_no(NUM_FOLDS, seed)} = {fold}"
        )
        prediction_dfs.append(
            _build_predictions(fold_model, validation_df, run_id, fold)
        )
    reduce(DataFrame.union, prediction_dfs).write.mode("append").parquet(
        predictions_path
    )
    predictions = spark.read.parquet(predictions_path).filter(f"run_id = {run_id}")

    fold_counts = assign(
        confusion_counts(predictions.filter(IS_CV_FOLD), ["fold_no"]), setting_no="0"
    )
    (result,) = evaluations(examples, [saved_scorer.model], fold_counts)
    run_summary = write_reports(spark, {run_name: result}, run_dir)[
        run_name
    ] | locations(spark, run_dir)
    RunLog(spark, f"{output_dir}/run_log").record(
        experiment_id, {run_name: run_summary}
    )
    schema = f"run_id bigint, experiment_id bigint, started_at timestamp_ntz, {SETTINGS_SCHEMA}"
    run_df = create_small_dataframe(
        spark, [(run_id, experiment_id, started_at, *settings.as_row())], schema
    )
    run_df.write.mode("append").parquet(table_path(output_dir, "model_runs"))
    return assign(
        predictions, **{k: f"double({literal(v)})" for k, v in result.headlines.items()}
    )


def _build_predictions(
    model: Model, df: DataFrame, run_id: int, fold: int | None
) -> DataFrame:
    return select(
        predict(model, df),
        run_id=f"{run_id}L",
        sample_id="bigint(example_id)",
        fold_no=f"int({literal(fold)})",
        true_class=f"int({LABEL})",
        predicted_class="predicted_class",
        probabilities="probabilities",
    )

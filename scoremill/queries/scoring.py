"""Queries for the scoring form and the scoring service."""

from pyspark.sql import DataFrame, SparkSession

from scoremill.jobs import audit, score
from scoremill.plans import forms, messages
from scoremill.queries.scoring_model import fit_and_save_scorer
from scoremill.sources.scratch import new_scratch_path
from scoremill.sources.tables import read_table


def _read_unique_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "form_requests").dropDuplicates(["request_id"])


def _read_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "endpoint_calls")


def _read_form_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "form_requests"), read_table(
        spark, data_dir, "form_fields"
    )


def validate_form_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate submissions against the form's ranges and choices, and write them by outcome."""
    validated_df = score.validate_forms(
        *_read_form_tables(spark, data_dir), new_scratch_path(spark, "forms")
    )
    return validated_df.select("request_id", "is_valid", "violations")


def encode_form_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each submission's features with the application's encoding, and write them as JSON."""
    requests_df = read_table(spark, data_dir, "form_requests")
    return score.write_payloads(requests_df, new_scratch_path(spark, "payloads"))


def encode_form_as_trained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each submission's features with the encoding used in training."""
    return forms.encode_with_training_codes(
        _read_unique_requests(spark, data_dir), "request_id"
    )


def form_code_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the submissions whose application encoding differs from the training encoding."""
    return forms.count_encoding_mismatches(_read_unique_requests(spark, data_dir))


def form_encoding_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rating changes caused by the application's encoding and reversed class order."""
    paths = fit_and_save_scorer(spark, data_dir), new_scratch_path(spark, "form-cost")
    return audit.compare_form_encodings(*_read_form_tables(spark, data_dir), *paths)


def parse_endpoint_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse JSON calls into typed features; store invalid calls with a reason and no features."""
    return score.check_calls(
        _read_calls(spark, data_dir), new_scratch_path(spark, "calls")
    )


def align_call_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align calls with missing or extra keys to the model's feature list."""
    return messages.align_calls(
        _read_calls(spark, data_dir).dropDuplicates(["call_id"])
    )


def decode_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each service reply into a category and per-class probabilities."""
    replies_df = read_table(spark, data_dir, "endpoint_replies").dropDuplicates(
        ["reply_id"]
    )
    return messages.decode_replies(replies_df)


def score_endpoint_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all endpoint calls in one batch."""
    model_dir = fit_and_save_scorer(spark, data_dir)
    return score.score_calls(
        _read_calls(spark, data_dir), model_dir, new_scratch_path(spark, "calls")
    )


def score_form_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, encode and classify all form submissions."""
    model_dir = fit_and_save_scorer(spark, data_dir)
    return score.score_forms(
        *_read_form_tables(spark, data_dir), model_dir, new_scratch_path(spark, "forms")
    )


def score_credit_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every raw monthly record, with or without a label."""
    records_df = read_table(spark, data_dir, "credit_records")
    return score.score_records(
        records_df,
        fit_and_save_scorer(spark, data_dir),
        new_scratch_path(spark, "scores"),
    )

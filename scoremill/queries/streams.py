"""Queries that stream all available data from a table and return the stored output."""

from pyspark.sql import DataFrame, SparkSession

from scoremill.queries.scoring_model import fit_and_save_scorer
from scoremill.sources.scratch import new_scratch_path
from scoremill.sources.tables import read_table, table_path
from scoremill.streaming import records, service
from scoremill.streaming.runner import StreamConfig


def _create_stream(spark: SparkSession, data_dir: str, table: str) -> StreamConfig:
    return StreamConfig(
        spark, table_path(data_dir, table), new_scratch_path(spark, "stream")
    )


def stream_ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV lines as they arrive, and return each file's line counts by outcome."""
    return records.ingest_lines(_create_stream(spark, data_dir, "credit_file_lines"))


def stream_customer_last_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each customer's last known values, so nulls can be filled without a history scan."""
    return records.track_customers(_create_stream(spark, data_dir, "credit_records"))


def stream_validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route form submissions to accepted and rejected as they arrive, and count them by day."""
    fields_df = read_table(spark, data_dir, "form_fields")
    return service.validate_requests(
        _create_stream(spark, data_dir, "form_requests"), fields_df
    )


def stream_score_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each incoming service call exactly once."""
    model_dir = fit_and_save_scorer(spark, data_dir)
    return service.score_calls(
        _create_stream(spark, data_dir, "endpoint_calls"), model_dir
    )


def stream_daily_reply_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the daily category distribution of service replies, including unparseable ones."""
    return service.watch_replies(_create_stream(spark, data_dir, "endpoint_replies"))

"""Queries on the delivered CSV files."""

from pyspark.sql import DataFrame, SparkSession

from scoremill.jobs.clean import clean_deliveries
from scoremill.jobs.ingest import ingest_lines, merge_deliveries
from scoremill.plans.deliveries import classify_lines, infer_types, parse_records
from scoremill.sources.scratch import new_scratch_path
from scoremill.sources.tables import read_table

_MERGE_OUTPUT_COLUMNS = (
    "record_id",
    "change_kind",
    "source_id",
    "customer_id",
    "month_name",
    "occupation",
    "annual_income",
    "outstanding_debt",
    "payment_behaviour",
    "credit_score",
)


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "credit_file_lines")


def ingest_credit_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the delivered files into a raw table of strings, quarantining malformed lines."""
    return ingest_lines(_lines(spark, data_dir), new_scratch_path(spark, "ingest"))


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each delivered column's type and count the non-numeric values that force it to text."""
    return infer_types(parse_records(classify_lines(_lines(spark, data_dir))))


def merge_credit_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert delivered records into the raw table and return each record with its change type and source."""
    records_df = read_table(spark, data_dir, "credit_records")
    merged_df = merge_deliveries(
        _lines(spark, data_dir), records_df, new_scratch_path(spark, "merge")
    )
    return merged_df.select(*_MERGE_OUTPUT_COLUMNS)


def clean_new_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean delivered records using the raw table's statistics, vocabularies and customer histories."""
    records_df = read_table(spark, data_dir, "credit_records")
    return clean_deliveries(
        _lines(spark, data_dir), records_df, new_scratch_path(spark, "growing")
    )

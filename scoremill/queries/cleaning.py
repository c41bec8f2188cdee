"""Queries that run the full cleaning pipeline or individual steps on the raw records."""

from pyspark.sql import DataFrame, SparkSession

from scoremill.jobs.clean import clean_records
from scoremill.operators import fill
from scoremill.operators.profile import (
    SUMMARY_STAT_COLUMNS,
    get_string_columns,
    text_profile,
)
from scoremill.plans import records, repairs
from scoremill.plans.cleaning import clean
from scoremill.plans.exploration import profile_stages
from scoremill.plans.recipes import EXPLORATORY_CONFIG
from scoremill.schema import TRACKED_MEASURES
from scoremill.sources.scratch import new_scratch_path
from scoremill.sources.tables import read_table, table_path

_CUSTOMER_FILL_ARGS = {
    "columns": TRACKED_MEASURES,
    "keys": ["customer_id"],
    "order": "row_id",
}


def _read_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "credit_records")


def _read_tracked_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return repairs.select_tracked_measures(_read_raw_records(spark, data_dir))


def clean_credit_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job: fix numbers, fill nulls, normalize categories and drop identifiers."""
    return clean_records(
        spark, table_path(data_dir, "credit_records"), new_scratch_path(spark, "clean")
    )


def clean_exploratory_variant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean numeric columns with the exploratory rules, for comparison with the standard rules."""
    return clean(_read_raw_records(spark, data_dir), EXPLORATORY_CONFIG).cleaned.select(
        "row_id", *EXPLORATORY_CONFIG.repairs
    )


def outlier_recheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the outlier fences and how many values exceed them before and after cleaning."""
    return clean(_read_raw_records(spark, data_dir)).outlier_report()


def describe_cleaned_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the cleaned string columns: non-null, null and distinct counts, and the mode."""
    cleaned = clean(_read_raw_records(spark, data_dir)).cleaned
    return text_profile(cleaned, get_string_columns(cleaned))


def profile_before_after_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each numeric column's null count and distribution before and after cleaning."""
    result = clean(_read_raw_records(spark, data_dir))
    count_column, *distribution_columns = SUMMARY_STAT_COLUMNS
    return profile_stages({"raw": result.parsed, "cleaned": result.cleaned}).select(
        "stage_name",
        "column_name",
        count_column,
        "missing_count",
        *distribution_columns,
        "flier_count"
    )


def cast_numeric_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast numeric text columns to numbers; unparseable values become null."""
    return records.cast_numeric_text(_read_raw_records(spark, data_dir))


def history_age_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turn texts like '22 Years and 1 Months' into months."""
    return records.parse_history_months(_read_raw_records(spark, data_dir))


def invalid_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that each range rule would change."""
    return repairs.count_rule_breaks(_read_raw_records(spark, data_dir))


def apply_range_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set invalid values to null and clip negative amounts to zero."""
    return repairs.apply_range_rules(_read_raw_records(spark, data_dir))


def forward_fill_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill nulls per customer, in file order."""
    return fill.fill_forward(
        _read_tracked_measures(spark, data_dir), **_CUSTOMER_FILL_ARGS
    )


def fill_forward_then_global_back(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill per customer, then backward-fill across customers, as the cleaning job does."""
    return fill.fill_forward_then_back(
        _read_tracked_measures(spark, data_dir), **_CUSTOMER_FILL_ARGS
    )


def fill_within_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward- and backward-fill nulls using only the same customer's records."""
    return fill.fill_within_key(
        _read_tracked_measures(spark, data_dir), **_CUSTOMER_FILL_ARGS
    )


def fill_source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many values filled during cleaning come from another customer."""
    return repairs.audit_fill_sources(_read_raw_records(spark, data_dir))


def fill_with_median_or_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute nulls with each column's configured fallback: its exact median or zero."""
    return repairs.fill_with_constants(_read_raw_records(spark, data_dir))


def impute_income_by_occupation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace missing and outlier incomes with the median for the borrower's occupation."""
    return repairs.impute_income(_read_raw_records(spark, data_dir))


def winsorize_at_fence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap outliers at their column's upper fence."""
    return repairs.winsorize(_read_raw_records(spark, data_dir))

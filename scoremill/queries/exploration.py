"""Data profiling and exploratory analysis queries."""

from pyspark.sql import DataFrame, SparkSession

from scoremill.functions.sql import select
from scoremill.jobs.explore import explore
from scoremill.operators import correlation, profile
from scoremill.plans import exploration
from scoremill.schema import CATEGORICAL_COLUMNS, NUMERIC_FEATURES, TEXT_COLUMNS
from scoremill.sources.scratch import new_scratch_path
from scoremill.sources.tables import read_table, table_path, write_table


def _read_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "credit_records")


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all exploration summary and chart tables and return a manifest of them."""
    return explore(
        spark,
        table_path(data_dir, "credit_records"),
        new_scratch_path(spark, "exploration"),
    )


def preview_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text columns of the first ten records to spot-check data quality."""
    return exploration.preview(_read_raw_records(spark, data_dir))


def column_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw column's type and exact missing and distinct counts."""
    return profile.overview(_read_raw_records(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each raw measure's count, mean, standard deviation, min, max and exact quartiles."""
    stats_df = exploration.profile_measures(_read_raw_records(spark, data_dir))
    return select(stats_df, "column_name", *profile.SUMMARY_STAT_COLUMNS)


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot quartiles, whiskers and outlier counts for each raw measure."""
    stats_df = exploration.profile_measures(_read_raw_records(spark, data_dir))
    return select(stats_df, "column_name", *profile.BOX_PLOT_STATS)


def iqr_upper_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and save each measure's exact upper IQR fence and the number of values above it."""
    stats_df = exploration.profile_measures(_read_raw_records(spark, data_dir))
    output_columns = "column_name", "value_count", "q1", "q3", "upper_fence"
    fences_df = select(stats_df, *output_columns, above_count="high_fliers")
    return write_table(fences_df, new_scratch_path(spark, "fences"))


def approx_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the upper IQR fences from a quantile sketch to avoid an extra table scan."""
    stats_df = exploration.profile_measures(
        _read_raw_records(spark, data_dir), exact=False
    )
    output_columns = (
        "column_name",
        "value_count",
        "q1",
        "median_value",
        "q3",
        "upper_fence",
    )
    return select(stats_df, *output_columns, above_count="high_fliers")


def describe_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each raw text column's non-null count, distinct count and most frequent value."""
    return profile.text_profile(_read_raw_records(spark, data_dir), TEXT_COLUMNS).drop(
        "missing_count"
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each text column's cardinality to identify those with too many values to encode."""
    return profile.estimate_distinct_counts(
        _read_raw_records(spark, data_dir), TEXT_COLUMNS
    )


def approx_occupation_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median income and salary per occupation for imputing missing values."""
    return exploration.estimate_occupation_medians(_read_raw_records(spark, data_dir))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and rank the values of each categorical column and of the label."""
    return profile.value_counts(_read_raw_records(spark, data_dir), CATEGORICAL_COLUMNS)


def loan_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in the loan lists to inspect the vocabulary before encoding."""
    return exploration.loan_type_counts(_read_raw_records(spark, data_dir))


def duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records that duplicate an earlier record in every column except ``row_id``."""
    return profile.duplicates(_read_raw_records(spark, data_dir), "row_id")


def outlier_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the values above their column's upper IQR fence for manual review."""
    return exploration.find_outlier_cells(_read_raw_records(spark, data_dir))


def top_income_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records with the ten highest income outliers."""
    return exploration.top_income_outliers(_read_raw_records(spark, data_dir))


def top_distinct_interest_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest distinct interest rates to help tell data entry errors from real extremes."""
    return exploration.top_interest_rates(_read_raw_records(spark, data_dir))


def salary_income_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether monthly salaries are consistent with annual incomes."""
    return exploration.salary_against_income(_read_raw_records(spark, data_dir))


def income_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an income histogram with the bin width derived from the data."""
    return exploration.income_histogram(_read_raw_records(spark, data_dir))


def income_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability density of income at 200 points."""
    return exploration.income_density(_read_raw_records(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the numeric features using pairwise-complete rows."""
    features_df = read_table(spark, data_dir, "feature_rows")
    return correlation.correlation_matrix(features_df, NUMERIC_FEATURES)

"""Exploratory analysis of the raw table, written as a directory of summary and chart tables."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from scoremill.operators import profile
from scoremill.operators.correlation import correlation_matrix
from scoremill.plans import exploration
from scoremill.plans.cleaning import clean
from scoremill.plans.recipes import EXPLORATORY_CONFIG
from scoremill.plans.repairs import count_rule_breaks
from scoremill.schema import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS
from scoremill.session import run_concurrently
from scoremill.sources.tables import read_records, create_small_dataframe, write_table

# Maps each table name to its description and the function that builds it.
_Tables = dict[str, tuple[str, Callable[[], DataFrame]]]


def explore(spark: SparkSession, records_path: str, output_dir: str) -> DataFrame:
    """Profile the records before and after cleaning them with the exploratory config.

    Returns the ``contents`` table, which lists the tables written.
    """
    records = read_records(spark, records_path)

    def write_report(
        name: str, description: str, build_report: Callable[[], DataFrame]
    ) -> tuple:
        return (
            name,
            description,
            write_table(build_report(), f"{output_dir}/{name}").count(),
        )

    def write_reports(build_reports: Callable[[DataFrame], _Tables]) -> list[tuple]:
        reports = build_reports(records)
        return run_concurrently(
            spark, [partial(write_report, name, *reports[name]) for name in reports]
        )

    raw_entries, cleaned_entries = run_concurrently(
        spark,
        [
            partial(write_reports, _build_raw_reports),
            partial(write_reports, _build_cleaned_reports),
        ],
    )
    schema = "table_name string, description string, row_count bigint"
    contents = create_small_dataframe(spark, raw_entries + cleaned_entries, schema)
    return write_table(contents.coalesce(1), f"{output_dir}/contents")


def _build_raw_reports(records: DataFrame) -> _Tables:
    return {
        "preview": (
            "Text columns of the first records",
            partial(exploration.preview, records),
        ),
        "columns": (
            "Kind, missing and distinct values of each raw column",
            partial(profile.overview, records),
        ),
        "text_profiles": (
            "Distinct values and the commonest value of each text column",
            partial(profile.text_profile, records, profile.get_string_columns(records)),
        ),
        "category_counts": (
            "The values of each category column and of the label, by frequency",
            partial(profile.value_counts, records, CATEGORICAL_COLUMNS),
        ),
        "loan_types": (
            "How often each loan type is named",
            partial(exploration.loan_type_counts, records),
        ),
        "duplicates": (
            "Records that repeat an earlier one in full",
            partial(profile.duplicates, records, "row_id"),
        ),
        "rule_breaks": (
            "Values that break a range rule",
            partial(count_rule_breaks, records),
        ),
        "income_histogram": (
            "Histogram of annual income, in full and zoomed in",
            partial(exploration.income_histogram, records),
        ),
        "income_density": (
            "Density curve of annual income, in full and zoomed in",
            partial(exploration.income_density, records),
        ),
        "top_incomes": (
            "The highest outlying incomes",
            partial(exploration.top_income_outliers, records),
        ),
        "salary_against_income": (
            "The fences of salary and income, side by side",
            partial(exploration.salary_against_income, records),
        ),
        "top_interest_rates": (
            "The highest distinct interest rates",
            partial(exploration.top_interest_rates, records),
        ),
    }


def _build_cleaned_reports(records: DataFrame) -> _Tables:
    result = clean(records, EXPLORATORY_CONFIG)
    stages = {"raw": result.parsed, "repaired": result.cleaned}
    return {
        "number_profiles": (
            "Summary and box plot of each numeric column, before and after its repair",
            partial(exploration.profile_stages, stages),
        ),
        "outliers": (
            "Values above each fence, before and after repair",
            result.outlier_report,
        ),
        "correlations": (
            "Pearson correlation of the repaired numeric columns",
            partial(
                correlation_matrix, result.cleaned, [*NUMERIC_COLUMNS, "loan_count"]
            ),
        ),
    }

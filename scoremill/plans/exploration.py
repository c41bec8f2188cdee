"""Exploratory analysis of the raw records, used to inform the cleaning rules."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from scoremill.functions.sql import aggregate, assign, literal, select
from scoremill.functions.text import list_pieces
from scoremill.operators.cells import unpivot_columns, lookup_by_column
from scoremill.operators.charts import density_curve, histogram
from scoremill.operators.profile import (
    count_array_entries,
    profile_numeric_columns,
    get_string_columns,
)
from scoremill.operators.quantiles import (
    approx_quartiles,
    exact_quartiles,
    compute_upper_fences,
)
from scoremill.operators.ranking import get_top_n
from scoremill.plans.recipes import STANDARD_CONFIG
from scoremill.plans.records import parse_numeric_columns, replace_placeholder
from scoremill.schema import MEASURE_COLUMNS, NUMERIC_COLUMNS
from scoremill.session import run_concurrently
from scoremill.sources.scratch import checkpoint, stage_as_parquet

FENCED_COLUMNS = tuple(
    column for column, repair in STANDARD_CONFIG.repairs.items() if repair.fence_from
)
_INCOME = "annual_income"
_SALARY = "monthly_inhand_salary"
_INCOME_LIMIT = STANDARD_CONFIG.repairs[_INCOME].highest
_INCOME_VIEWS = {
    "all": _INCOME,
    f"below_{_INCOME_LIMIT}": f"IF({_INCOME} < {_INCOME_LIMIT}, {_INCOME}, NULL)",
}


def preview(records: DataFrame, shown: int = 10) -> DataFrame:
    """Return ``row_id`` and the string columns of the first ``shown`` records in file order."""
    return (
        select(records, "row_id", *get_string_columns(records))
        .orderBy("row_id")
        .limit(shown)
    )


def profile_measures(records: DataFrame, exact: bool = True) -> DataFrame:
    """Run ``profile_numeric_columns`` on the raw measures, with exact or approximate quartiles."""
    parsed = stage_as_parquet(
        parse_numeric_columns(records, MEASURE_COLUMNS), "measures"
    )
    quartiles = (exact_quartiles if exact else approx_quartiles)(
        parsed, MEASURE_COLUMNS
    )
    return profile_numeric_columns(parsed, MEASURE_COLUMNS, quartiles)


def profile_stages(stages: Mapping[str, DataFrame]) -> DataFrame:
    """Run ``profile_numeric_columns`` on each cleaning stage, tagging rows with ``stage_name``."""

    def profile_stage(name: str) -> DataFrame:
        return assign(
            profile_numeric_columns(stages[name], NUMERIC_COLUMNS),
            stage_name=literal(name),
        )

    spark = next(iter(stages.values())).sparkSession
    profiles = run_concurrently(
        spark, [partial(profile_stage, name) for name in stages]
    )
    return assign(
        reduce(DataFrame.union, profiles), flier_count="low_fliers + high_fliers"
    )


def find_outlier_cells(
    records: DataFrame, columns: Sequence[str] = FENCED_COLUMNS
) -> DataFrame:
    """Return each raw value above its column's upper fence, with its row and customer IDs."""
    parsed = parse_numeric_columns(records, columns, "row_id", "customer_id")
    fence_expr = lookup_by_column(compute_upper_fences(parsed, columns).values())
    return select(
        unpivot_columns(parsed, columns, "row_id", "customer_id").filter(
            f"value > {fence_expr}"
        ),
        "row_id",
        column_name=lookup_by_column(columns, "string"),
        customer_id="customer_id",
        cell_value="value",
        upper_fence=fence_expr,
    )


def top_income_outliers(records: DataFrame, shown: int = 10) -> DataFrame:
    """Return the highest incomes above the upper fence, with the borrower's age and occupation."""
    parsed = parse_numeric_columns(records, ["age", _INCOME], "row_id", "occupation")
    upper_fence = compute_upper_fences(parsed, [_INCOME])[_INCOME]
    outliers = select(
        parsed.filter(f"{_INCOME} > {literal(upper_fence)}"),
        "row_id",
        "age",
        occupation=replace_placeholder("occupation"),
        annual_income=_INCOME,
    )
    return get_top_n(outliers, [desc(_INCOME), "row_id"], shown, "income_rank")


def top_interest_rates(records: DataFrame, shown: int = 10) -> DataFrame:
    """Return the highest distinct interest rates with their record counts."""
    column = "interest_rate"
    rates = (
        parse_numeric_columns(records, [column])
        if column in get_string_columns(records)
        else records.select(column)
    )
    counts = aggregate(rates.dropna().groupBy(column), row_count="count(*)")
    return get_top_n(counts, [desc(column)], shown, "rate_rank")


def salary_against_income(records: DataFrame) -> DataFrame:
    """Return one row comparing the salary and income upper fences in monthly and annual terms."""
    parsed = parse_numeric_columns(records, [_INCOME, _SALARY])
    income_fence, salary_fence = (
        f"double({literal(fence)})"
        for fence in compute_upper_fences(parsed, parsed.columns).values()
    )
    return aggregate(
        parsed,
        income_fence=income_fence,
        salary_fence=salary_fence,
        income_fence_monthly=f"{income_fence} / 12",
        salary_fence_yearly=f"{salary_fence} * 12",
        max_salary=f"max({_SALARY})",
        yearly_gap=f"max({_SALARY}) * 12 - {income_fence}",
        salaries_above=f"count_if({_SALARY} * 12 > {income_fence})",
    )


def estimate_occupation_medians(records: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Estimate the median income and salary per occupation in a single pass.

    The relative rank error is about 1/``accuracy``.
    """
    columns = [_INCOME, _SALARY]
    in_range_exprs = [
        STANDARD_CONFIG.repairs[column].in_range(column) for column in columns
    ]
    parsed = parse_numeric_columns(
        records.filter("occupation IS NOT NULL"), columns, "occupation"
    )
    return aggregate(
        unpivot_columns(parsed, in_range_exprs, "occupation").groupBy(
            "occupation", "column_no"
        ),
        column_name=lookup_by_column(columns, "string"),
        value_count="count(value)",
        median_estimate=f"percentile_approx(value, 0.5, {accuracy})",
    ).drop("column_no")


def _select_income_views(records: DataFrame) -> DataFrame:
    return select(parse_numeric_columns(records, [_INCOME]), **_INCOME_VIEWS)


def income_histogram(records: DataFrame) -> DataFrame:
    """Compute histograms of all incomes and of incomes below the configured limit."""
    bins = histogram(_select_income_views(records), list(_INCOME_VIEWS))
    return bins.withColumnRenamed("column_name", "view_name")


def income_density(records: DataFrame) -> DataFrame:
    """Compute density curves of all incomes and of incomes below the configured limit."""
    curve = density_curve(_select_income_views(records), list(_INCOME_VIEWS))
    return curve.withColumnsRenamed({"column_name": "view_name", "value": "income"})


def loan_type_counts(records: DataFrame) -> DataFrame:
    """Count the occurrences of each entry in the raw loan type lists, before cleaning."""
    counts = checkpoint(count_array_entries(records, list_pieces("type_of_loan")))
    renamed = counts.withColumnRenamed("entry", "loan_type")
    return assign(renamed, distinct_types=f"{counts.count()}L")

"""Individual cleaning steps, each applied to raw records in isolation to show its effect."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from scoremill.functions.numbers import clip_upper, null_if_out_of_range
from scoremill.functions.sql import aggregate, assign, count_true, literal, select
from scoremill.operators.cells import (
    unpivot_columns,
    lookup_by_column,
    aggregate_per_column,
)
from scoremill.operators.fill import count_fill_sources
from scoremill.operators.lookup import LookupTable
from scoremill.operators.medians import group_medians
from scoremill.operators.quantiles import exact_quartiles, compute_upper_fences
from scoremill.plans.recipes import STANDARD_CONFIG, FallbackStrategy
from scoremill.plans.records import parse_numeric_columns
from scoremill.schema import TRACKED_MEASURES

# Columns whose source values can be out of range, grouped by the type of bound configured.
_BOUNDED_COLUMNS = ("age", "annual_income", "num_credit_card")
_NON_NEGATIVE_COLUMNS = (
    "delay_from_due_date",
    "changed_credit_limit",
    "num_of_loan",
    "num_credit_inquiries",
    "outstanding_debt",
    "amount_invested_monthly",
    "monthly_balance",
)
RANGE_CHECKED_COLUMNS = (*_BOUNDED_COLUMNS, *_NON_NEGATIVE_COLUMNS)
CONSTANT_FALLBACK_COLUMNS = (
    "age",
    "interest_rate",
    "num_credit_card",
    *_NON_NEGATIVE_COLUMNS,
)


def apply_range_rules(
    records: DataFrame, columns: Sequence[str] = RANGE_CHECKED_COLUMNS
) -> DataFrame:
    """Set invalid values to null and clip the rest to their bounds, without filling nulls."""
    rules = {column: STANDARD_CONFIG.repairs[column] for column in columns}
    return assign(
        parse_numeric_columns(records, columns, "row_id"),
        **{c: rule.within_final_limits(rule.in_range(c)) for c, rule in rules.items()},
    )


def count_rule_breaks(
    records: DataFrame, columns: Sequence[str] = RANGE_CHECKED_COLUMNS
) -> DataFrame:
    """Count and summarize the invalid values for each column and range rule."""
    range_checks = []
    for column in columns:
        rule = STANDARD_CONFIG.repairs[column]
        lower_limits = {rule.lowest, rule.floor, rule.final_floor} - {None}
        if lower_limits:
            range_checks.append((column, "too_low", max(lower_limits), None))
        if rule.highest is not None:
            range_checks.append((column, "too_high", None, rule.highest))
    column_names, rule_kinds, min_values, max_values = zip(*range_checks)

    is_out_of_range = f"value < {lookup_by_column(min_values)} OR value > {lookup_by_column(max_values)}"
    validated = assign(
        unpivot_columns(parse_numeric_columns(records, columns), column_names),
        invalid=f"IF({is_out_of_range}, value, NULL)",
    )
    return aggregate_per_column(
        aggregate(validated.groupBy("column_no", "invalid"), size="count(value)"),
        column_names,
        rule_kind=lookup_by_column(rule_kinds, "string"),
        checked_count="coalesce(sum(size), 0)",
        invalid_count="sum(IF(invalid IS NULL, 0, size))",
        distinct_invalid="count(invalid)",
        min_invalid="min(invalid)",
        max_invalid="max(invalid)",
    ).drop("column_no")


def select_tracked_measures(records: DataFrame) -> DataFrame:
    """Select row and customer IDs and the parsed measures that can be filled from history."""
    return parse_numeric_columns(records, TRACKED_MEASURES, "row_id", "customer_id")


def audit_fill_sources(records: DataFrame) -> DataFrame:
    """Count the values filled during cleaning, by tracked measure and fill source."""
    sources = count_fill_sources(
        select_tracked_measures(records), TRACKED_MEASURES, "customer_id", "row_id"
    )
    return sources.withColumnsRenamed(
        {
            "same_key_count": "same_customer_count",
            "other_key_count": "other_customer_count",
        }
    )


def fill_with_constants(
    records: DataFrame, columns: Sequence[str] = CONSTANT_FALLBACK_COLUMNS
) -> DataFrame:
    """Impute nulls with the column median or zero, as configured, and count them per row."""
    parsed = parse_numeric_columns(records, columns, "row_id")
    median_columns = [
        c
        for c in columns
        if STANDARD_CONFIG.repairs[c].fallback is FallbackStrategy.MEDIAN
    ]
    medians = {
        c: quartiles.median
        for c, quartiles in exact_quartiles(parsed, median_columns).items()
    }
    return assign(
        parsed,
        **{c: f"coalesce({c}, {literal(medians.get(c, 0))})" for c in columns},
        missing_count=count_true(f"{column} IS NULL" for column in columns),
    )


def impute_income(records: DataFrame) -> DataFrame:
    """Replace missing and outlier incomes with the occupation median, and record the source."""
    income_column = "annual_income"
    parsed = parse_numeric_columns(records, [income_column], "row_id", "occupation")
    in_range = assign(
        parsed,
        annual_income=STANDARD_CONFIG.repairs[income_column].in_range(income_column),
    )
    fence = compute_upper_fences(in_range, [income_column])[income_column]
    outliers_nulled = assign(
        in_range, annual_income=null_if_out_of_range(income_column, highest=fence)
    )
    medians = LookupTable(
        group_medians(outliers_nulled, "occupation", [income_column]), ["occupation"]
    )
    return select(
        medians.attach(outliers_nulled),
        "row_id",
        "occupation",
        annual_income="IF(occupation IS NULL, NULL, coalesce(annual_income, median_annual_income))",
        group_median="median_annual_income",
        income_source="""CASE WHEN median_annual_income IS NULL THEN 'none'
                              WHEN annual_income IS NULL THEN 'occupation'
                              ELSE 'own' END""",
    )


def winsorize(records: DataFrame) -> DataFrame:
    """Cap outliers at the upper fence; ``inquiries_or_zero`` sets them to zero for comparison."""
    columns = STANDARD_CONFIG.columns_with(cap_outliers=True)
    parsed = parse_numeric_columns(records, columns, "row_id")
    fences = compute_upper_fences(parsed, columns)
    inquiries_column = "num_credit_inquiries"
    is_in_range = (
        f"{inquiries_column} BETWEEN 0 AND {literal(fences[inquiries_column])}"
    )
    return assign(
        parsed,
        **{column: clip_upper(column, fence) for column, fence in fences.items()},
        capped_count=count_true(
            f"{column} > {literal(fence)}" for column, fence in fences.items()
        ),
        inquiries_or_zero=f"IF({is_in_range}, {inquiries_column}, 0D)",
    )

"""DuckDB SQL equivalents of the cleaning queries.

Each column is cleaned by a sequence of steps, each a SQL expression that transforms ``v``.
"""

from collections.abc import Mapping, Sequence

from scoremill.queries.shared_sql import (
    HISTORY_MONTHS_EXPR,
    INFINITY_PATTERN,
    LOAN_ENTRIES,
    OCCUPATION_EXPR,
    PARSED_CTE,
    PAYMENT_SIZE_EXPR,
    SPENDING_LEVEL_EXPR,
    expand_template,
    upper_fence_expr,
    number,
    union_all,
)
from scoremill.schema import NUMERIC_COLUMNS, NUMERIC_TEXT_COLUMNS, TRACKED_MEASURES

_FOLLOWING_WINDOW = "ORDER BY row_id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING"
_FORWARD_FILL = """CASE WHEN customer_id IS NOT NULL
    THEN last_value(v IGNORE NULLS) OVER (PARTITION BY customer_id ORDER BY row_id) END"""
_FILL_STEPS = [_FORWARD_FILL, f"first_value(v IGNORE NULLS) OVER ({_FOLLOWING_WINDOW})"]
_CLIP_AT_ZERO = "CASE WHEN v < 0 THEN 0 ELSE v END"
_FILL_ZERO = "coalesce(v, 0)"
_FILL_MEDIAN = "coalesce(v, median(v) OVER ())"
_FENCE = upper_fence_expr("v", "OVER ()")
_RAW_FENCE = upper_fence_expr("raw", "OVER ()")
_NULLIFY_INVALID_AGE = "CASE WHEN v BETWEEN 18 AND 100 THEN v END"
_NON_NEGATIVE_COLUMNS = (
    "delay_from_due_date",
    "changed_credit_limit",
    "num_of_loan",
    "num_credit_inquiries",
    "outstanding_debt",
    "amount_invested_monthly",
    "monthly_balance",
)


def _nullify_above(limit: object) -> str:
    return f"CASE WHEN v <= {limit} THEN v END"


def _cap(limit: object) -> str:
    return f"CASE WHEN v > {limit} THEN {limit} ELSE v END"


def _fill_group_median(group_key: str) -> str:
    return f"CASE WHEN {group_key} IS NOT NULL THEN coalesce(v, median(v) OVER (PARTITION BY {group_key})) END"


def _build_column_query(column: str, steps: Sequence[str]) -> str:
    subquery = f"(SELECT row_id, customer_id, occupation, {column} AS raw, {column} AS v FROM parsed)"
    for step in steps:
        subquery = f"(SELECT * REPLACE ({step} AS v) FROM {subquery})"
    return subquery


def _join_cleaned_columns(
    steps_by_column: Mapping[str, Sequence[str]], base_columns: str = "row_id"
) -> str:
    joins = " ".join(
        f"JOIN (SELECT row_id, v AS {column} FROM {_build_column_query(column, steps)}) USING (row_id)"
        for column, steps in steps_by_column.items()
    )
    return f"SELECT * FROM (SELECT {base_columns} FROM parsed) {joins}"


_AMOUNT_STEPS = [_CLIP_AT_ZERO, *_FILL_STEPS, _FILL_ZERO]
_STANDARD_STEPS = {
    "age": [_NULLIFY_INVALID_AGE, *_FILL_STEPS, _FILL_MEDIAN],
    "annual_income": [
        _nullify_above(300000),
        _nullify_above(_FENCE),
        _fill_group_median("occupation"),
    ],
    "monthly_inhand_salary": [
        *_FILL_STEPS,
        _fill_group_median("occupation"),
        _cap(_FENCE),
    ],
    "num_credit_card": [_nullify_above(12), *_FILL_STEPS, _FILL_MEDIAN, _cap(11)],
    "interest_rate": [_nullify_above(_FENCE), *_FILL_STEPS, _FILL_MEDIAN],
    "num_of_loan": [*_AMOUNT_STEPS, _cap(_FENCE)],
    "delay_from_due_date": [_CLIP_AT_ZERO, *_FILL_STEPS, _FILL_MEDIAN],
    "num_of_delayed_payment": [*_AMOUNT_STEPS, _cap(_FENCE)],
    "changed_credit_limit": [*_FILL_STEPS, _FILL_MEDIAN, _CLIP_AT_ZERO],
    "num_credit_inquiries": [*_AMOUNT_STEPS, _cap(_FENCE)],
    "outstanding_debt": _AMOUNT_STEPS,
    "amount_invested_monthly": _AMOUNT_STEPS,
    "monthly_balance": _AMOUNT_STEPS,
    "credit_history_age_months": [_CLIP_AT_ZERO, *_FILL_STEPS, _FILL_MEDIAN],
}
_FILL_MERGED_OCCUPATION_MEDIAN = _fill_group_median(
    "CASE occupation WHEN '_______' THEN 'Unknown' ELSE occupation END"
)
_EXPLORATORY_STEPS = _STANDARD_STEPS | {
    "age": [_NULLIFY_INVALID_AGE, *_FILL_STEPS],
    "annual_income": [_nullify_above(_RAW_FENCE), _FILL_MERGED_OCCUPATION_MEDIAN],
    "monthly_inhand_salary": [
        *_FILL_STEPS,
        _FILL_MERGED_OCCUPATION_MEDIAN,
        _cap(_RAW_FENCE),
    ],
    "num_credit_card": [_nullify_above(12), *_FILL_STEPS, _FILL_MEDIAN],
    "interest_rate": [_nullify_above(_RAW_FENCE), *_FILL_STEPS],
    "num_of_loan": [_CLIP_AT_ZERO, _FILL_ZERO, _cap(_FENCE)],
    "num_of_delayed_payment": [_CLIP_AT_ZERO, _FILL_ZERO, _cap(_FENCE)],
    "num_credit_inquiries": [_CLIP_AT_ZERO, _nullify_above(_RAW_FENCE), _FILL_ZERO],
    "credit_history_age_months": _AMOUNT_STEPS,
}
_CLEANED_CTE = f"cleaned AS ({_join_cleaned_columns({c: _STANDARD_STEPS.get(c, []) for c in NUMERIC_COLUMNS})})"

CLEAN_CREDIT_RECORDS = f"""
WITH {PARSED_CTE}, {_CLEANED_CTE}
SELECT cleaned.*, month_name, payment_of_min_amount, credit_score, {OCCUPATION_EXPR} AS occupation,
       coalesce(nullif(credit_mix, '_'), 'Unknown') AS credit_mix,
       coalesce(nullif({SPENDING_LEVEL_EXPR}, ''), 'Unknown') AS spending_level,
       coalesce(nullif({PAYMENT_SIZE_EXPR}, ''), 'Unknown') AS payment_size,
       {LOAN_ENTRIES} AS loan_types, len(loan_types)::INT AS loan_count
FROM cleaned JOIN credit_records USING (row_id)"""

DESCRIBE_CLEANED_TEXT = f"""
WITH frequencies AS (
    SELECT column_name, cell, count(cell) AS filled, count(*) - count(cell) AS missing
    FROM ({CLEAN_CREDIT_RECORDS}) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        month_name, occupation, credit_mix, payment_of_min_amount, credit_score, spending_level,
        payment_size))
    GROUP BY ALL)
SELECT column_name, sum(filled)::BIGINT AS value_count, sum(missing)::BIGINT AS missing_count,
       count(cell) AS distinct_count, first(cell ORDER BY filled DESC, cell) AS top_value,
       max(filled) AS top_count
FROM frequencies GROUP BY ALL"""

CLEAN_EXPLORATORY_VARIANT = (
    f"WITH {PARSED_CTE} {_join_cleaned_columns(_EXPLORATORY_STEPS)}"
)

# Number of cleaning steps applied to each column before its IQR fence is computed.
_STEPS_BEFORE_FENCE = {
    "annual_income": 1,
    "interest_rate": 0,
    "monthly_inhand_salary": 3,
    "num_credit_card": 0,
    "num_of_loan": 4,
    "num_of_delayed_payment": 4,
    "num_credit_inquiries": 4,
}
_FENCE_INPUTS_SQL = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, v, {_FENCE} AS upper_fence, {column} AS at_end
        FROM {_build_column_query(column, _STANDARD_STEPS[column][:num_steps])} JOIN cleaned USING (row_id)"""
    for column, num_steps in _STEPS_BEFORE_FENCE.items()
)

OUTLIER_RECHECK = f"""
WITH {PARSED_CTE}, {_CLEANED_CTE}
SELECT column_name, upper_fence, count(*) FILTER (v > upper_fence) AS above_before,
       count(*) FILTER (at_end > upper_fence) AS above_after,
       count(*) - count(at_end) AS missing_after
FROM ({_FENCE_INPUTS_SQL}) GROUP BY ALL"""

PROFILE_BEFORE_AFTER_CLEANING = f"""
WITH {PARSED_CTE}, {_CLEANED_CTE}, cells AS (
    {union_all("SELECT 'raw' AS stage_name, '@' AS column_name, @ AS v FROM parsed", NUMERIC_COLUMNS)}
    UNION ALL {union_all("SELECT 'cleaned', '@', @ FROM cleaned", NUMERIC_COLUMNS)}
), summary AS (
    SELECT stage_name, column_name, count(v) AS value_count, count(*) - count(v) AS missing_count,
           avg(v) AS mean_value, stddev_samp(v) AS std_value, min(v) AS min_value,
           quantile_cont(v, 0.25) AS q1, median(v) AS median_value, quantile_cont(v, 0.75) AS q3,
           max(v) AS max_value
    FROM cells GROUP BY ALL)
SELECT summary.*,
       count(*) FILTER (v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS flier_count
FROM summary JOIN cells USING (stage_name, column_name) GROUP BY ALL"""

_CASTS = ", ".join(
    f"""CASE WHEN '{column}' <> 'num_of_delayed_payment' AND regexp_full_match({column}, {INFINITY_PATTERN})
             THEN TRY_CAST({column} AS DOUBLE) ELSE {number(column)} END AS {column}"""
    for column in NUMERIC_TEXT_COLUMNS
)

CAST_NUMERIC_TEXT = f"""
SELECT n.*, {expand_template("(r.@ IS NOT NULL AND n.@ IS NULL)::INT", NUMERIC_TEXT_COLUMNS, " + ")} AS failed_count
FROM (SELECT row_id, {_CASTS} FROM credit_records) n JOIN credit_records r USING (row_id)"""

HISTORY_AGE_MONTHS = f"""
SELECT row_id, {HISTORY_MONTHS_EXPR} AS credit_history_age_months,
       CASE WHEN credit_history_age_months IS NOT NULL THEN 'parsed'
            WHEN credit_history_age IS NULL THEN 'missing' ELSE 'unreadable' END AS parse_status
FROM credit_records"""

INVALID_VALUE_COUNTS = f"""
WITH {PARSED_CTE}, checks(column_name, rule_kind, v, broken) AS (
    SELECT 'age', 'too_low', age, age < 18 FROM parsed
    UNION ALL SELECT 'age', 'too_high', age, age > 100 FROM parsed
    UNION ALL SELECT 'annual_income', 'too_high', annual_income, annual_income > 300000 FROM parsed
    UNION ALL
    SELECT 'num_credit_card', 'too_high', num_credit_card, num_credit_card > 12 FROM parsed
    UNION ALL {union_all("SELECT '@', 'too_low', @, @ < 0 FROM parsed", _NON_NEGATIVE_COLUMNS)})
SELECT column_name, rule_kind, count(v) AS checked_count, count(*) FILTER (broken) AS invalid_count,
       count(DISTINCT v) FILTER (broken) AS distinct_invalid,
       min(v) FILTER (broken) AS min_invalid, max(v) FILTER (broken) AS max_invalid
FROM checks GROUP BY ALL"""

_RANGE_RULES = {
    "age": [_NULLIFY_INVALID_AGE],
    "annual_income": [_nullify_above(300000)],
    "num_credit_card": [_nullify_above(12), _cap(11)],
    **{column: [_CLIP_AT_ZERO] for column in _NON_NEGATIVE_COLUMNS},
}

APPLY_RANGE_RULES = f"WITH {PARSED_CTE} {_join_cleaned_columns(_RANGE_RULES)}"


def _build_fill_query(*steps: str) -> str:
    steps_by_column = dict.fromkeys(TRACKED_MEASURES, steps)
    return f"WITH {PARSED_CTE} {_join_cleaned_columns(steps_by_column, 'row_id, customer_id')}"


FORWARD_FILL_BY_CUSTOMER = _build_fill_query(_FORWARD_FILL)

FILL_FORWARD_THEN_GLOBAL_BACK = _build_fill_query(*_FILL_STEPS)

FILL_WITHIN_CUSTOMER = _build_fill_query(
    f"""CASE WHEN customer_id IS NULL THEN v ELSE coalesce({_FORWARD_FILL},
        first_value(v IGNORE NULLS) OVER (PARTITION BY customer_id {_FOLLOWING_WINDOW})) END"""
)

_TRACKED_CELLS = union_all(
    "SELECT '@' AS column_name, row_id, customer_id, @ AS v FROM parsed",
    TRACKED_MEASURES,
)

FILL_SOURCE_AUDIT = f"""
WITH {PARSED_CTE}, givers AS (
    SELECT *, CASE WHEN count(v) OVER (PARTITION BY column_name, customer_id ORDER BY row_id) > 0
                   THEN customer_id END AS giver
    FROM ({_TRACKED_CELLS})
), lenders AS (
    SELECT *, first_value(giver IGNORE NULLS) OVER (PARTITION BY column_name {_FOLLOWING_WINDOW}) AS lender
    FROM givers)
SELECT column_name, count(giver) FILTER (v IS NOT NULL) AS own_count,
       count(giver) FILTER (v IS NULL) AS forward_count,
       count(lender) FILTER (giver IS NULL AND lender = customer_id) AS same_customer_count,
       count(lender) FILTER (lender IS DISTINCT FROM customer_id) AS other_customer_count,
       count(*) - count(lender) AS unfilled_count,
       count(v) FILTER (customer_id IS NULL) AS erased_count
FROM lenders GROUP BY ALL"""

_FALLBACK_STEPS = {
    column: [_FILL_MEDIAN if _FILL_MEDIAN in _STANDARD_STEPS[column] else _FILL_ZERO]
    for column in ("age", "interest_rate", "num_credit_card", *_NON_NEGATIVE_COLUMNS)
}
_MISSING_COUNT = (
    expand_template("(@ IS NULL)::INT", _FALLBACK_STEPS, " + ") + " AS missing_count"
)

FILL_WITH_MEDIAN_OR_ZERO = f"""
WITH {PARSED_CTE} {_join_cleaned_columns(_FALLBACK_STEPS, f"row_id, {_MISSING_COUNT}")}"""

IMPUTE_INCOME_BY_OCCUPATION = f"""
WITH {PARSED_CTE}, surviving AS {_build_column_query("annual_income", _STANDARD_STEPS["annual_income"][:2])},
own AS (SELECT row_id, occupation, CASE WHEN occupation IS NOT NULL THEN v END AS v FROM surviving)
SELECT row_id, occupation, median(v) OVER (PARTITION BY occupation) AS group_median,
       coalesce(v, group_median) AS annual_income,
       CASE WHEN v IS NOT NULL THEN 'own' WHEN group_median IS NOT NULL THEN 'occupation'
            ELSE 'none' END AS income_source
FROM own"""

_CAPPED_COLUMNS = (
    "monthly_inhand_salary",
    "num_of_loan",
    "num_of_delayed_payment",
    "num_credit_inquiries",
)

WINSORIZE_AT_FENCE = f"""
WITH {PARSED_CTE}, fences AS (SELECT {expand_template(upper_fence_expr("@") + " AS @", _CAPPED_COLUMNS)} FROM parsed)
SELECT row_id, {expand_template("CASE WHEN p.@ > f.@ THEN f.@ ELSE p.@ END AS @", _CAPPED_COLUMNS)},
       {expand_template("coalesce(p.@ > f.@, false)::INT", _CAPPED_COLUMNS, " + ")} AS capped_count,
       CASE WHEN p.num_credit_inquiries BETWEEN 0 AND f.num_credit_inquiries
            THEN p.num_credit_inquiries ELSE 0 END AS inquiries_or_zero
FROM parsed p, fences f"""

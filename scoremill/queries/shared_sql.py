"""DuckDB SQL fragments shared by the ``*_sql`` modules.

They implement the rules independently and import only schema constants from the library.
"""

from collections.abc import Iterable

from scoremill.schema import (
    HISTORY_MONTHS_COLUMN,
    MONTHS,
    NUMERIC_COLUMNS,
    NUMERIC_TEXT_COLUMNS,
)

_ASCII_WHITESPACE = r"[ \t\n\r\f\v]"
_UNICODE_WHITESPACE = r"[\t\n\r\f\v\x{85}\p{Z}]+"
INTEGER_PATTERN = rf"'{_ASCII_WHITESPACE}*[+-]?[0-9]+{_ASCII_WHITESPACE}*'"
DECIMAL_PATTERN = rf"'{_ASCII_WHITESPACE}*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?{_ASCII_WHITESPACE}*'"
INFINITY_PATTERN = rf"'(?i){_ASCII_WHITESPACE}*[+-]?(inf|infinity){_ASCII_WHITESPACE}*'"
_DURATION_PATTERN = rf"'([0-9]+){_ASCII_WHITESPACE}+Years?{_ASCII_WHITESPACE}+and{_ASCII_WHITESPACE}+([0-9]+){_ASCII_WHITESPACE}+Month'"


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for ``@`` in the template and join the results with ``separator``."""
    return separator.join(template.replace("@", name) for name in names)


def union_all(template: str, names: Iterable[str]) -> str:
    """Render one SELECT per name and combine them with UNION ALL."""
    return expand_template(template, names, " UNION ALL ")


def finite_or_null(expr: str) -> str:
    """Return SQL that casts ``expr`` to a double, or null if it is not finite."""
    return f"CASE WHEN isfinite(TRY_CAST({expr} AS DOUBLE)) THEN TRY_CAST({expr} AS DOUBLE) END"


def strip_whitespace(expr: str) -> str:
    """Return SQL that trims leading and trailing Unicode whitespace."""
    return f"regexp_replace({expr}, '^{_UNICODE_WHITESPACE}|{_UNICODE_WHITESPACE}$', '', 'g')"


def upper_fence_expr(expr: str, over_clause: str = "") -> str:
    """Return SQL for the upper IQR fence, as an aggregate or windowed by ``over_clause``."""
    q1, q3 = (
        f"quantile_cont({expr}, {quantile}) {over_clause}" for quantile in (0.25, 0.75)
    )
    return f"({q3} + 1.5 * ({q3} - {q1}))"


HISTORY_MONTHS_EXPR = f"""TRY_CAST(regexp_extract(credit_history_age, {_DURATION_PATTERN}, 1) AS DOUBLE) * 12
    + TRY_CAST(regexp_extract(credit_history_age, {_DURATION_PATTERN}, 2) AS DOUBLE)"""


def number(column: str) -> str:
    """Return SQL that parses a raw column into a finite double, or null."""
    if column == HISTORY_MONTHS_COLUMN:
        return finite_or_null(HISTORY_MONTHS_EXPR)
    if column == "num_of_delayed_payment":
        return finite_or_null(f"regexp_replace({column}, '[^0-9]', '', 'g')")
    if column in NUMERIC_TEXT_COLUMNS:
        return f"CASE WHEN regexp_full_match({column}, {DECIMAL_PATTERN}) THEN {finite_or_null(column)} END"
    return finite_or_null(column)


PARSED_CTE = f"""parsed AS (
    SELECT row_id, customer_id, occupation, {", ".join(f"{number(c)} AS {c}" for c in NUMERIC_COLUMNS)}
    FROM credit_records)"""

LOAN_TOKENS = "string_split(replace(type_of_loan, ' and ', ', '), ',')"
LOAN_ENTRIES = f"""coalesce(list_filter(
    list_transform({LOAN_TOKENS}, lambda piece: {strip_whitespace("piece")}),
    lambda piece: piece <> ''), [])"""
OCCUPATION_EXPR = "coalesce(nullif(occupation, '_______'), 'Unknown')"
SPENDING_LEVEL_EXPR = "regexp_extract(payment_behaviour, 'High_spent|Low_spent')"
PAYMENT_SIZE_EXPR = "regexp_extract(payment_behaviour, 'Small|Medium|Large')"

CATEGORY_CODES = {
    "month_index": f"""coalesce(list_position([{expand_template("'@'", MONTHS)}], month_name) - 1, 1)""",
    "credit_mix": """CASE credit_mix
        WHEN 'Bad' THEN 0 WHEN 'Standard' THEN 2 WHEN 'Good' THEN 3 ELSE 1 END""",
    "payment_of_min_amount": f"""CASE {strip_whitespace("payment_of_min_amount")}
        WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 ELSE 0.5 END""",
    "spending_level": f"""CASE {SPENDING_LEVEL_EXPR}
        WHEN 'Low_spent' THEN 0 WHEN 'High_spent' THEN 2 ELSE 1 END""",
    "payment_size": f"""CASE {PAYMENT_SIZE_EXPR}
        WHEN 'Small' THEN 0 WHEN 'Medium' THEN 2 WHEN 'Large' THEN 3 ELSE 1 END""",
}

"""Row-level parsing of raw monthly records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from scoremill.functions.numbers import (
    digits_only,
    finite_or_null,
    to_finite,
    to_number,
)
from scoremill.functions.sql import assign, count_true, literal, select
from scoremill.functions.text import (
    duration_months,
    find_first_keyword,
    list_entries,
    replace_value,
)
from scoremill.schema import (
    HISTORY_MONTHS_COLUMN,
    NUMERIC_TEXT_COLUMNS,
    PAYMENT_SIZES,
    PLACEHOLDERS,
    SPENDING_LEVELS,
    UNKNOWN,
)

# Source values for this count contain arbitrary extra characters, so only the digits are parsed.
_NOISY_NUMERIC_COLUMN = "num_of_delayed_payment"

LOAN_ENTRIES = list_entries("type_of_loan")
PAYMENT_BEHAVIOUR_EXPRS = {
    "spending_level": find_first_keyword("payment_behaviour", SPENDING_LEVELS, UNKNOWN),
    "payment_size": find_first_keyword("payment_behaviour", PAYMENT_SIZES, UNKNOWN),
}


def parse_numeric_columns(
    records: DataFrame, columns: Sequence[str], *keep_columns: str
) -> DataFrame:
    """Return ``keep_columns``, then the numeric or string ``columns`` parsed as finite doubles."""
    dtypes = dict(records.dtypes)

    def build_numeric_expr(column: str) -> str:
        if column == HISTORY_MONTHS_COLUMN:
            return finite_or_null(duration_months("credit_history_age"))
        if dtypes[column] != "string":
            return finite_or_null(column)
        return (
            digits_only(column)
            if column == _NOISY_NUMERIC_COLUMN
            else to_finite(column)
        )

    return select(
        records,
        *keep_columns,
        **{column: build_numeric_expr(column) for column in columns},
    )


def replace_placeholder(column: str) -> str:
    """Build SQL that replaces the column's placeholder with 'Unknown', preserving nulls."""
    return replace_value(column, PLACEHOLDERS[column], UNKNOWN)


def coalesce_unknown(column: str) -> str:
    """Build SQL that replaces both nulls and the column's placeholder with 'Unknown'."""
    return f"coalesce({replace_placeholder(column)}, {literal(UNKNOWN)})"


def cast_numeric_text(records: DataFrame) -> DataFrame:
    """Cast numeric text columns to numbers, keeping infinities, and count failed casts per row."""
    parsed = select(
        records,
        "row_id",
        **{
            c: digits_only(c) if c == _NOISY_NUMERIC_COLUMN else to_number(c)
            for c in NUMERIC_TEXT_COLUMNS
        },
        sent=count_true(f"{column} IS NOT NULL" for column in NUMERIC_TEXT_COLUMNS),
    )
    parsed_count = count_true(
        f"{column} IS NOT NULL" for column in NUMERIC_TEXT_COLUMNS
    )
    return assign(parsed, failed_count=f"sent - ({parsed_count})").drop("sent")


def parse_history_months(records: DataFrame) -> DataFrame:
    """Parse the credit history age into months and add a ``parse_status``."""
    months = {HISTORY_MONTHS_COLUMN: duration_months("credit_history_age")}
    return select(
        assign(records, **months),
        "row_id",
        HISTORY_MONTHS_COLUMN,
        parse_status=f"""CASE WHEN credit_history_age IS NULL THEN 'missing'
                              WHEN {HISTORY_MONTHS_COLUMN} IS NULL THEN 'unreadable'
                              ELSE 'parsed' END""",
    )

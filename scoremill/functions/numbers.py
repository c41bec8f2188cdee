"""SQL expressions for parsing numbers and enforcing bounds. Missing values are always null."""

from scoremill.functions.sql import literal

# These patterns are stricter than Spark's cast, which also accepts '1d' and '1f'.
INTEGER_PATTERN = r"^\s*+[+-]?[0-9]++\s*+\z"
DECIMAL_PATTERN = (
    r"^\s*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\s*+\z"
)
INFINITY_PATTERN = r"(?i)^\s*+[+-]?inf(?:inity)?\s*+\z"


def finite_or_null(value: str) -> str:
    """Cast to double, replacing NaN and infinite values with null."""
    # Modulo infinity preserves finite values and turns the rest into NaN, evaluating the input once.
    return f"nanvl(double({value}) % double('inf'), NULL)"


def to_finite(text: str) -> str:
    """Parse a decimal string as a double, returning null if it is invalid or overflows."""
    return f"IF({text} RLIKE {literal(DECIMAL_PATTERN)}, {finite_or_null(text)}, NULL)"


def to_number(text: str) -> str:
    """Parse like ``to_finite``, but also accept 'inf' and 'infinity' as infinite values."""
    return f"IF({text} RLIKE {literal(INFINITY_PATTERN)}, double({text}), {to_finite(text)})"


def digits_only(text: str) -> str:
    """Strip non-digit characters and parse the rest: '8_' is 8, '-1' is 1 and '3.0' is 30."""
    return finite_or_null(f"try_cast(regexp_replace({text}, '[^0-9]+', '') AS double)")


def clip_lower(value: str, lowest: float | None) -> str:
    """Clip values to the lower bound ``lowest``. Unlike ``greatest``, this preserves nulls."""
    if lowest is None:
        return value
    return f"IF({value} < {literal(lowest)}, {literal(lowest)}, {value})"


def clip_upper(value: str, highest: float | None) -> str:
    """Clip values to the upper bound ``highest``. Unlike ``least``, this preserves nulls."""
    if highest is None:
        return value
    return f"IF({value} > {literal(highest)}, {literal(highest)}, {value})"


def null_if_out_of_range(
    value: str, lowest: float | None = None, highest: float | None = None
) -> str:
    """Replace values outside the inclusive bounds with null. A bound of None is ignored."""
    if lowest is None and highest is None:
        return value
    return f"IF({value} < {literal(lowest)} OR {value} > {literal(highest)}, NULL, {value})"

"""SQL expressions for validating and parsing individual CSV lines."""

from collections.abc import Sequence

from scoremill.functions.sql import literal, is_in

# Missing-value tokens, matching the ones pandas treats as NA when reading CSV.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD = rf'(?:{_QUOTED}|[^",]*+)'
_CSV_ESCAPE_OPTIONS = """map('escape', '"', 'charToEscapeQuoteEscaping', '"')"""


def has_valid_quoting(line: str) -> str:
    """Check that double quotes only enclose whole fields and that embedded quotes are doubled."""
    pattern = rf"^{_FIELD}(?:,{_FIELD})*+\z"
    return f"({line} RLIKE {literal(pattern)})"


def count_fields(line: str) -> str:
    """Count the fields in a correctly quoted line."""
    return f"size(split(regexp_replace({line}, {literal(_QUOTED)}, ''), ','))"


def parse_csv_struct(line: str, field_names: Sequence[str]) -> str:
    """Parse a correctly quoted line into a struct of untrimmed strings; missing fields are null."""
    schema = ", ".join(f"{name} string" for name in field_names)
    return f"from_csv({line}, {literal(schema)}, {_CSV_ESCAPE_OPTIONS})"


def parse_csv_array(line: str) -> str:
    """Parse a correctly quoted line into a variable-length array of untrimmed strings."""
    fields = f"regexp_extract_all(concat({line}, ','), {literal(f'({_FIELD}),')}, 1)"
    unquoted = """replace(substring(field, 2, length(field) - 2), '""', '"')"""
    return f"""transform({fields}, field -> IF(startswith(field, '"'), {unquoted}, field))"""


def null_if_missing(text: str) -> str:
    """Replace missing-value tokens with null, leaving other strings unchanged."""
    return f"IF({is_in(text, MISSING_TOKENS)}, NULL, {text})"

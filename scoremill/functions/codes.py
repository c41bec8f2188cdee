"""SQL expressions for encoding and decoding categorical values."""

from collections.abc import Mapping, Sequence

from scoremill.functions.sql import literal


def recode(value: str, codes: Mapping[object, object], default: object = None) -> str:
    """Map a value to its code by exact match; null and unmatched values map to ``default``."""
    cases = " ".join(
        f"WHEN {literal(key)} THEN {literal(code)}" for key, code in codes.items()
    )
    return f"CASE {value} {cases} ELSE {literal(default)} END"


def recode_by_substring(
    text: str, codes: Mapping[str, object], default: object = None
) -> str:
    """Return the code of the first key in ``codes`` that the text contains, or ``default``."""
    cases = " ".join(
        f"WHEN contains({text}, {literal(key)}) THEN {literal(code)}"
        for key, code in codes.items()
    )
    return f"CASE {cases} ELSE {literal(default)} END"


def build_ordinal_codes(values: Sequence[str]) -> dict[str, int]:
    """Map each value to its zero-based index."""
    return {value: index for index, value in enumerate(values)}


def flag(condition: str, data_type: str = "int") -> str:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return f"CAST(({condition}) IS TRUE AS {data_type})"

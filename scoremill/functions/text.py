"""SQL expressions for extracting durations, lists and categories from free text."""

import re
from collections.abc import Sequence

from scoremill.functions.sql import literal

_SPACE = r"\p{IsWhite_Space}"
_DURATION = r"(?<![0-9])([0-9]++)\s++Years?\s++and\s++([0-9]++)\s++Month"


def strip(text: str) -> str:
    """Trim Unicode whitespace from both ends; Spark's ``trim`` only removes spaces."""
    return f"regexp_extract({text}, {literal(f'(?s)[^{_SPACE}](?:.*[^{_SPACE}])?')}, 0)"


def duration_months(text: str) -> str:
    """Convert the first 'Y Years and M Months' match to total months, or null if there is none."""
    years, months = (
        f"double(nullif(regexp_extract({text}, {literal(_DURATION)}, {group}), ''))"
        for group in (1, 2)
    )
    return f"({years} * 12 + {months})"


def _normalize_separators(text: str) -> str:
    return f"replace({text}, ' and ', ', ')"


def list_entries(text: str) -> str:
    """Split a list like 'A, B, and C' into trimmed, non-empty items; null gives an empty array."""
    item_pattern = literal(f"[^,{_SPACE}](?:[^,]*[^,{_SPACE}])?")
    return f"coalesce(regexp_extract_all({_normalize_separators(text)}, {item_pattern}, 0), array())"


def list_pieces(text: str) -> str:
    """Split a list like 'A, B, and C', keeping empty items and trimming only spaces."""
    return f"transform(split({_normalize_separators(text)}, ','), piece -> trim(piece))"


def find_first_keyword(text: str, keywords: Sequence[str], default: str) -> str:
    """Return the keyword that occurs first in the text, or the literal ``default`` if none does."""
    pattern = literal("|".join(map(re.escape, keywords)))
    return f"coalesce(nullif(regexp_extract({text}, {pattern}, 0), ''), {literal(default)})"


def replace_value(text: str, old: str, new: str) -> str:
    """Replace values that exactly match ``old`` with ``new``."""
    return f"IF({text} = {literal(old)}, {literal(new)}, {text})"


def replace_separators_with_underscores(text: str) -> str:
    """Replace spaces and hyphens with underscores."""
    return f"replace(replace({text}, ' ', '_'), '-', '_')"

"""Strict parsing of JSON objects with Spark's built-in parser.

``from_json`` ignores trailing content after the first value and cannot distinguish ``"5"`` from
``5`` when reading both as strings. Two preprocessing steps work around this. First, every string
is prefixed with a marker, so only JSON numbers can be cast to numbers. Second, the body is wrapped
in an envelope whose trailing sentinel is reached only if the body is exactly one value. The
envelope's own keys have no marker, so the body cannot spoof them.

The markers also give the number of strings in a body. If it has a value for every expected key and
no other strings, its keys are already known. Only the remaining bodies are reparsed to list keys.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from scoremill.functions.numbers import finite_or_null
from scoremill.functions.sql import assign, literal, evaluate_once

_STRING_MARKER = "s"
_STRING = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
_SPACE = r"[ \t\r\n]*+"
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', "
    "'columnNameOfCorruptRecord', 'corrupt')"
)
_IS_OBJECT = """(_parsed.corrupt IS NULL AND get(_parsed.items, 0) IS NOT NULL
                 AND get(_parsed.items, 1).closed) IS TRUE"""


def parse_json_objects(df: DataFrame, json_col: str, keys: Sequence[str]) -> DataFrame:
    """Parse the JSON strings in ``json_col`` and add three columns.

    ``is_object`` is true if the string is exactly one valid JSON object. If so, ``json_keys`` lists
    its distinct top-level keys in no particular order, and the ``json`` struct holds the values of
    ``keys``: the last value for a duplicate key, and null for a null or missing value. Read these
    values with ``extract_number``, ``extract_string`` and ``extract_array``.
    """
    fields = ", ".join(f"{key}: string" for key in keys)
    has_all_values = " AND ".join(
        f"get(_parsed.items, 0).{_STRING_MARKER}{key} IS NOT NULL" for key in keys
    )
    return assign(
        _parse(df, json_col, keys),
        is_object=_IS_OBJECT,
        json_keys=f"""IF({_count_strings(json_col)} = {len(keys)} AND {has_all_values}, {literal(keys)},
                         array_distinct(json_object_keys({json_col})))""",
        json=f"CAST(get(_parsed.items, 0) AS struct<{fields}, _closed: boolean>)",
    ).drop("_marked", "_parsed")


def parse_numeric_objects(
    df: DataFrame, json_col: str, keys: Sequence[str]
) -> DataFrame:
    """Add a ``numbers`` array, null unless the object has exactly ``keys``, all finite numbers.

    This is much cheaper than ``parse_json_objects``, where Spark converts each number back to a
    string. No markers or envelope are needed: a body whose only quotes surround its keys has no
    other strings, and one that ends at its first closing brace has no trailing content.
    """
    pattern = rf'^{_SPACE}\{{(?>[^"}}]*"){{{2 * len(keys)}}}[^"}}]*\}}{_SPACE}\z'
    flat_json = f"IF({json_col} RLIKE {literal(pattern)}, {json_col}, NULL)"
    schema = ", ".join(f"{key} double" for key in keys)
    parsed_df = assign(
        df,
        _parsed=evaluate_once(
            f"from_json({flat_json}, {literal(schema)}, {_STRICT_JSON_OPTIONS})"
        ),
    )
    values_df = assign(
        parsed_df, _values=f"array({', '.join(f'_parsed.{key}' for key in keys)})"
    )
    # arrays_overlap never returns false if a value is null, so nulls also fail this check.
    all_finite = f"NOT arrays_overlap(_values, {literal([-math.inf, math.inf])})"
    return assign(values_df, numbers=f"IF({all_finite}, _values, NULL)").drop(
        "_parsed", "_values"
    )


def _parse(df: DataFrame, json_col: str, keys: Sequence[str]) -> DataFrame:
    marked_json = f"regexp_replace({json_col}, {literal(_STRING)}, {literal(chr(34) + _STRING_MARKER + '$1')})"
    envelope = f"""concat('{{"items":[', _marked, ',{{"closed":true}}]}}')"""
    marked_fields = ", ".join(f"{_STRING_MARKER}{key}: string" for key in keys)
    schema = f"items array<struct<{marked_fields}, closed: boolean>>, corrupt string"
    df = assign(df, _marked=evaluate_once(marked_json))
    return assign(
        df,
        _parsed=evaluate_once(
            f"from_json({envelope}, {literal(schema)}, {_STRICT_JSON_OPTIONS})"
        ),
    )


def _count_strings(json_col: str) -> str:
    return f"octet_length(_marked) - octet_length({json_col})"


def has_key(key: str) -> str:
    """Check whether the object has this top-level key, even if its value is null."""
    return f"array_contains(json_keys, {literal(key)})"


def extract_number(value: str) -> str:
    """Return the value as a double if it is a finite JSON number, otherwise null."""
    return finite_or_null(f"try_cast({value} AS double)")


def extract_string(value: str) -> str:
    """Return the value without its marker if it is a JSON string, otherwise null."""
    return f"IF(startswith({value}, {literal(_STRING_MARKER)}), substring({value}, 2), NULL)"


def extract_array(value: str) -> str:
    """Return the value's elements if it is a JSON array, otherwise null."""
    return f"IF(startswith({value}, '['), from_json({value}, 'array<string>'), NULL)"

"""Tests for row-level SQL expressions, against known examples and Python's parsers."""

import csv
import json
import math
import random

import pytest

from scoremill.functions import csv_lines, numbers, text
from scoremill.functions.json_objects import (
    extract_number,
    parse_json_objects,
    parse_numeric_objects,
    extract_string,
)
from scoremill.functions.sql import assign, literal
from scoremill.sources.tables import create_small_dataframe


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression, inputs):
        df = create_small_dataframe(spark, [(cell,) for cell in inputs], "cell string")
        return [row[0] for row in df.selectExpr(expression).collect()]

    return evaluate_expression


@pytest.mark.parametrize(
    ("rule", "examples"),
    [
        (numbers.to_number, {" 12 ": 12, "+3": 3, ".5": 0.5, "5.": 5, "1e5": 1e5}),
        (numbers.to_number, {"-INF": -math.inf, "1e400": None}),
        (
            numbers.to_number,
            dict.fromkeys(["28_", "1,000", "1d", "0x1A", "nan", "", None]),
        ),
        (numbers.to_finite, {"inf": None, "-7": -7}),
        (numbers.digits_only, {"8_": 8, "-1": 1, "3.0": 30, "inf": None, None: None}),
        (
            text.duration_months,
            {"22 Years and 1 Months": 265, "5 Years": None, None: None},
        ),
        (
            text.duration_months,
            {"about 10 Year and 11 Month": 131, "-1 Years and 14 Months": 26},
        ),
        (
            text.list_entries,
            {"A, A, and B": ["A", "A", "B"], " , B C\t,": ["B C"], None: []},
        ),
        (
            text.list_pieces,
            {"A, and B": ["A", "", "B"], "": [""], "\tA ": ["\tA"], None: None},
        ),
        (text.strip, {" a b\n": "a b", " ": "", None: None}),
    ],
)
def test_expressions_return_expected_values(evaluate, rule, examples):
    assert evaluate(rule("cell"), examples) == list(examples.values())


def test_clipping_preserves_nulls(evaluate):
    clipped = numbers.clip_upper(numbers.clip_lower("double(cell)", 0), 11)
    assert evaluate(clipped, ["-1", "5", "12", None]) == [0, 5, 11, None]


@pytest.mark.parametrize(
    "value", ["it's", "a\\'b", "${env:HOME}", "\n😀", 0.1 + 0.2, -(2**63), [1, 2]]
)
def test_literals_round_trip(evaluate, value):
    assert evaluate(literal(value), [""]) == [value]


def parse_csv_line_strict(line):
    """Return a CSV line's fields, or None if they do not round-trip with the same quoting."""
    fields = next(csv.reader([line]))
    remaining = line + ","
    for field in fields:
        is_quoted = remaining.startswith('"')
        encoded = '"' + field.replace('"', '""') + '",' if is_quoted else field + ","
        if not remaining.startswith(encoded) or ('"' in field and not is_quoted):
            return None
        remaining = remaining.removeprefix(encoded)
    return None if remaining else fields


def test_csv_parsing_matches_python_on_random_lines(evaluate):
    rng, width = random.Random(1), 13
    tokens = ['"', '""', ",", ",", ',"', '",', "a", " ", "\\", "#", "é", "\t", "\0"]
    lines = [
        "".join(rng.choices(tokens, k=rng.randint(1, width - 1))) for _ in range(6000)
    ]
    expected = {line: parse_csv_line_strict(line) for line in lines}
    is_valid = evaluate(csv_lines.has_valid_quoting("cell"), expected)
    assert is_valid == [fields is not None for fields in expected.values()]

    valid = {
        line: fields for line, fields in expected.items() if fields and line.strip(" ")
    }
    assert evaluate(csv_lines.count_fields("cell"), valid) == list(
        map(len, valid.values())
    )
    parsed = evaluate(
        csv_lines.parse_csv_struct("cell", [f"f{i}" for i in range(width)]), valid
    )
    for (line, fields), row in zip(valid.items(), parsed):
        assert [cell or "" for cell in row] == fields + [""] * (
            width - len(fields)
        ), repr(line)


def parse_json_object(body):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(body, parse_constant=reject_constant, parse_int=float)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def test_json_parsing_matches_python_on_malformed_input(spark):
    # Synthetic objects, most of them deliberately corrupted by one or two random edits.
    rng = random.Random(2)
    values = [
        "1",
        "-2.5e3",
        "1e999",
        '"5"',
        '"x\\"y"',
        "null",
        "true",
        "[1, 2]",
        '{"a": 3}',
        '""',
    ]
    edits = [*"{}[]\",:'\\ 0.e-+\t\0", "", "NaN", "//", "﻿", '"closed":true', "\\u0061"]
    bodies = set()
    for _ in range(8000):
        members = [
            f'"{rng.choice("abA")}": {rng.choice(values)}'
            for _ in range(rng.randrange(4))
        ]
        body = "{" + ", ".join(members) + "}"
        for _ in range(rng.randrange(3)):
            offset = rng.randrange(len(body) + 1)
            body = body[:offset] + rng.choice(edits) + body[offset + rng.randrange(2) :]
        bodies.add(body)

    parsed_df = parse_json_objects(
        create_small_dataframe(spark, [(b,) for b in bodies], "body string"),
        "body",
        ["a"],
    )
    result_df = assign(
        parsed_df, number=extract_number("json.a"), text=extract_string("json.a")
    )
    for row in result_df.collect():
        expected = parse_json_object(row.body)
        assert row.is_object == (expected is not None), repr(row.body)
        if row.is_object:
            value = expected.get("a")
            is_number = isinstance(value, float) and math.isfinite(value)
            assert row.json_keys == list(expected), repr(row.body)
            assert row.number == (value if is_number else None), repr(row.body)
            assert row.text == (value if isinstance(value, str) else None), repr(
                row.body
            )


def test_json_keys_are_correct_with_and_without_string_count_fast_path(spark):
    bodies = [
        '{"b": 1, "a": 2}',
        '{"a": 1, "a": 2}',
        '{"a": "b"}',
        '{"a": {"b": 1}}',
        '{"a": 1, "b": null}',
        '{"a": 1, "b": 2, "": 3}',
        '{"a": 1, "c": 2}',
    ]
    df = create_small_dataframe(spark, [(body,) for body in bodies], "body string")
    for row in parse_json_objects(df, "body", ["a", "b"]).collect():
        assert sorted(row.json_keys) == sorted(json.loads(row.body))


def test_numeric_parser_accepts_only_complete_objects_of_finite_numbers(spark):
    # All bodies, including the malformed ones, are synthetic test data.
    valid = {'{"a": 1, "b": -2.5e3}': [1, -2500], ' {"b":0.1,"a":12e22} ': [12e22, 0.1]}
    values = [
        "null",
        '"2"',
        '"NaN"',
        "NaN",
        "1e999",
        "true",
        "[2]",
        "{}",
        "02",
        '2, "c": 3',
    ]
    invalid = [
        f'{{"a": 1, "b": {value}}}' for value in [*values, '2, "b": 3', "2},{", "2} x"]
    ]
    expected = valid | dict.fromkeys(
        [*invalid, '{"a": 1}', '[{"a": 1, "b": 2}]', "", None]
    )
    df = create_small_dataframe(spark, [(body,) for body in expected], "body string")
    assert dict(parse_numeric_objects(df, "body", ["a", "b"]).collect()) == expected


def test_numeric_objects_are_parsed_without_regexp_replace(spark, capsys):
    # Synthetic objects, most of them deliberately corrupted by one or two random edits.
    rng, bodies = random.Random(3), set()
    edits = [
        *"{}[]\",:'\\ 0.e-+\t\n\f\0",
        "",
        "NaN",
        "//",
        "\ufeff",
        "null",
        "e999",
        ',"a":7',
    ]
    for _ in range(8000):
        body = rng.choice(['{"a": 1, "b": -2.5e3}', '{"b":0.25,"a":10}'])
        for _ in range(rng.randrange(3)):
            offset = rng.randrange(len(body) + 1)
            body = body[:offset] + rng.choice(edits) + body[offset + rng.randrange(2) :]
        bodies.add(body)

    df = create_small_dataframe(spark, [(body,) for body in bodies], "body string")
    parsed_df = parse_numeric_objects(df, "body", ["a", "b"])
    for body, actual in parsed_df.collect():
        values = [(parse_json_object(body) or {}).get(key) for key in "ab"]
        all_finite = all(
            isinstance(value, float) and math.isfinite(value) for value in values
        )
        assert actual == (
            values if all_finite and body.count('"') == 4 else None
        ), repr(body)
    parsed_df.explain()
    assert "regexp_replace" not in capsys.readouterr().out

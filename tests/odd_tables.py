"""Small synthetic input tables covering the edge cases their schemas allow."""

import json
import math
import random
from collections.abc import Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from scoremill.schema import FEATURES, FORM_TEXT_FIELDS, NUMERIC_TEXT_COLUMNS

NUMERIC_STRINGS = (
    " 12 ",
    "+3",
    "5.",
    ".5",
    "1e2",
    "\t7\n",
    "-0",
    "-4",
    "3.0",
    "28_",
    "1,000",
    "1_000",
    "1d",
    "0x2F",
    "--1",
    "",
    " ",
    ".",
    "nan",
    "inf",
    " -Infinity ",
    "1e400",
    "٣",
    "9" * 400,
    None,
)
_EDGE_CASE_VALUES = {
    **dict.fromkeys(NUMERIC_TEXT_COLUMNS, NUMERIC_STRINGS),
    "record_id": (None, "", "R1", "r1"),
    "customer_id": (None, "", "hot", "hot", "hot", "Hot "),
    "month_name": (None, "may", "December"),
    "occupation": (
        None,
        "",
        "_______",
        "Unknown",
        " Doctor",
        "DOCTOR",
        "Ärztin",
        "O'Neil ${x}\\",
        "😀",
    ),
    "credit_mix": (None, "_", "__", "good"),
    "payment_of_min_amount": (None, " Yes ", "No\n", "yes", ""),
    "payment_behaviour": (None, "Large_Small_Low_spent_High_spent", "!@9#%8"),
    "type_of_loan": (
        None,
        "",
        " , ,",
        "Unknown, Unknown",
        "A-B and A B and  and ÄÖ",
        "\tAuto Loan ,and x",
        "Count",
        ", ".join(["Payday Loan"] * 600),
    ),
    "credit_history_age": (
        None,
        "5 Years",
        "-1 Years and 14 Months",
        "x 007 Year\tand\n0 Month 1 Years and 1 Months",
    ),
    "monthly_inhand_salary": (None, math.nan, math.inf, -0.0, 0.0, -5.0),
    "monthly_balance": (None, math.nan, -math.inf, -3e26),
    "interest_rate": (None, -(2**31), 2**31 - 1),
    "credit_score": (None, "poor", "Good "),
}

CSV_LINES = (
    "",
    "   ",
    "\t",
    ",",
    "," * 28,
    "," * 29,
    '1,"R1"',
    '1,"R""1",""',
    '1,R1,"a,b", c ,"NA",null',
    '1,R2,"open',
    '1,R2,a"b',
    '1,R2,"a"b',
    '1,R2, "a"',
    '1,R3,back\\slash,"end\\",x',
    '#1,R4,""""',
    "1,R5,C1,May,Name, 7 ,s,o,1e5,INF,-3",
    '1,R6,"' + "," * 5000 + '"',
    "\ufeff1,R7,a\rb,\"c\r\",\u2028\x85,'d,e',f\r",
)


def _build_call_body(**overrides: str) -> str:
    fields = {name: "1" for name in FEATURES} | overrides
    return "{" + ", ".join(f'"{name}": {value}' for name, value in fields.items()) + "}"


_NON_OBJECT_BODIES = (
    None,
    "",
    "null",
    "7",
    '"{}"',
    "[{}]",
    "{",
    "{} {}",
    "{},{}",
    "{}]",
    "{'a': 1}",
    '{"a": 1,}',
)
_JSON_VALUES = (
    "null",
    '"2"',
    "true",
    "[1]",
    "{}",
    "NaN",
    "1e400",
    "-0.5E+2",
    "01",
    "1",
    "2.0",
)
CALL_BODIES = (
    *_NON_OBJECT_BODIES,
    " {\n} ",
    '{"Age": 1, "age": 2, "age": 3, "x": {"age": 4}, "x": 5}',
    *(_build_call_body(age=value) for value in _JSON_VALUES),
    _build_call_body(age="1" + "0" * 30),
    _build_call_body(age='"bad", "age": 4'),
    _build_call_body(age='4, "age": null'),
    _build_call_body(extra="1"),
    _build_call_body().replace('"age"', '"\\u0061ge"'),
    _build_call_body() + " trailing",
)
REPLY_BODIES = (
    *_NON_OBJECT_BODIES,
    "{}",
    *(
        f'{{"class_index": {value}}}'
        for value in (*_JSON_VALUES, '1, "class_index": 2')
    ),
    *(
        f'{{"class_index": 2, "probabilities": {value}}}'
        for value in (
            "null",
            "[1,0]",
            "[1,0,0,null]",
            '[1,0,"0"]',
            '"[1,0,0]"',
            "[[1],0,0]",
        )
    ),
    *(
        json.dumps({"credit_score_prediction": value})
        for value in ("Good", "good", ["Good"], None)
    ),
)


def write_edge_case_tables(sample_dir: str, output_dir: Path) -> str:
    """Write all input tables in random row order, with edge-case values in some sample rows."""
    rng = random.Random(7)

    def sample_with_edge_cases(
        table: str, count: int, edge_cases: dict[str, Sequence]
    ) -> list[dict]:
        rows = pq.read_table(f"{sample_dir}/{table}.parquet").to_pylist()[:count]
        for column, values in edge_cases.items():
            for row, value in zip(rng.sample(rows, len(rows) // 2), [*values] * 3):
                row[column] = value
        return rows

    def write_table(table: str, rows: list[dict], id_column: str | None = None) -> None:
        if id_column:
            rows = [row | {id_column: index} for index, row in enumerate(rows)]
            rows += rows[:1] * (len(rows) // 2)
        rng.shuffle(rows)
        schema = pq.read_schema(f"{sample_dir}/{table}.parquet")
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{table}.parquet"
        )

    records = sample_with_edge_cases("credit_records", 200, _EDGE_CASE_VALUES)
    records += records[:3] * 2
    row_ids = sorted(rng.sample(range(-(10**15), 10**15), len(records)))
    null_columns = {"num_credit_inquiries": None, "ssn": None}
    write_table(
        "credit_records",
        [r | null_columns | {"row_id": i} for r, i in zip(records, row_ids)],
    )

    lines = sample_with_edge_cases(
        "credit_file_lines", 60, {"line_text": CSV_LINES, "file_name": ("b.csv", "")}
    )
    write_table("credit_file_lines", lines)

    feature_edge_cases = {
        "age": [None, math.nan, math.inf],
        "split_name": ["Train"],
        "credit_score": [7],
    }
    features = sample_with_edge_cases("feature_rows", 120, feature_edge_cases)
    write_table(
        "feature_rows",
        [row | {"loan_count": 0.1, "interest_rate": None} for row in features],
    )

    form_edge_cases = {
        **{name: _EDGE_CASE_VALUES[name] for name in FORM_TEXT_FIELDS},
        "age": (None, 17, 18, 100, 101, -(2**63)),
        "type_of_loan": (
            None,
            [],
            [None],
            ["Payday Loan", "Credit-Builder_Loan"],
            ["Auto Loan"] * 99,
        ),
    }
    write_table(
        "form_requests",
        sample_with_edge_cases("form_requests", 90, form_edge_cases),
        "request_id",
    )
    rules = {
        row["field_name"]: row for row in sample_with_edge_cases("form_fields", 23, {})
    }
    rules["month_name"]["field_name"] = "Month_Name"
    rules["credit_mix"]["choices"] = ["Good", "Bad", None]
    rules["payment_behaviour"]["choices"] = None
    write_table("form_fields", list(rules.values()))

    start = datetime(2026, 3, 2, 23, 59, 59)
    media_type = "application/json"
    calls = [(media_type, media_type, body) for body in CALL_BODIES]
    calls += [
        (None, media_type, _build_call_body()),
        ("Application/JSON", None, None),
        (media_type, None, _build_call_body()),
    ]
    columns = "called_at", "content_type", "accept_type", "request_body"
    write_table(
        "endpoint_calls",
        [dict(zip(columns, (start, *call))) for call in calls],
        "call_id",
    )
    replies = [
        {"replied_at": start + timedelta(seconds=index % 2), "reply_body": body}
        for index, body in enumerate(REPLY_BODIES)
    ]
    write_table("endpoint_replies", replies, "reply_id")

    write_table(
        "model_runs",
        sample_with_edge_cases("model_runs", 24, {"n_estimators": (None,)}),
    )
    prediction_edge_cases = {
        "run_id": (999,),
        "fold_no": (None, -1, 9),
        "true_class": (None, 5),
        "predicted_class": (None, -1),
        "probabilities": (None, [], [0.5, None], [math.nan, math.inf, 1e-9, 1.0]),
    }
    write_table(
        "run_predictions",
        sample_with_edge_cases("run_predictions", 500, prediction_edge_cases),
        "sample_id",
    )
    return str(output_dir)

"""Parse delivered CSV files by their headers, regardless of column order or count."""

from pyspark.sql import DataFrame

from scoremill.functions.csv_lines import parse_csv_array, null_if_missing
from scoremill.functions.sql import assign, literal, evaluate_once, select
from scoremill.operators.lookup import LookupTable
from scoremill.plans.deliveries import (
    IS_MALFORMED,
    IS_LOADED,
    LINE_COLUMNS,
    line_kind_expr,
)
from scoremill.schema import RECORD_COLUMNS

# Columns not required downstream. A file missing any other column is quarantined.
OPTIONAL_COLUMNS = ("record_id", "customer_name", "ssn")


def parse_file_headers(lines: DataFrame, id_column: str | None = None) -> DataFrame:
    """Derive each file's ``outcome``, ``missing_columns`` and field positions from its first line.

    Names must match exactly; for duplicate names, the first is used. ``is_standard`` is true if
    the file has one leading column followed by exactly the ``RECORD_COLUMNS``, in order.
    """
    expected_columns = literal(RECORD_COLUMNS)
    headers = select(
        lines.filter("line_no = 1"),
        "file_name",
        names=evaluate_once(parse_csv_array("line_text")),
    )
    return select(
        assign(
            headers,
            missing_columns=f"array_sort(array_except({expected_columns}, names))",
        ),
        "file_name",
        "missing_columns",
        outcome=f"""IF(size(array_except(missing_columns, {literal(OPTIONAL_COLUMNS)})) = 0,
                       'loaded', 'quarantined')""",
        is_standard=f"slice(names, 2, size(names)) = {expected_columns}",
        width="size(names)",
        places=f"transform({expected_columns}, name -> int(array_position(names, name)) - 1)",
        id_place=f"int(array_position(names, string({literal(id_column)}))) - 1",
    )


def split_by_header(lines: DataFrame, layouts: LookupTable) -> DataFrame:
    """Split each line into named columns and add its ``kind`` and its file's ``outcome``.

    If the file has an ID column and the line's value is an integer, it replaces ``line_id``.
    """
    classified = assign(
        layouts.attach(lines), kind=evaluate_once(line_kind_expr("width"))
    )
    parsed_lines = assign(
        classified,
        fields=evaluate_once(f"IF({IS_LOADED}, {parse_csv_array('line_text')}, NULL)"),
    )
    field_exprs = {
        name: f"get(fields, places[{i}])" for i, name in enumerate(RECORD_COLUMNS)
    }
    return select(
        assign(
            parsed_lines,
            line_id="coalesce(try_cast(get(fields, id_place) AS bigint), line_id)",
        ),
        *LINE_COLUMNS,
        *("kind", "outcome", "missing_columns"),
        **{name: null_if_missing(expr) for name, expr in field_exprs.items()},
    )


def get_valid_records(parsed_lines: DataFrame) -> DataFrame:
    """Return the well-formed records from files that have all required columns."""
    loaded = parsed_lines.filter(f"outcome = 'loaded' AND {IS_LOADED}")
    return select(loaded, "line_id", "file_name", *RECORD_COLUMNS)


def get_rejected_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return malformed lines and all records from quarantined files, each with a ``reason``."""
    rejected = parsed_lines.filter(
        f"{IS_MALFORMED} OR outcome = 'quarantined' AND {IS_LOADED}"
    )
    return select(
        rejected,
        *LINE_COLUMNS,
        reason="IF(outcome = 'loaded', kind, 'missing_columns')",
    )

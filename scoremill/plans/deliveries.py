"""Parse lines from delivered CSV files into raw records.

Input DataFrames have ``line_id`` (increasing in delivery order), ``file_name``, a one-based
``line_no`` and ``line_text``. Each line has an unnamed index field followed by ``RECORD_COLUMNS``.
"""

from pyspark.sql import DataFrame

from scoremill.functions.csv_lines import (
    count_fields,
    has_valid_quoting,
    null_if_missing,
    parse_csv_struct,
)
from scoremill.functions.numbers import (
    DECIMAL_PATTERN,
    INFINITY_PATTERN,
    INTEGER_PATTERN,
)
from scoremill.functions.sql import (
    aggregate,
    assign,
    literal,
    evaluate_once,
    is_in,
    select,
)
from scoremill.operators.cells import unpivot_columns, aggregate_per_column
from scoremill.operators.ranking import get_latest_per_key
from scoremill.schema import RECORD_COLUMNS

_FIELDS = ("counter", *RECORD_COLUMNS)
LINE_COLUMNS = ("line_id", "file_name", "line_no", "line_text")
IS_LOADED = is_in("kind", ["complete", "short"])
IS_MALFORMED = is_in("kind", ["broken_quoting", "too_many_fields"])


def line_kind_expr(expected_field_count: str) -> str:
    """Build an expression that classifies a CSV line.

    The result is one of skipped, broken_quoting, too_many_fields, short or complete.
    """
    kind_by_field_count = f"""elt(2 + int(signum({count_fields("line_text")} - {expected_field_count})),
                       'short', 'complete', 'too_many_fields')"""
    return f"""CASE WHEN line_no = 1 OR trim(line_text) = '' THEN 'skipped'
                    WHEN NOT {has_valid_quoting("line_text")} THEN 'broken_quoting'
                    ELSE {kind_by_field_count} END"""


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add a ``kind`` column that classifies each line against the standard file layout."""
    return assign(lines, kind=evaluate_once(line_kind_expr(str(len(_FIELDS)))))


def _parse_fields(classified: DataFrame, *passthrough_columns: str) -> DataFrame:
    parsed = assign(
        classified.filter(IS_LOADED),
        fields=evaluate_once(parse_csv_struct("line_text", _FIELDS)),
    )
    return select(
        parsed,
        *passthrough_columns,
        **{c: null_if_missing(f"fields.{c}") for c in RECORD_COLUMNS},
    )


def parse_records(classified: DataFrame) -> DataFrame:
    """Parse loadable lines into records with string fields, converting missing values to null."""
    return _parse_fields(classified, "line_id", "file_name")


def get_malformed_lines(classified: DataFrame) -> DataFrame:
    """Return the lines that cannot be parsed, with the rejection ``reason``."""
    return select(classified.filter(IS_MALFORMED), *LINE_COLUMNS, reason="kind")


def get_lines_without_id(classified: DataFrame) -> DataFrame:
    """Return loadable lines with no record ID, using the schema of ``get_malformed_lines``."""
    without_id = _parse_fields(classified, *LINE_COLUMNS).filter("record_id IS NULL")
    return select(without_id, *LINE_COLUMNS, reason="'no_record_id'")


def count_lines_per_file(classified: DataFrame) -> DataFrame:
    """Count the skipped, quarantined and loaded lines in each file."""
    return aggregate(
        classified.groupBy("file_name"),
        line_count="count(*)",
        skipped_lines="count_if(kind = 'skipped')",
        quarantined_lines=f"count_if({IS_MALFORMED})",
        short_lines="count_if(kind = 'short')",
        complete_lines="count_if(kind = 'complete')",
    )


def infer_types(records: DataFrame) -> DataFrame:
    """Count each column's values by kind and infer its type. Any null rules out 'integer'."""
    classified_values = assign(
        unpivot_columns(records, RECORD_COLUMNS),
        kind=f"""CASE WHEN value IS NULL THEN 'null'
                      WHEN value RLIKE {literal(INTEGER_PATTERN)} THEN 'whole'
                      WHEN value RLIKE {literal(f"{DECIMAL_PATTERN}|{INFINITY_PATTERN}")} THEN 'decimal'
                      ELSE 'text' END""",
    )
    count_exprs = {
        f"{k}_count": f"count_if(kind = '{k}')"
        for k in ("null", "whole", "decimal", "text")
    }
    return aggregate_per_column(
        classified_values, RECORD_COLUMNS, **count_exprs
    ).selectExpr(
        "column_no + 2 AS field_no",
        "column_name",
        *count_exprs,
        """CASE WHEN text_count > 0 THEN 'text'
                WHEN whole_count > 0 AND null_count + decimal_count = 0 THEN 'integer'
                ELSE 'float' END AS inferred_type""",
    )


def build_initial_versions(records: DataFrame) -> DataFrame:
    """Build the initial merge target from the latest raw row per record, cast to strings."""
    versions = select(
        records.filter("record_id IS NOT NULL"),
        *RECORD_COLUMNS,
        source_id="bigint(row_id)",
    )
    double_columns = {
        column for column, data_type in records.dtypes if data_type == "double"
    }
    string_casts = {
        column: (
            f"string(nanvl({column}, NULL))"
            if column in double_columns
            else f"string({column})"
        )
        for column in RECORD_COLUMNS
    }
    latest = get_latest_per_key(versions, ["record_id"], "source_id")
    return assign(latest, **string_casts, change_kind="'kept'")


def get_upsert_records(incoming: DataFrame, current: DataFrame) -> DataFrame:
    """Return the incoming records to upsert into the ``current`` versions.

    A delivered line supersedes the raw table's row and any earlier line, so the result is
    independent of merge order. ``change_kind`` is 'updated' if the record was in the raw table and
    'inserted' otherwise.
    """
    versions = select(
        incoming.filter("record_id IS NOT NULL"), *RECORD_COLUMNS, source_id="line_id"
    )
    existing = select(
        current, "record_id", known_kind="change_kind", known_id="source_id"
    )
    upserts = (
        get_latest_per_key(versions, ["record_id"], "source_id")
        .join(existing, "record_id", "left")
        .filter("known_kind IS NULL OR known_kind = 'kept' OR source_id > known_id")
    )
    change_kind = "IF(known_kind IN ('kept', 'updated'), 'updated', 'inserted')"
    return select(upserts, *versions.columns, change_kind=change_kind)


def assign_merged_row_ids(current: DataFrame) -> DataFrame:
    """Convert merged versions to raw records, with ``row_id`` ordering upserted rows last."""
    max_row_id, min_line_id = aggregate(
        current,
        last_row="coalesce(max(source_id) FILTER (WHERE change_kind = 'kept'), 0)",
        first_line="coalesce(min(source_id) FILTER (WHERE change_kind != 'kept'), 0)",
    ).first()
    offset_expr = f"IF(change_kind = 'kept', 0, {max_row_id + 1 - min_line_id}L)"
    return select(
        assign(current, row_id=f"source_id + {offset_expr}"), "row_id", *RECORD_COLUMNS
    )

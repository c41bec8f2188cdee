"""DuckDB SQL equivalents of the delivery queries."""

from scoremill.functions.csv_lines import MISSING_TOKENS
from scoremill.queries.shared_sql import (
    DECIMAL_PATTERN,
    INFINITY_PATTERN,
    INTEGER_PATTERN,
    expand_template,
)
from scoremill.schema import RECORD_COLUMNS

_FIELD_AND_COMMA = """("(?:[^"]|"")*"|[^",]*),"""

LINE_KINDS_CTE = f"""cut AS (
    SELECT *, regexp_extract_all(line_text || ',', '{_FIELD_AND_COMMA}', 1) AS fields
    FROM credit_file_lines
), line_kinds AS (
    SELECT *, CASE WHEN line_no = 1 OR regexp_full_match(line_text, ' *') THEN 'skipped'
                   WHEN NOT regexp_full_match(line_text || ',', '(?:{_FIELD_AND_COMMA})*')
                        OR len(fields) > 29 THEN 'quarantined'
                   WHEN len(fields) < 29 THEN 'short' ELSE 'complete' END AS kind
    FROM cut)"""

_DELIVERED_CTE = f"""{LINE_KINDS_CTE}, unquoted AS (
    SELECT line_id, file_name, list_transform(fields, lambda field:
        CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END) AS fields
    FROM line_kinds WHERE kind IN ('short', 'complete')
), with_nulls AS (
    SELECT line_id, file_name, list_transform(fields, lambda field:
        CASE WHEN field NOT IN ({expand_template("'@'", MISSING_TOKENS)}) THEN field END) AS fields
    FROM unquoted
), delivered AS (
    SELECT line_id, file_name,
           {", ".join(f"fields[{position}] AS {column}" for position, column in enumerate(RECORD_COLUMNS, 2))}
    FROM with_nulls)"""

INGEST_CREDIT_FILES = f"WITH {_DELIVERED_CTE} SELECT * FROM delivered"

INFER_COLUMN_TYPES = f"""
WITH {_DELIVERED_CTE}, cells AS (
    SELECT field_no, CASE WHEN line_id IS NULL THEN NULL
        WHEN fields[field_no] IS NULL THEN 'null'
        WHEN regexp_full_match(fields[field_no], {INTEGER_PATTERN}) THEN 'whole'
        WHEN regexp_full_match(fields[field_no], {DECIMAL_PATTERN})
             OR regexp_full_match(fields[field_no], {INFINITY_PATTERN}) THEN 'decimal'
        ELSE 'text' END AS kind
    FROM range(2, 30) AS numbers(field_no) LEFT JOIN with_nulls ON true)
SELECT field_no::INT AS field_no, [{expand_template("'@'", RECORD_COLUMNS)}][field_no - 1] AS column_name,
       {expand_template("count(*) FILTER (kind = '@') AS @_count", ["null", "whole", "decimal", "text"])},
       CASE WHEN text_count > 0 THEN 'text'
            WHEN whole_count = count(*) THEN 'integer' ELSE 'float' END AS inferred_type
FROM cells GROUP BY field_no"""

_MERGE_OUTPUT_COLUMNS = """customer_id, month_name, occupation, annual_income, outstanding_debt,
    payment_behaviour, credit_score"""

MERGE_CREDIT_DELIVERIES = f"""
WITH {_DELIVERED_CTE}, versions AS (
    SELECT record_id, false AS is_line, row_id AS source_id, {_MERGE_OUTPUT_COLUMNS} FROM credit_records
    UNION ALL SELECT record_id, true, line_id, {_MERGE_OUTPUT_COLUMNS} FROM delivered)
SELECT record_id,
       CASE WHEN NOT is_line THEN 'kept'
            WHEN bool_and(is_line) OVER (PARTITION BY record_id) THEN 'inserted'
            ELSE 'updated' END AS change_kind,
       source_id, {_MERGE_OUTPUT_COLUMNS}
FROM versions WHERE record_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY is_line DESC, source_id DESC) = 1"""

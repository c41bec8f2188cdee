"""DuckDB SQL equivalents of the form and service queries."""

from collections.abc import Mapping

from scoremill.queries.shared_sql import (
    CATEGORY_CODES,
    OCCUPATION_EXPR,
    expand_template,
    finite_or_null,
    union_all,
)
from scoremill.schema import (
    FEATURES,
    FORM_TEXT_FIELDS,
    LOAN_FLAGS,
    NUMERIC_COLUMNS,
    OCCUPATION_FLAGS,
)

_REQUESTS_CTE = "requests AS (SELECT DISTINCT * FROM form_requests)"
_NUMBER_TYPES = "('BIGINT', 'UBIGINT', 'DOUBLE')"
_FEATURE_NAMES = expand_template("'@'", FEATURES)


def _breaches(condition: str, rule: str, fields: tuple[str, ...]) -> str:
    return union_all(
        f"""SELECT request_id, '@:{rule}' AS violation
            FROM requests LEFT JOIN form_fields ON field_name = '@' WHERE {condition}""",
        fields,
    )


_HAS_INVALID_CHOICE = """choices IS NOT NULL
    AND list_filter(@, lambda entry: list_contains(choices, entry) IS NOT TRUE) <> []"""

VALIDATE_FORM_REQUESTS = f"""
WITH {_REQUESTS_CTE}, breaches AS (
    {_breaches("@ IS NULL", "missing", (*FORM_TEXT_FIELDS, *NUMERIC_COLUMNS, "type_of_loan"))}
    UNION ALL {_breaches("@ < min_value", "too_low", NUMERIC_COLUMNS)}
    UNION ALL {_breaches("@ > max_value", "too_high", NUMERIC_COLUMNS)}
    UNION ALL {_breaches("NOT list_contains(choices, @)", "not_offered", FORM_TEXT_FIELDS)}
    UNION ALL {_breaches(_HAS_INVALID_CHOICE, "not_offered", ("type_of_loan",))})
SELECT request_id, count(violation) = 0 AS is_valid,
       coalesce(list(violation ORDER BY violation) FILTER (violation IS NOT NULL), []) AS violations
FROM requests LEFT JOIN breaches USING (request_id) GROUP BY request_id"""


def _build_encoding_query(
    code_exprs: Mapping[str, str], loans: str, occupation: str
) -> str:
    columns = [
        *(f"({expr})::DOUBLE AS {name}" for name, expr in code_exprs.items()),
        *(
            f"(list_contains({loans}, '{loan.replace('-', ' ')}') IS TRUE)::TINYINT AS {name}"
            for name, loan in LOAN_FLAGS.items()
        ),
        *(
            f"coalesce({occupation} = '{value}', false)::INT AS {name}"
            for name, value in OCCUPATION_FLAGS.items()
        ),
    ]
    return f"""WITH {_REQUESTS_CTE}
        SELECT request_id, {expand_template("@::DOUBLE AS @", NUMERIC_COLUMNS)}, {", ".join(columns)},
               coalesce(len(type_of_loan), 0)::DOUBLE AS loan_count
        FROM requests"""


ENCODE_FORM_AS_TRAINED = _build_encoding_query(
    CATEGORY_CODES,
    "[translate(loan, '-_', '  ') FOR loan IN type_of_loan]",
    OCCUPATION_EXPR,
)

ENCODE_FORM_REQUESTS = _build_encoding_query(
    {
        "month_index": CATEGORY_CODES["month_index"],
        "credit_mix": "CASE credit_mix WHEN 'Bad' THEN 0 WHEN 'Good' THEN 2 ELSE 1 END",
        "payment_of_min_amount": """CASE payment_of_min_amount
            WHEN 'No' THEN 0 WHEN 'Yes' THEN 1 ELSE 2 END""",
        "spending_level": """CASE WHEN contains(payment_behaviour, 'High_spent') THEN 1
            WHEN contains(payment_behaviour, 'Low_spent') THEN 0 ELSE -1 END""",
        "payment_size": """CASE WHEN contains(payment_behaviour, 'Large') THEN 2
            WHEN contains(payment_behaviour, 'Medium') THEN 1
            WHEN contains(payment_behaviour, 'Small') THEN 0 ELSE -1 END""",
    },
    "type_of_loan",
    "occupation",
)

FORM_CODE_MISMATCHES = f"""
WITH pairs AS (
    SELECT unnest([{_FEATURE_NAMES}]) AS feature_name,
           unnest([{expand_template("sent.@", FEATURES)}]) AS sent_value,
           unnest([{expand_template("trained.@", FEATURES)}]) AS trained_value
    FROM ({ENCODE_FORM_REQUESTS}) sent JOIN ({ENCODE_FORM_AS_TRAINED}) trained USING (request_id))
SELECT *, count(*) AS request_count FROM pairs WHERE sent_value <> trained_value GROUP BY ALL"""


def build_json_members_cte(table: str, key: str, json_column: str) -> str:
    """Build the CTEs ``objects`` (distinct rows with ``is_object``) and ``members`` (JSON fields).

    DuckDB's parser also accepts NaN, infinities and trailing commas, so these are rejected first.
    """
    masked_json = rf"""regexp_replace({json_column}, '"([^"\\]|\\.)*"', '0', 'g')"""
    return rf"""objects AS (
        SELECT DISTINCT *, coalesce(
            json_valid({json_column}) AND regexp_matches({json_column}, '^\s*\{{')
            AND NOT regexp_matches({masked_json}, '(?i)nan|inf|,\s*[\]}}]'), false) AS is_object
        FROM {table}
    ), members AS (
        SELECT {key}, j.key AS name, j.type, j.value,
               CASE WHEN j.type IN {_NUMBER_TYPES} THEN {finite_or_null("j.value")} END AS number
        FROM objects, json_each(CASE WHEN is_object THEN {json_column} END) j
        QUALIFY row_number() OVER (PARTITION BY {key}, j.key ORDER BY j.id DESC) = 1)"""


_CALLS_CTE = f"""{build_json_members_cte("endpoint_calls", "call_id", "request_body")}, calls AS (
    SELECT call_id, content_type, accept_type, is_object,
           (47 - count(*) FILTER (name IN ({_FEATURE_NAMES})))::INT AS absent_count,
           (count(*) FILTER (name NOT IN ({_FEATURE_NAMES})))::INT AS extra_count,
           count(*) FILTER (number IS NULL AND type <> 'NULL') AS unreadable_count,
           {expand_template("if(bool_or(name = '@'), max(number) FILTER (name = '@'), 0) AS @", FEATURES)}
    FROM objects LEFT JOIN members USING (call_id) GROUP BY ALL)"""

PARSE_ENDPOINT_CALLS = f"""
WITH {_CALLS_CTE}
SELECT call_id,
       CASE WHEN content_type IS DISTINCT FROM 'application/json' THEN 'bad_content_type'
            WHEN NOT is_object THEN 'bad_json'
            WHEN absent_count + extra_count + unreadable_count > 0 THEN 'bad_features'
            ELSE 'accepted' END AS outcome,
       {expand_template("CASE WHEN outcome = 'accepted' THEN @ END AS @", FEATURES)}
FROM calls"""

ALIGN_CALL_FEATURES = f"""
WITH {_CALLS_CTE}
SELECT call_id, absent_count, extra_count, {", ".join(FEATURES)} FROM calls WHERE is_object"""

DECODE_REPLIES = f"""
WITH {build_json_members_cte("endpoint_replies", "reply_id", "reply_body")}, parts AS (
    SELECT o.reply_id, c.name IS NOT NULL AND p.name IS NOT NULL AS has_both,
           c.number AS class_index,
           [CASE WHEN p.name IS NULL THEN 0
                 WHEN json_type(json_extract(p.value, place)) IN {_NUMBER_TYPES}
                 THEN {finite_or_null("json_extract(p.value, place)")} END
            FOR place IN [0, 1, 2]] AS shares,
           is_object AND list_count(shares) = 3 AS usable
    FROM objects o
    LEFT JOIN members c ON c.reply_id = o.reply_id AND c.name = 'class_index'
    LEFT JOIN members p ON p.reply_id = o.reply_id AND p.name = 'probabilities')
SELECT reply_id, if(has_both, 'complete', 'partial') AS outcome,
       CASE class_index WHEN 1 THEN 'Standard' WHEN 2 THEN 'Good' ELSE 'Poor' END AS category,
       shares[1] AS p_poor, shares[2] AS p_standard, shares[3] AS p_good
FROM parts WHERE usable
UNION ALL BY NAME SELECT reply_id, 'failed' AS outcome FROM parts WHERE NOT usable"""

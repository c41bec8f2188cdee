"""Parse and build the scoring service's JSON requests and responses."""

from pyspark.sql import DataFrame

from scoremill.functions.codes import recode
from scoremill.functions.json_objects import (
    has_key,
    extract_array,
    extract_number,
    parse_json_objects,
    parse_numeric_objects,
    extract_string,
)
from scoremill.functions.numbers import finite_or_null
from scoremill.functions.sql import assign, literal, is_in, select
from scoremill.schema import CLASS_NAMES, FEATURES, PROBABILITY_COLUMNS, UNKNOWN

_JSON_CONTENT_TYPE = literal("application/json")
_PRESENT_FEATURE_COUNT = f"size(array_intersect(json_keys, {literal(FEATURES)}))"

# Response fields, derived from a prediction's ``predicted_class`` and ``probabilities``.
RESPONSE_FIELDS = {
    "class_index": "predicted_class",
    "credit_score_prediction": recode(
        "predicted_class", dict(enumerate(CLASS_NAMES)), UNKNOWN
    ),
    **{
        name: finite_or_null(f"get(probabilities, {i})")
        for i, name in enumerate(PROBABILITY_COLUMNS)
    },
}
RESPONSE_STRUCT = f"""struct(credit_score_prediction, class_index,
                      array({", ".join(PROBABILITY_COLUMNS)}) AS probabilities)"""


def parse_calls(calls: DataFrame, check_accept_type: bool = False) -> DataFrame:
    """Parse each call's ``call_id`` and features; set ``refusal`` and ``request_body`` if invalid.

    A valid call has a JSON content type, and its body is a single object whose keys are exactly
    the model's features and whose values are finite numbers or null.
    """
    with_json_body = assign(
        calls, json_body=f"IF(content_type = {_JSON_CONTENT_TYPE}, request_body, NULL)"
    )
    numeric_parsed = parse_numeric_objects(with_json_body, "json_body", FEATURES)
    fallback_input = assign(
        numeric_parsed, json_body="IF(numbers IS NULL, json_body, NULL)"
    )
    feature_exprs = {
        name: f"coalesce(numbers[{i}], {extract_number(f'json.{name}')})"
        for i, name in enumerate(FEATURES)
    }
    with_features = assign(
        parse_json_objects(fallback_input, "json_body", FEATURES), **feature_exprs
    )
    unparseable_values = ", ".join(
        f"IF({name} IS NULL, json.{name}, NULL)" for name in FEATURES
    )
    accepts_json = (
        f"accept_type <=> {_JSON_CONTENT_TYPE}" if check_accept_type else "true"
    )
    validated = assign(
        with_features,
        refusal=f"""CASE WHEN NOT content_type <=> {_JSON_CONTENT_TYPE} THEN 'bad_content_type'
                         WHEN numbers IS NOT NULL THEN IF({accepts_json}, NULL, 'bad_accept_type')
                         WHEN NOT is_object THEN 'bad_json'
                         WHEN size(json_keys) != {len(FEATURES)}
                              OR {_PRESENT_FEATURE_COUNT} != {len(FEATURES)}
                              OR coalesce({unparseable_values}) IS NOT NULL THEN 'bad_features'
                         WHEN NOT {accepts_json} THEN 'bad_accept_type' END""",
    )
    return select(
        validated,
        "call_id",
        "refusal",
        *FEATURES,
        request_body="nvl2(refusal, request_body, NULL)",
    )


def get_accepted_calls(parsed: DataFrame) -> DataFrame:
    """Return the ID and features of the parsed calls that passed validation."""
    return select(parsed.filter("refusal IS NULL"), "call_id", *FEATURES)


def get_rejected_calls(parsed: DataFrame) -> DataFrame:
    """Return the ID, body and ``outcome`` of the parsed calls that failed validation."""
    return select(
        parsed.filter("refusal IS NOT NULL"),
        "call_id",
        "request_body",
        outcome="refusal",
    )


def align_calls(calls: DataFrame) -> DataFrame:
    """Align JSON objects to the feature schema: set missing features to 0 and drop extra keys."""
    parsed = parse_json_objects(calls, "request_body", FEATURES).filter("is_object")
    feature_exprs = {
        name: f"IF(json.{name} IS NOT NULL OR {has_key(name)}, {extract_number(f'json.{name}')}, 0D)"
        for name in FEATURES
    }
    return select(
        assign(parsed, present=_PRESENT_FEATURE_COUNT),
        "call_id",
        absent_count=f"{len(FEATURES)} - present",
        extra_count="size(json_keys) - present",
        **feature_exprs,
    )


def build_responses(predictions: DataFrame, *keep_columns: str) -> DataFrame:
    """Return ``keep_columns``, the ``RESPONSE_FIELDS`` and the serialized ``response_json``."""
    responses = select(predictions, *keep_columns, **RESPONSE_FIELDS)
    return assign(responses, response_json=f"to_json({RESPONSE_STRUCT})")


def decode_replies(replies: DataFrame) -> DataFrame:
    """Parse replies as a client does, defaulting to the worst class if no valid one is given."""
    parsed = parse_json_objects(replies, "reply_body", ["class_index", "probabilities"])
    with_array = assign(parsed, listed=extract_array("json.probabilities"))
    with_probabilities = assign(
        with_array,
        **{
            p: extract_number(f"get(listed, {i})")
            for i, p in enumerate(PROBABILITY_COLUMNS)
        },
    )
    has_all_probabilities = " AND ".join(
        f"{name} IS NOT NULL" for name in PROBABILITY_COLUMNS
    )
    validated = assign(
        with_probabilities,
        usable=f"is_object AND ({has_all_probabilities} OR NOT {has_key('probabilities')})",
    )
    category = recode(
        extract_number("json.class_index"), dict(enumerate(CLASS_NAMES)), CLASS_NAMES[0]
    )
    return select(
        validated,
        "reply_id",
        outcome=f"""CASE WHEN NOT usable THEN 'failed'
                         WHEN {has_all_probabilities} AND {has_key("class_index")} THEN 'complete'
                         ELSE 'partial' END""",
        category=f"IF(usable, {category}, NULL)",
        **{
            name: f"IF(usable, coalesce({name}, 0D), NULL)"
            for name in PROBABILITY_COLUMNS
        },
    )


def extract_reply_categories(replies: DataFrame) -> DataFrame:
    """Return each reply's date and predicted category ('Unreadable' if not a JSON object)."""
    category = extract_string("json.credit_score_prediction")
    return select(
        parse_json_objects(replies, "reply_body", ["credit_score_prediction"]),
        "reply_id",
        reply_day="date(replied_at)",
        category=f"""CASE WHEN NOT is_object THEN 'Unreadable'
                          WHEN {is_in(category, CLASS_NAMES)} THEN {category}
                          ELSE {literal(UNKNOWN)} END""",
    )

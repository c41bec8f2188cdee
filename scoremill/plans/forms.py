"""Validate scoring form submissions and encode them as model features."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, Row

from scoremill.functions.codes import flag, recode, recode_by_substring
from scoremill.functions.sql import (
    aggregate,
    assign,
    literal,
    alias_expressions,
    is_in,
    select,
)
from scoremill.functions.text import replace_separators_with_underscores
from scoremill.operators.cells import unpivot_columns, lookup_by_column
from scoremill.operators.ranking import get_top_n_per_key
from scoremill.plans.features import MODEL_FEATURES
from scoremill.plans.records import PAYMENT_BEHAVIOUR_EXPRS, coalesce_unknown
from scoremill.schema import (
    FORM_FIELDS,
    FORM_LIST_FIELD,
    LOAN_FLAGS,
    NUMERIC_COLUMNS,
    UNKNOWN,
)

# The form spells some loan types differently, so treat spaces, hyphens and underscores as equal.
_TRAINING_ENCODING = MODEL_FEATURES | {
    "occ_unknown": flag(f"{coalesce_unknown('occupation')} = {literal(UNKNOWN)}"),
    **{
        name: flag(
            f"array_contains(loan_types, {replace_separators_with_underscores(literal(loan))})",
            "tinyint",
        )
        for name, loan in LOAN_FLAGS.items()
    },
}
# The form application's encodings, overriding those that differ from training.
_SERVING_ENCODING = MODEL_FEATURES | {
    "credit_mix": recode("credit_mix", {"Bad": 0, "Good": 2}, 1.0),
    "payment_of_min_amount": recode("payment_of_min_amount", {"No": 0, "Yes": 1}, 2.0),
    "spending_level": recode_by_substring(
        "payment_behaviour", {"High_spent": 1, "Low_spent": 0}, -1.0
    ),
    "payment_size": recode_by_substring(
        "payment_behaviour", {"Large": 2, "Medium": 1, "Small": 0}, -1.0
    ),
    **{
        name: flag(
            f"array_contains(type_of_loan, {literal(loan.replace('-', ' '))})",
            "tinyint",
        )
        for name, loan in LOAN_FLAGS.items()
    },
}
_MISMATCHED_FEATURES = [
    name
    for name in _SERVING_ENCODING
    if _SERVING_ENCODING[name] != _TRAINING_ENCODING[name]
]


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Keep one whole row per ``request_id``; ``dropDuplicates`` would aggregate every field."""
    return get_top_n_per_key(requests, ["request_id"], "request_id", 1)


class FormRules:
    """Form validation rules, loaded from a table with at most one row per field.

    The table has columns ``field_name``, ``min_value``, ``max_value`` and ``choices``; null means
    no constraint. The rules compile to one expression, so validation needs no join and also works
    on streaming DataFrames.
    """

    def __init__(self, fields: DataFrame):
        self._breaches = {
            f"{field}:missing": f"{field} IS NULL" for field in FORM_FIELDS
        }
        for rule in fields.filter(is_in("field_name", FORM_FIELDS)).collect():
            for violation_type, condition in _build_violation_checks(rule).items():
                self._breaches[f"{rule.field_name}:{violation_type}"] = condition

    def check(self, requests: DataFrame) -> DataFrame:
        """Add ``violations`` (the sorted names of failed rules) and ``is_valid`` to each request."""
        validated = assign(
            requests, violations=_matching_names_expr(sorted(self._breaches.items()))
        )
        return assign(validated, is_valid="size(violations) = 0")


def _matching_names_expr(conditions: Iterable[tuple[str, str]]) -> str:
    """Build a SQL array of the names whose conditions are true.

    Avoids ``array_compact`` because Spark would not generate code for the conditions inside it.
    """
    elements = ", ".join(
        f"IF({condition}, {literal(name)}, '')" for name, condition in conditions
    )
    return f"array_remove(array({elements}), '')"


def _build_violation_checks(rule: Row) -> dict[str, str]:
    field = rule.field_name
    if field in NUMERIC_COLUMNS:
        return {
            "too_low": f"{field} < {literal(rule.min_value)}",
            "too_high": f"{field} > {literal(rule.max_value)}",
        }
    if rule.choices is None:
        return {}
    choices = [choice for choice in rule.choices if choice is not None]
    if field == FORM_LIST_FIELD:
        return {
            "not_offered": f"exists({field}, entry -> {is_in('entry', choices)} IS NOT TRUE)"
        }
    return {"not_offered": f"{field} IS NOT NULL AND NOT {is_in(field, choices)}"}


def _add_derived_columns(requests: DataFrame) -> DataFrame:
    return assign(
        requests,
        **PAYMENT_BEHAVIOUR_EXPRS,
        loan_types=f"transform(type_of_loan, entry -> {replace_separators_with_underscores('entry')})",
        loan_count="coalesce(array_size(type_of_loan), 0)",
    )


def encode_with_training_codes(requests: DataFrame, *keep_columns: str) -> DataFrame:
    """Return ``keep_columns`` and the features, encoded as in model training."""
    return select(_add_derived_columns(requests), *keep_columns, **_TRAINING_ENCODING)


def encode_with_serving_codes(requests: DataFrame, *keep_columns: str) -> DataFrame:
    """Return ``keep_columns`` and the features, encoded as the form application sends them."""
    return select(_add_derived_columns(requests), *keep_columns, **_SERVING_ENCODING)


def compare_encodings(requests: DataFrame, *keep_columns: str) -> DataFrame:
    """Return both encodings as ``sent`` and ``trained`` structs, plus ``changed_features``."""
    mismatch_conditions = {
        name: f"NOT ({_SERVING_ENCODING[name]}) <=> ({_TRAINING_ENCODING[name]})"
        for name in _MISMATCHED_FEATURES
    }
    return select(
        _add_derived_columns(requests),
        *keep_columns,
        sent=f"struct({', '.join(alias_expressions(_SERVING_ENCODING))})",
        trained=f"struct({', '.join(alias_expressions(_TRAINING_ENCODING))})",
        changed_features=_matching_names_expr(mismatch_conditions.items()),
    )


def count_encoding_mismatches(requests: DataFrame) -> DataFrame:
    """Count requests with training-serving skew, by feature, serving value and training value."""
    pairs = [
        f"struct(double({_SERVING_ENCODING[name]}) AS sent, double({_TRAINING_ENCODING[name]}) AS trained)"
        for name in _MISMATCHED_FEATURES
    ]
    mismatches = select(
        unpivot_columns(_add_derived_columns(requests), pairs).filter(
            "value.sent != value.trained"
        ),
        feature_name=lookup_by_column(_MISMATCHED_FEATURES, "string"),
        sent_value="value.sent",
        trained_value="value.trained",
    )
    return aggregate(mismatches.groupBy(mismatches.columns), request_count="count(*)")

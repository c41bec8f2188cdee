"""Encode categorical columns as numeric model features.

Training and all scoring paths share ``MODEL_FEATURES`` to prevent training-serving skew.
"""

import string

from pyspark.sql import DataFrame

from scoremill.functions.codes import flag, build_ordinal_codes, recode
from scoremill.functions.sql import aggregate, assign, literal, is_in, select
from scoremill.functions.text import strip, replace_separators_with_underscores
from scoremill.operators.vocabulary import Vocabulary
from scoremill.plans.records import (
    LOAN_ENTRIES,
    PAYMENT_BEHAVIOUR_EXPRS,
    coalesce_unknown,
)
from scoremill.schema import (
    CLASS_NAMES,
    LABEL,
    LOAN_FLAGS,
    MONTHS,
    NUMERIC_FEATURES,
    OCCUPATION_FLAGS,
    UNKNOWN,
)
from scoremill.sources.tables import create_small_dataframe

# Ordinal encodings. The last argument is the default code for unmapped values.
CATEGORY_CODES = {
    "month_index": recode("month_name", build_ordinal_codes(MONTHS), 1.0),
    "credit_mix": recode("credit_mix", {"Bad": 0, "Standard": 2, "Good": 3}, 1.0),
    "payment_of_min_amount": recode(
        strip("payment_of_min_amount"), {"No": 0, "Yes": 1}, 0.5
    ),
    "spending_level": recode("spending_level", {"Low_spent": 0, "High_spent": 2}, 1.0),
    "payment_size": recode("payment_size", {"Small": 0, "Medium": 2, "Large": 3}, 1.0),
}
CLASS_INDEX_EXPR = recode(LABEL, build_ordinal_codes(CLASS_NAMES))
HAS_LABEL = f"({is_in(LABEL, CLASS_NAMES)} IS TRUE)"

_LOAN_COLUMN = f"concat('Loan_', {replace_separators_with_underscores('entry')})"
_OCCUPATION_COLUMN = "concat('Occ_', entry)"
_FLAGGED_LOANS = f"array_remove(loan_types, {literal(UNKNOWN)})"


def _loan_flag(loan_type: str) -> str:
    return flag(f"array_contains(loan_types, {literal(loan_type)})", "tinyint")


def _occupation_flag(occupation: str) -> str:
    return flag(f"occupation = {literal(occupation)}")


# SQL expressions that derive each feature from cleaned records, in model input order.
MODEL_FEATURES = {
    **{name: CATEGORY_CODES.get(name, f"double({name})") for name in NUMERIC_FEATURES},
    **{name: _loan_flag(loan_type) for name, loan_type in LOAN_FLAGS.items()},
    **{
        name: _occupation_flag(occupation)
        for name, occupation in OCCUPATION_FLAGS.items()
    },
}


def encode_categories(records: DataFrame) -> DataFrame:
    """Encode the ordinal columns and the label of the raw records."""
    with_payment_behaviour = assign(records, **PAYMENT_BEHAVIOUR_EXPRS)
    return select(
        with_payment_behaviour,
        "row_id",
        **CATEGORY_CODES,
        credit_score=CLASS_INDEX_EXPR,
    )


def extract_flag_sources(records: DataFrame) -> DataFrame:
    """Derive the cleaned ``occupation`` and ``loan_types`` columns from raw records."""
    return select(
        records,
        "row_id",
        occupation=coalesce_unknown("occupation"),
        loan_types=LOAN_ENTRIES,
    )


def learn_loan_types(rows: DataFrame) -> Vocabulary:
    """Fit a vocabulary on ``loan_types``, excluding 'Unknown'."""
    return Vocabulary.learn(rows, _FLAGGED_LOANS, _LOAN_COLUMN)


def learn_occupations(rows: DataFrame) -> Vocabulary:
    """Fit a vocabulary on ``occupation``. The first category is the baseline and has no flag."""
    return Vocabulary.learn(
        rows, "array(occupation)", _OCCUPATION_COLUMN, drop_first=True
    )


def multi_hot_encode_loans(rows: DataFrame, loan_vocab: Vocabulary) -> DataFrame:
    """Return each row's loan count and multi-hot encoded loan types."""
    with_loan_count = assign(rows, loan_count="size(loan_types)")
    encoded = loan_vocab.encode(with_loan_count, "loan_types", "row_id", "tinyint")
    return select(encoded, "row_id", "loan_count", "flags", "set_columns")


def one_hot_encode_occupations(
    rows: DataFrame, occupation_vocab: Vocabulary
) -> DataFrame:
    """One-hot encode each row's occupation as an array of flags."""
    encoded = occupation_vocab.encode(
        assign(rows, own="array(occupation)"), "own", "row_id", "int"
    )
    return select(
        encoded, "row_id", "occupation", "flags", set_column="get(set_columns, 0)"
    )


def with_flag_lists(
    cleaned: DataFrame, loan_vocab: Vocabulary, occupation_vocab: Vocabulary
) -> DataFrame:
    """Add ``loan_flags`` and ``occupation_flags``. Out-of-vocabulary values set no flags."""
    encoded_loans = loan_vocab.encode(cleaned, "loan_types", "row_id", "tinyint")
    with_loan_flags = select(
        encoded_loans, *cleaned.columns, loan_flags="flags", own="array(occupation)"
    )
    encoded = occupation_vocab.encode(with_loan_flags, "own", "row_id", "tinyint")
    return select(encoded, *cleaned.columns, "loan_flags", occupation_flags="flags")


def compare_with_fixed_flags(rows: DataFrame) -> DataFrame:
    """Compare flags derived from ``extract_flag_sources`` rows with the fixed scoring flags."""
    baseline = aggregate(rows, first="min(occupation)").first().first
    occupation_expr = f"nullif(occupation, {literal(baseline)})"
    names_expr = f"""concat(transform({_FLAGGED_LOANS}, entry -> {_LOAN_COLUMN}),
                       transform(array({occupation_expr}), entry -> {_OCCUPATION_COLUMN}))"""
    lowercase_expr = (
        f"translate(name, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    )
    observed_flags = select(
        rows,
        feature_name=f"explode_outer(array_distinct(transform({names_expr}, name -> {lowercase_expr})))",
        records="1L",
    ).dropna()
    fixed_names = [*LOAN_FLAGS, *OCCUPATION_FLAGS]
    fixed_flags = create_small_dataframe(
        rows.sparkSession,
        [(name, 0) for name in fixed_names],
        "feature_name string, records bigint",
    )
    return aggregate(
        observed_flags.union(fixed_flags).groupBy("feature_name"),
        found_in=f"""CASE WHEN sum(records) = 0 THEN 'list_only'
                          WHEN {is_in("feature_name", fixed_names)} THEN 'both'
                          ELSE 'data_only' END""",
        record_count="sum(records)",
    )

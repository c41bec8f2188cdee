"""Tests for validating and encoding form submissions."""

from scoremill.plans import forms
from scoremill.schema import (
    FORM_FIELDS,
    FORM_LIST_FIELD,
    FORM_TEXT_FIELDS,
    NUMERIC_COLUMNS,
)


def blank_requests(spark):
    """Build three requests with all form fields null, each appearing twice."""
    types = dict.fromkeys(FORM_TEXT_FIELDS, "string") | dict.fromkeys(
        NUMERIC_COLUMNS, "bigint"
    )
    types[FORM_LIST_FIELD] = "array<string>"
    null_columns = [f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in types.items()]
    return (
        spark.range(6)
        .selectExpr("id % 3 AS request_id", *null_columns)
        .localCheckpoint()
    )


def empty_rules(spark):
    return spark.range(0).selectExpr("string(id) AS field_name")


def test_violations_and_changed_features_avoid_interpreted_array_filter(spark, capsys):
    validated_df = forms.FormRules(empty_rules(spark)).check(blank_requests(spark))
    result_df = forms.compare_encodings(validated_df, "violations").select(
        "violations", "changed_features"
    )
    result_df.explain()
    assert "filter(array(" not in capsys.readouterr().out
    violations, changed = result_df.first()
    assert violations == sorted(f"{field}:missing" for field in FORM_FIELDS)
    assert changed == [
        "payment_of_min_amount",
        "spending_level",
        "payment_size",
        "occ_unknown",
    ]

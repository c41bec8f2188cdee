"""Tests for the schemas, keys and invariants of queries that have no SQL equivalent."""

import numpy as np
import pytest
from pyspark.sql.types import StructType
from scoremill.queries import scoring_sql
from scoremill.queries.catalog import QUERIES
from scoremill.schema import CLASS_NAMES, FEATURES
from tests.helpers import collect_by_key, run_sql

PROBABILITIES_SCHEMA = "p_poor double, p_standard double, p_good double"
PREDICTION_SCHEMA = (
    f"class_index int, credit_score_prediction string, {PROBABILITIES_SCHEMA}"
)
SCALED_FEATURES_SCHEMA = ", ".join(f"{name} double" for name in FEATURES)
CV_RANKING_SCHEMA = """fold_scores array<double>, mean_f1_macro double, std_f1_macro double, score_rank int,
    is_best boolean"""
MODEL_SELECTION_SCHEMA = """cv_f1_macro double, test_accuracy double, test_f1_macro double, train_rows bigint,
    test_rows bigint, is_best boolean"""


def types(ddl: str) -> dict[str, str]:
    return {
        field.name: field.dataType.simpleString() for field in StructType.fromDDL(ddl)
    }


def test_new_deliveries_match_cleaned_schema_plus_flags(spark, tiny_dir):
    deliveries_df = QUERIES["clean_new_deliveries"](spark, tiny_dir)
    flag_types = types("loan_flags array<tinyint>, occupation_flags array<tinyint>")
    cleaned_df = QUERIES["clean_credit_records"](spark, tiny_dir)
    assert dict(deliveries_df.dtypes) == dict(cleaned_df.dtypes) | flag_types
    assert (
        len(collect_by_key(deliveries_df, "row_id"))
        == QUERIES["ingest_credit_files"](spark, tiny_dir).count()
    )


def test_form_encoding_cost_lists_changed_features(spark, tiny_dir):
    predictions = collect_by_key(
        QUERIES["form_encoding_cost"](spark, tiny_dir), "request_id"
    )
    validated, sent, trained = (
        collect_by_key(run_sql(tiny_dir, getattr(scoring_sql, name)), "request_id")
        for name in (
            "VALIDATE_FORM_REQUESTS",
            "ENCODE_FORM_REQUESTS",
            "ENCODE_FORM_AS_TRAINED",
        )
    )
    assert predictions.keys() == {
        key for key in validated if validated[key]["is_valid"]
    }
    for key, row in predictions.items():
        assert row["changed_features"] == [
            f for f in FEATURES if sent[key][f] != trained[key][f]
        ]
        assert (
            row["changed_features"]
            or row["sent_probabilities"] == row["trained_probabilities"]
        )
        assert (
            row["shown_category"]
            == CLASS_NAMES[2 - np.argmax(row["sent_probabilities"])]
        )
        assert (
            row["right_category"]
            == CLASS_NAMES[np.argmax(row["trained_probabilities"])]
        )
    assert any(
        row["sent_class"] != row["trained_class"] for row in predictions.values()
    )

"""Tests for scoring API calls, forms and records with a saved model."""

import json
import shutil

import pytest

from scoremill.jobs import score
from scoremill.queries import runs
from scoremill.schema import PROBABILITY_COLUMNS
from scoremill.sources.tables import read_table
from tests.helpers import collect_rows, run_sql
from tests.test_forms import blank_requests, empty_rules


def assert_response_matches(row):
    assert json.loads(row["response_json"]) == {
        "credit_score_prediction": row["credit_score_prediction"],
        "class_index": row["class_index"],
        "probabilities": [row[name] for name in PROBABILITY_COLUMNS],
    }


def test_requests_are_deduplicated_without_aggregation(spark, capsys, monkeypatch):
    monkeypatch.setattr(score, "write_table", lambda df, *_: df)
    validated_df = score.validate_forms(
        blank_requests(spark), empty_rules(spark), "output"
    )
    validated_df.explain()
    assert "Aggregate" not in capsys.readouterr().out
    assert sorted(row.request_id for row in validated_df.collect()) == [0, 1, 2]


def test_logged_predictions_are_formatted_as_standard_json(spark, odd_dir):
    responses = collect_rows(runs.format_responses(spark, odd_dir))
    sql = "SELECT DISTINCT run_id, sample_id FROM run_predictions WHERE predicted_class NOTNULL"
    assert len(responses) == len(run_sql(odd_dir, sql))
    class_names = {
        row["class_index"]: row["credit_score_prediction"] for row in responses
    }
    assert class_names == {-1: "Unknown", 0: "Poor", 1: "Standard", 2: "Good"}
    for row in responses:
        assert_response_matches(row)

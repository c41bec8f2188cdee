"""Tests for Spark config overrides that are scoped to a running job."""

import pytest

from scoremill.jobs import score
from scoremill.session import CODEGEN_MAX_FIELDS_KEY, for_wide_tables


def uses_whole_stage_codegen(spark, capsys, num_columns):
    spark.range(3).selectExpr(
        *(f"id * {i} AS x{i}" for i in range(num_columns))
    ).explain()
    return "*(1) Project" in capsys.readouterr().out


def test_score_records_temporarily_limits_codegen_to_narrow_schemas(
    spark, capsys, monkeypatch
):
    codegen_used = []

    def check_codegen_and_fail(*_):
        codegen_used.extend(
            uses_whole_stage_codegen(spark, capsys, width) for width in (5, 47)
        )
        raise OSError("a failure made up for the test")

    monkeypatch.setattr(score.Scorer, "load", check_codegen_and_fail)
    with pytest.raises(OSError, match="made up"):
        score.score_records(spark.range(1), "model", "output")
    assert codegen_used == [True, False]
    assert uses_whole_stage_codegen(spark, capsys, 47)


def test_explicit_codegen_max_fields_is_not_overridden(spark):
    spark.conf.set(CODEGEN_MAX_FIELDS_KEY, 60)
    try:
        with for_wide_tables():
            assert spark.conf.get(CODEGEN_MAX_FIELDS_KEY) == "60"
        assert spark.conf.get(CODEGEN_MAX_FIELDS_KEY) == "60"
    finally:
        spark.conf.unset(CODEGEN_MAX_FIELDS_KEY)

"""End-to-end CLI tests in which downstream jobs read the output of upstream jobs."""

import json

import pytest

from scoremill.cli import main
from scoremill.schema import FEATURES
from scoremill.sources.tables import table_path
from tests.helpers import read_csv_rows


@pytest.fixture
def run(spark, capsys):
    def run_command(name, /, **options):
        main(
            [
                name,
                *(
                    f"--{key.replace('_', '-')}={value}"
                    for key, value in options.items()
                ),
            ]
        )
        return capsys.readouterr().out

    return run_command


def test_training_on_exported_csv_files(run, tiny_dir, tmp_path):
    run(
        "export-csv",
        sets=table_path(tiny_dir, "feature_rows"),
        folder=tmp_path / "sets",
    )
    paths = {"sets_path": tmp_path / "sets", "output_dir": tmp_path / "out"}
    run("train", **paths, grids=json.dumps({"forest": {"n_estimators": [20]}}), seed=7)
    run("evaluate", **paths, seed=7)
    trained_model_report, saved_model_report = (
        read_csv_rows(tmp_path / f"out/reports/evaluation_report_{name}")
        for name in ("forest", "saved_forest")
    )
    assert trained_model_report == saved_model_report


def test_payloads_list_every_feature_in_order(run, odd_dir, tmp_path):
    run(
        "form-payloads",
        requests=table_path(odd_dir, "form_requests"),
        output_dir=tmp_path,
    )
    text = "".join(file.read_text() for file in tmp_path.glob("payloads/*.json"))
    payloads = [json.loads(line)["payload"] for line in text.splitlines()]
    assert len(payloads) == 90
    assert {tuple(payload) for payload in payloads} == {FEATURES}


def test_fold_reports_have_five_rows_per_run(run, tiny_dir, tmp_path):
    run(
        "fold-reports",
        predictions=table_path(tiny_dir, "run_predictions"),
        output_dir=tmp_path,
    )
    assert {
        len(read_csv_rows(report_dir))
        for report_dir in tmp_path.glob("cv_reports/run_id=*")
    } == {5}


def test_stream_terminates_after_processing_available_data(run, tiny_dir, tmp_path):
    source = table_path(tiny_dir, "credit_file_lines")
    assert "quarantined_lines" in run(
        "stream-lines", source=source, output_dir=tmp_path
    )


def test_queries_are_resolved_by_name(run, tiny_dir):
    assert "class_share" in run("query", name="class_weights", data_dir=tiny_dir)
    with pytest.raises(ValueError, match="choose from .*class_weights"):
        run("query", name="weights", data_dir=tiny_dir)

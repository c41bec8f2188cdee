"""Command-line interface with one subcommand per job and options derived from its signature."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from scoremill.jobs import (
    audit,
    clean,
    evaluate,
    explore,
    full_run,
    ingest,
    prepare,
    run_reports,
    score,
    track,
    train,
)
from scoremill.queries.catalog import run_query
from scoremill.session import start_session
from scoremill.sources.scratch import removing_staged
from scoremill.sources.tables import read_records
from scoremill.sources.training_sets import export_csv
from scoremill.streaming import records, service
from scoremill.streaming.runner import StreamConfig

COMMANDS = {
    "ingest": ingest.ingest_folder,
    "list-lines": ingest.list_lines,
    "merge": ingest.merge_deliveries,
    "export-merged": ingest.export_merged,
    "explore": explore.explore,
    "clean": clean.clean_records,
    "clean-deliveries": clean.clean_deliveries,
    "prepare": prepare.prepare_training_data,
    "export-csv": export_csv,
    "tune": train.tune_and_refit,
    "train": train.train_and_select,
    "train-learned": train.train_on_learned_flags,
    "track": track.track_run,
    "evaluate": evaluate.evaluate_saved_model,
    "run": full_run.raw_to_model,
    "test-cases": audit.pick_test_cases,
    "form-cost": audit.compare_form_encodings,
    "log-runs": run_reports.log_runs,
    "fold-reports": run_reports.write_fold_reports,
    "format-responses": run_reports.write_responses,
    "form-payloads": score.write_payloads,
    "check-calls": score.check_calls,
    "validate-forms": score.validate_forms,
    "score-forms": score.score_forms,
    "score-calls": score.score_calls,
    "score-records": score.score_records,
    "stream-lines": records.ingest_lines,
    "stream-customers": records.track_customers,
    "stream-forms": service.validate_requests,
    "stream-calls": service.score_calls,
    "stream-replies": service.watch_replies,
    "query": run_query,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job selected on the command line and show the first rows of its result."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("scoremill").setLevel(logging.INFO)
    spark = start_session()
    job = COMMANDS[args.command]
    with removing_staged():
        result = job(
            *(_value(spark, parameter, args) for parameter in _get_parameters(job))
        )
        if result is not None:
            result.show()


def _get_parameters(job: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "scoremill", description="Credit scoring jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in COMMANDS.items():
        doc = inspect.getdoc(job).replace("``", "'")
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        for parameter in _get_parameters(job):
            _add_option(subparser, parameter)
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    param_type = parameter.annotation
    if param_type is StreamConfig:
        parser.add_argument(
            "--source", required=True, help="where Parquet files arrive"
        )
        parser.add_argument("--output-dir", required=True)
        parser.add_argument(
            "--every", help="keep running at this interval, such as '1 minute'"
        )
        parser.add_argument(
            "--remember-for", help="forget message ids after, say, '30 days'"
        )
    elif param_type is DataFrame:
        parser.add_argument(flag, required=True, help="the path of a Parquet table")
    elif param_type in (str, str | None):
        is_required = parameter.default is parameter.empty
        parser.add_argument(flag, required=is_required, default=parameter.default)
    elif param_type is bool:
        parser.add_argument(flag, action="store_true")
    elif param_type is not SparkSession:
        help_text = f"default: {json.dumps(parameter.default)}"
        parser.add_argument(
            flag, type=json.loads, default=parameter.default, help=help_text
        )


def _value(
    spark: SparkSession, parameter: inspect.Parameter, args: argparse.Namespace
) -> object:
    if parameter.annotation is SparkSession:
        return spark
    if parameter.annotation is StreamConfig:
        stream_options = {"every": args.every, "remember_for": args.remember_for}
        return StreamConfig(spark, args.source, args.output_dir, **stream_options)
    value = getattr(args, parameter.name)
    if parameter.annotation is not DataFrame:
        return value
    return (
        read_records(spark, value)
        if parameter.name == "records"
        else spark.read.parquet(value)
    )

"""Streaming jobs for the scoring service, whose messages may be redelivered after any delay."""

from pyspark.sql import DataFrame

from scoremill.functions.sql import aggregate, assign, select
from scoremill.jobs.score import score_requests, union_outcomes
from scoremill.models.scorer import Scorer
from scoremill.plans import messages
from scoremill.plans.forms import FormRules
from scoremill.session import for_wide_tables
from scoremill.sources.batches import BatchTable, KeyedTable
from scoremill.streaming.runner import (
    CALLS_SCHEMA,
    REPLIES_SCHEMA,
    REQUESTS_SCHEMA,
    StreamConfig,
)

_RESPONSES_SCHEMA = """call_id bigint, response struct<credit_score_prediction: string, class_index: int,
                                                probabilities: array<double>>"""


@for_wide_tables()
def score_calls(stream: StreamConfig, model_dir: str) -> DataFrame:
    """Deduplicate and score calls, writing JSON lines to ``responses`` and rejects to ``refused``.

    Returns the outcome of every call processed so far.
    """
    scorer = Scorer.load(stream.spark, model_dir)
    responses_table = BatchTable(
        stream.spark, f"{stream.output_dir}/responses", "json", _RESPONSES_SCHEMA
    )
    rejected_table = BatchTable(stream.spark, f"{stream.output_dir}/refused")

    def write_batch(parsed_df: DataFrame, batch_id: int) -> None:
        scored_df = score_requests(parsed_df, scorer)
        responses_table.write(
            select(scored_df, "call_id", response=messages.RESPONSE_STRUCT), batch_id
        )
        rejected_table.write(messages.get_rejected_calls(parsed_df), batch_id)

    calls_df = stream.read_once(CALLS_SCHEMA, "call_id")
    stream.run(messages.parse_calls(calls_df, check_accept_type=True), write_batch)
    responses_df = responses_table.read().selectExpr(
        "call_id", "response.class_index AS predicted_class", "response.probabilities"
    )
    return union_outcomes(
        select(responses_df, "call_id", **messages.RESPONSE_FIELDS),
        rejected_table.read(),
        "call_id",
        "scored",
    )


def validate_requests(stream: StreamConfig, fields: DataFrame) -> DataFrame:
    """Append deduplicated requests to ``accepted`` or ``rejected`` and return the daily counts."""
    accepted_table, rejected_table, counts_table = (
        BatchTable(stream.spark, f"{stream.output_dir}/{name}")
        for name in ("accepted", "rejected", "daily_counts")
    )

    def write_batch(validated_df: DataFrame, batch_id: int) -> None:
        accepted_table.write(
            validated_df.filter("is_valid").drop("is_valid", "violations"), batch_id
        )
        rejected_table.write(
            validated_df.filter("NOT is_valid").drop("is_valid"), batch_id
        )
        daily_counts_df = aggregate(
            assign(validated_df, request_day="date(submitted_at)").groupBy(
                "request_day"
            ),
            accepted_count="count_if(is_valid)",
            rejected_count="count_if(NOT is_valid)",
        )
        counts_table.write(daily_counts_df, batch_id)

    stream.run(
        FormRules(fields).check(stream.read_once(REQUESTS_SCHEMA, "request_id")),
        write_batch,
    )
    return counts_table.totals("request_day")


def watch_replies(stream: StreamConfig) -> DataFrame:
    """Upsert reply counts by day and category into ``daily_counts``; return them with daily shares."""
    keys = ["reply_day", "category"]
    counts_table = KeyedTable(stream.spark, f"{stream.output_dir}/daily_counts", keys)
    replies_df = messages.extract_reply_categories(
        stream.read_once(REPLIES_SCHEMA, "reply_id")
    )
    stream.run(
        aggregate(replies_df.groupBy(keys), reply_count="count(*)"), counts_table.write
    )
    day_share_expr = "reply_count / sum(reply_count) OVER (PARTITION BY reply_day)"
    return assign(counts_table.read(), day_share=day_share_expr)

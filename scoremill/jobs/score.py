"""Validation and scoring jobs for service calls, form submissions and raw records."""

from pyspark.sql import DataFrame

from scoremill.functions.sql import assign, literal, select
from scoremill.models.scorer import Scorer
from scoremill.models.training import predict
from scoremill.plans import forms, messages
from scoremill.plans.cleaning import clean
from scoremill.plans.features import HAS_LABEL, MODEL_FEATURES
from scoremill.plans.learned_flags import LearnedFlags, standardise
from scoremill.schema import FEATURES, LABEL
from scoremill.session import for_wide_tables
from scoremill.sources.scratch import removing_staged, stage_as_parquet
from scoremill.sources.tables import write_table, write_tables


def check_calls(calls: DataFrame, output_dir: str) -> DataFrame:
    """Parse JSON calls, write invalid calls to ``refused``, and return outcomes and features."""
    parsed = stage_as_parquet(
        messages.parse_calls(calls.dropDuplicates(["call_id"])), "calls"
    )
    refused = write_table(messages.get_rejected_calls(parsed), f"{output_dir}/refused")
    return union_outcomes(
        messages.get_accepted_calls(parsed), refused, "call_id", "accepted"
    )


@removing_staged()
@for_wide_tables()
def score_calls(calls: DataFrame, model_dir: str, output_dir: str) -> DataFrame:
    """Score deduplicated JSON calls, write ``responses`` and ``refused``, and return outcomes."""
    scorer = Scorer.load(calls.sparkSession, model_dir)
    deduplicated = calls.dropDuplicates(["call_id"])
    parsed = stage_as_parquet(
        messages.parse_calls(deduplicated, check_accept_type=True), "calls"
    )
    responses, refused = write_tables(
        output_dir,
        responses=score_requests(parsed, scorer),
        refused=messages.get_rejected_calls(parsed),
    )
    return union_outcomes(responses, refused, "call_id", "scored")


def validate_forms(
    requests: DataFrame, fields: DataFrame, output_dir: str
) -> DataFrame:
    """Validate deduplicated form requests and write them to ``requests`` with their violations.

    The table is partitioned by ``verdict`` (accepted or rejected).
    """
    validated = forms.FormRules(fields).check(forms.deduplicate_requests(requests))
    verdict = "IF(is_valid, 'accepted', 'rejected')"
    return write_table(
        assign(validated, verdict=verdict), f"{output_dir}/requests", ["verdict"]
    )


def write_payloads(requests: DataFrame, output_dir: str) -> DataFrame:
    """Encode requests as the form application does and write ``features`` and JSON ``payloads``."""
    encoded = forms.encode_with_serving_codes(
        forms.deduplicate_requests(requests), "request_id"
    )
    features = write_table(encoded, f"{output_dir}/features")
    payloads = select(features, "request_id", payload=f"struct({', '.join(FEATURES)})")
    payloads.write.json(
        f"{output_dir}/payloads", mode="overwrite", ignoreNullFields=False
    )
    return features


@for_wide_tables()
def score_forms(
    requests: DataFrame, fields: DataFrame, model_dir: str, output_dir: str
) -> DataFrame:
    """Validate the requests, write ``scores`` for the valid ones, and return all outcomes."""
    scorer = Scorer.load(requests.sparkSession, model_dir)
    validated = validate_forms(requests, fields, output_dir)
    encoded = forms.encode_with_training_codes(
        validated.filter("verdict = 'accepted'"), "request_id"
    )
    responses = select(scorer.score(encoded), "request_id", **messages.RESPONSE_FIELDS)
    scores = write_table(
        responses.withColumnRenamed("credit_score_prediction", "category"),
        f"{output_dir}/scores",
    )
    rejected = assign(validated.filter("verdict = 'rejected'"), outcome="verdict")
    return union_outcomes(scores, rejected, "request_id", "scored")


@removing_staged()
@for_wide_tables()
def score_records(records: DataFrame, model_dir: str, output_dir: str) -> DataFrame:
    """Clean and classify all raw records, labelled or not, and write the ``scores`` table.

    Models trained on learned flags use the vocabularies saved in ``model_dir``.
    """
    scorer = Scorer.load(records.sparkSession, model_dir)
    cleaned = clean(records, keep=["customer_id"]).cleaned
    labelled = assign(cleaned, known_score=f"IF({HAS_LABEL}, {LABEL}, NULL)")
    passthrough_columns = "row_id", "customer_id", "known_score"
    if scorer.model.binning.array_column:
        encoded = LearnedFlags.load(records.sparkSession, model_dir).encode(
            labelled, *passthrough_columns[1:]
        )
        predictions = predict(scorer.model, standardise(encoded, scorer.scaler))
    else:
        predictions = scorer.score(
            select(labelled, *passthrough_columns, **MODEL_FEATURES)
        )
    return write_table(
        select(predictions, *passthrough_columns, **messages.RESPONSE_FIELDS),
        f"{output_dir}/scores",
    )


def score_requests(parsed_calls: DataFrame, scorer: Scorer) -> DataFrame:
    """Score the accepted calls and return their responses."""
    return messages.build_responses(
        scorer.score(messages.get_accepted_calls(parsed_calls)), "call_id"
    )


def union_outcomes(
    accepted: DataFrame, refused: DataFrame, key: str, success_outcome: str
) -> DataFrame:
    """Union both inputs, returning ``key``, ``outcome`` and the other columns of ``accepted``."""
    fields = {column: column for column in accepted.columns if column != key}
    return select(
        accepted, key, outcome=literal(success_outcome), **fields
    ).unionByName(refused.select(key, "outcome"), allowMissingColumns=True)

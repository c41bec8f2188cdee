"""Audit a saved model: select test cases and measure the impact of the form's feature encoding."""

from pyspark.sql import DataFrame

from scoremill.functions.numbers import finite_or_null
from scoremill.functions.sql import aggregate, literal, alias_expressions, is_in, select
from scoremill.models.scorer import Scorer
from scoremill.operators.metrics import summarize_correct_predictions
from scoremill.plans import forms
from scoremill.schema import (
    CLASS_NAMES,
    CLASS_INDICES,
    FEATURES,
    LABEL,
    NUMERIC_FEATURES,
)
from scoremill.session import for_wide_tables
from scoremill.sources.scratch import removing_staged, stage_as_parquet
from scoremill.sources.tables import create_small_dataframe, write_table, write_tables


@removing_staged()
def pick_test_cases(
    sets: DataFrame, model_dir: str, output_dir: str, cases: int = 3
) -> DataFrame:
    """Score the unscaled test split with a saved model and write ``predictions`` with features.

    The first correctly predicted rows of each class get a ``case_no`` and are also written to
    ``test_cases``. The number of correct predictions per class is written to ``correct_counts``.
    """
    spark = sets.sparkSession
    scorer = Scorer.load(sets.sparkSession, model_dir)
    display_features = alias_expressions(
        {
            name: finite_or_null(name) if name in NUMERIC_FEATURES else name
            for name in FEATURES
        }
    )
    test_df = sets.filter(f"split_name = 'test' AND {is_in(LABEL, CLASS_INDICES)}")
    display_features = f"struct({', '.join(display_features)})"
    test_df = select(
        test_df, "example_id", *FEATURES, true_class=LABEL, shown=display_features
    )
    scored_df = stage_as_parquet(scorer.score(test_df), "test-predictions")
    correct_counts = dict.fromkeys(CLASS_INDICES, 0)
    case_ids = dict.fromkeys(CLASS_INDICES, ())
    for row in summarize_correct_predictions(
        scored_df, [], "example_id", cases
    ).collect():
        correct_counts[row.true_class], case_ids[row.true_class] = (
            row.correct_count,
            row.first_samples,
        )
    case_ids_expr = (
        f"CAST({literal(case_ids.values())} AS array<array<bigint>>)[true_class]"
    )
    annotated_df = scored_df.selectExpr(
        *("example_id", "true_class", "predicted_class"),
        "true_class = predicted_class AS is_correct",
        f"bigint({literal(correct_counts.values())}[true_class]) AS correct_count",
        f"nullif(int(array_position({case_ids_expr}, example_id)), 0) AS case_no",
        "shown.*",
    )
    predictions, *_ = write_tables(
        output_dir,
        predictions=annotated_df,
        test_cases=annotated_df.filter("case_no IS NOT NULL"),
        correct_counts=create_small_dataframe(
            spark, correct_counts.items(), "true_class int, correct_count bigint"
        ),
    )
    return predictions


@for_wide_tables()
def compare_form_encodings(
    requests: DataFrame, fields: DataFrame, model_dir: str, output_dir: str
) -> DataFrame:
    """Score valid requests with both the form and training encodings, and write ``ratings``.

    The form application uses its own category codes and decodes the classes in reverse order.
    ``class_changes`` and ``category_changes`` count the requests for each pair of outcomes.
    """
    scorer = Scorer.load(requests.sparkSession, model_dir)
    valid_df = (
        forms.FormRules(fields)
        .check(forms.deduplicate_requests(requests))
        .filter("is_valid")
    )
    df = forms.compare_encodings(valid_df, "request_id")
    for encoding in ("sent", "trained"):
        renames = {
            "predicted_class": f"{encoding}_class",
            "probabilities": f"{encoding}_probabilities",
        }
        df = scorer.score(
            df.selectExpr("*", f"{encoding}.*").drop(encoding)
        ).withColumnsRenamed(renames)
    ratings = select(
        df,
        *("request_id", "changed_features", "sent_class", "trained_class"),
        *("sent_probabilities", "trained_probabilities"),
        shown_category=f"{literal(CLASS_NAMES[::-1])}[sent_class]",
        right_category=f"{literal(CLASS_NAMES)}[trained_class]",
    )
    ratings = write_table(ratings, f"{output_dir}/ratings")

    def count_requests_by(*keys: str) -> DataFrame:
        return aggregate(ratings.groupBy(*keys), request_count="count(*)")

    write_tables(
        output_dir,
        class_changes=count_requests_by("sent_class", "trained_class"),
        category_changes=count_requests_by("shown_category", "right_category"),
    )
    return ratings

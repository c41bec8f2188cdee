"""Classification metrics, computed for many models and folds at once.

One aggregation reduces the predictions to confusion counts, from which every metric is derived.
``keys`` names the grouping columns. A group's classes are those that occur in it as either a true
or a predicted label, and 0/0 is treated as 0.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from scoremill.functions.sql import aggregate, assign, literal, select
from scoremill.operators.ranking import get_top_n_per_key

# The five summary metrics, keyed by their display names in reports.
METRICS = {
    "Accuracy": "accuracy",
    "Precision (Macro)": "precision_macro",
    "Recall (Macro)": "recall_macro",
    "F1 Macro": "f1_macro",
    "F1 Micro": "f1_micro",
}
_CLASS_SCORES = ("precision_score", "recall_score", "f1_score")


def confusion_counts(predictions_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``row_count`` of each observed ``true_class`` and ``predicted_class`` pair."""
    valid_df = predictions_df.filter(
        "true_class IS NOT NULL AND predicted_class IS NOT NULL"
    )
    return aggregate(
        valid_df.groupBy(*keys, "true_class", "predicted_class"), row_count="count(*)"
    )


def class_scores(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute precision, recall, F1 and support for each ``class_no``."""
    stacked_df = counts_df.selectExpr(
        *keys,
        """stack(2, true_class, row_count, 0L, IF(true_class = predicted_class, row_count, 0L),
                    predicted_class, 0L, row_count, 0L) AS (class_no, support, predicted, hits)""",
    )
    totals_df = aggregate(
        stacked_df.groupBy(*keys, "class_no"),
        support="sum(support)",
        predicted="sum(predicted)",
        hits="sum(hits)",
    )
    return assign(
        totals_df,
        precision_score="coalesce(try_divide(hits, predicted), 0D)",
        recall_score="coalesce(try_divide(hits, support), 0D)",
        f1_score="2 * hits / (support + predicted)",
    )


def overall_scores(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``row_count`` and the five ``METRICS`` for each group."""
    return aggregate(
        class_scores(counts_df, keys).groupBy(*keys),
        row_count="sum(support)",
        accuracy="sum(hits) / sum(support)",
        precision_macro="avg(precision_score)",
        recall_macro="avg(recall_score)",
        f1_macro="avg(f1_score)",
        f1_micro="sum(hits) / sum(support)",
    )


def scores_by_metric(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the summary metrics in long format, with one ``score`` per group and ``metric``."""
    stack_args = ", ".join(
        f"{literal(name)}, {column}" for name, column in METRICS.items()
    )
    return overall_scores(counts_df, keys).selectExpr(
        *keys, f"stack({len(METRICS)}, {stack_args}) AS (metric, score)"
    )


def summarize_folds(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each metric's unweighted mean and population standard deviation over ``fold_no``."""
    return aggregate(
        scores_by_metric(counts_df, [*keys, "fold_no"]).groupBy(*keys, "metric"),
        fold_count="int(count(*))",
        cv_mean="avg(score)",
        cv_std="stddev_pop(score)",
    )


def classification_report(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one ``report_line`` per class, plus 'accuracy', 'macro avg' and 'weighted avg'."""
    score_columns = ", ".join(_CLASS_SCORES)
    # Every line is a weighted mean over classes; accuracy is recall weighted by support.
    weighted_df = class_scores(counts_df, keys).selectExpr(
        *keys,
        "support",
        f"""stack(4, string(class_no), 1L, {score_columns},
                     'macro avg', 1L, {score_columns},
                     'weighted avg', support, {score_columns},
                     'accuracy', support, NULL, NULL, recall_score)
            AS (report_line, weight, {score_columns})""",
    )
    mean_aggs = {
        score: f"sum({score} * weight) / sum(weight)" for score in _CLASS_SCORES
    }
    return aggregate(
        weighted_df.groupBy(*keys, "report_line"), **mean_aggs, support="sum(support)"
    )


def confusion_matrix(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pad the confusion counts with zeros to form a dense k * k matrix for k classes."""
    classes_df = select(
        counts_df, *keys, class_no="explode(array(true_class, predicted_class))"
    )
    class_sets_df = aggregate(
        classes_df.groupBy(*keys), classes="collect_set(class_no)"
    )
    true_classes_df = assign(class_sets_df, true_class="explode(classes)")
    grid_df = select(
        true_classes_df,
        *keys,
        "true_class",
        predicted_class="explode(classes)",
        row_count="0L",
    )
    padded_df = counts_df.unionByName(grid_df)
    return aggregate(
        padded_df.groupBy(*keys, "true_class", "predicted_class"),
        row_count="sum(row_count)",
    )


def summarize_correct_predictions(
    predictions_df: DataFrame, keys: Sequence[str], order: str, max_examples: int = 3
) -> DataFrame:
    """Return the row count, correct prediction count and first correct examples per true class."""
    group_keys = [*keys, "true_class"]
    is_correct = "true_class = predicted_class"
    totals_df = aggregate(
        confusion_counts(predictions_df, keys).groupBy(group_keys),
        row_count="sum(row_count)",
        correct_count=f"sum(IF({is_correct}, row_count, 0))",
    )
    first_correct_df = get_top_n_per_key(
        predictions_df.filter(is_correct), group_keys, order, max_examples
    )
    examples_df = aggregate(
        first_correct_df.groupBy(group_keys),
        first_samples=f"sort_array(collect_list({order}))",
    )
    joined_df = totals_df.join(examples_df, group_keys, "left")
    return assign(joined_df, first_samples="coalesce(first_samples, array())")

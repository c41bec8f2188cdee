"""DuckDB SQL equivalents of the queries on logged model runs."""

_SCORED_CTE = """counted AS (
    SELECT DISTINCT run_id, sample_id, coalesce(fold_no::VARCHAR, 'test') AS part,
           true_class, predicted_class
    FROM run_predictions WHERE true_class IS NOT NULL AND predicted_class IS NOT NULL
), classes AS (
    SELECT DISTINCT run_id, part, unnest([true_class, predicted_class]) AS class_no FROM counted
), per_class AS (
    SELECT run_id, part, class_no, count(*) FILTER (true_class = class_no) AS support,
           count(*) FILTER (predicted_class = class_no) AS claimed,
           count(*) FILTER (true_class = class_no AND predicted_class = class_no) AS hits,
           if(claimed = 0, 0, hits / claimed) AS precision_score,
           if(support = 0, 0, hits / support) AS recall_score,
           2 * hits / (support + claimed) AS f1_score
    FROM classes JOIN counted USING (run_id, part) GROUP BY run_id, part, class_no
), per_part AS (
    SELECT run_id, part, sum(support)::BIGINT AS row_count, sum(hits) / sum(support) AS accuracy,
           avg(precision_score) AS precision_macro, avg(recall_score) AS recall_macro,
           avg(f1_score) AS f1_macro, 2 * sum(hits) / sum(support + claimed) AS f1_micro
    FROM per_class GROUP BY ALL
), per_run AS (
    SELECT model_runs.*, (count(*) FILTER (part <> 'test'))::INT AS fold_count,
           avg(accuracy) FILTER (part = 'test') AS test_accuracy,
           avg(f1_macro) FILTER (part = 'test') AS test_f1_macro,
           avg(accuracy) FILTER (part <> 'test') AS cv_mean_accuracy,
           avg(f1_macro) FILTER (part <> 'test') AS cv_mean_f1_macro
    FROM model_runs LEFT JOIN per_part USING (run_id) GROUP BY ALL
), holdout AS (SELECT * FROM counted WHERE part = 'test')"""

HOLDOUT_METRICS = (
    f"WITH {_SCORED_CTE} SELECT * EXCLUDE (part) FROM per_part WHERE part = 'test'"
)

CLASSIFICATION_REPORT = f"""
WITH {_SCORED_CTE}, tested AS (SELECT * FROM per_class WHERE part = 'test')
SELECT run_id, class_no::VARCHAR AS report_line, precision_score, recall_score, f1_score, support
FROM tested
UNION ALL SELECT run_id, 'macro avg', precision_macro, recall_macro, f1_macro, row_count
FROM per_part WHERE part = 'test'
UNION ALL SELECT run_id, 'accuracy', NULL, NULL, accuracy, row_count
FROM per_part WHERE part = 'test'
UNION ALL SELECT run_id, 'weighted avg', weighted_avg(precision_score, support),
    weighted_avg(recall_score, support), weighted_avg(f1_score, support), sum(support)::BIGINT
FROM tested GROUP BY run_id"""

CONFUSION_MATRIX = f"""
WITH {_SCORED_CTE}, grid AS (
    SELECT run_id, a.class_no AS true_class, b.class_no AS predicted_class
    FROM classes a JOIN classes b USING (run_id, part) WHERE part = 'test')
SELECT grid.*, count(sample_id) AS row_count
FROM grid LEFT JOIN holdout USING (run_id, true_class, predicted_class) GROUP BY ALL"""

CV_REPORT = f"""
WITH {_SCORED_CTE}, scores AS (
    SELECT run_id,
           unnest(['Accuracy', 'Precision (Macro)', 'Recall (Macro)', 'F1 Macro', 'F1 Micro'])
               AS metric,
           unnest([accuracy, precision_macro, recall_macro, f1_macro, f1_micro]) AS score
    FROM per_part WHERE part <> 'test')
SELECT run_id, metric, count(*)::INT AS fold_count,
       avg(score) AS cv_mean, stddev_pop(score) AS cv_std
FROM scores GROUP BY ALL"""

CORRECT_EXAMPLES_PER_CLASS = f"""
WITH {_SCORED_CTE}
SELECT run_id, true_class, count(*) AS row_count,
       count(*) FILTER (true_class = predicted_class) AS correct_count,
       coalesce(min(sample_id, 3) FILTER (true_class = predicted_class), []) AS first_samples
FROM holdout GROUP BY ALL"""

LENDING_RISK_ERRORS = f"""
WITH {_SCORED_CTE}
SELECT run_id, model_type, count(*) FILTER (true_class = 0) AS poor_rows,
       count(*) FILTER (true_class = 0 AND predicted_class = 1) AS poor_as_standard,
       count(*) FILTER (true_class = 0 AND predicted_class = 2) AS poor_as_good,
       (poor_as_standard + poor_as_good) / nullif(poor_rows, 0) AS risky_share,
       count(*) FILTER (true_class = 2) AS good_rows,
       count(*) FILTER (true_class = 2 AND predicted_class = 2) AS good_found,
       good_found / nullif(good_rows, 0) AS good_recall
FROM model_runs LEFT JOIN holdout USING (run_id) GROUP BY run_id, model_type"""

RANK_TUNING_RUNS = f"""
WITH {_SCORED_CTE}
SELECT run_id, experiment_id, model_type, fold_count, cv_mean_f1_macro AS cv_f1_macro,
       (CASE WHEN fold_count > 0 THEN rank() OVER rivals END)::INT AS score_rank,
       coalesce(score_rank = 1 AND run_id = min(run_id) OVER rivals, false) AS is_best
FROM per_run
WINDOW rivals AS (
    PARTITION BY experiment_id, model_type ORDER BY round(cv_mean_f1_macro, 9) DESC)"""

SELECT_BEST_MODEL = f"""
WITH {_SCORED_CTE}, entrants AS (
    SELECT DISTINCT experiment_id, unnest(['forest', 'boost_a', 'boost_b']) AS model_type,
           unnest([1, 2, 3]) AS place
    FROM model_runs
), leaders AS (
    SELECT entrants.*, coalesce(max(cv_mean_f1_macro), -1) AS score,
           first(run_id ORDER BY round(cv_mean_f1_macro, 9) DESC, run_id)
               FILTER (fold_count > 0) AS run
    FROM entrants LEFT JOIN per_run USING (experiment_id, model_type) GROUP BY ALL)
SELECT experiment_id, max(score) FILTER (place = 1) OVER rivals AS forest_score,
       max(score) FILTER (place = 2) OVER rivals AS boost_a_score,
       max(score) FILTER (place = 3) OVER rivals AS boost_b_score,
       model_type AS best_model_type, score AS best_score, run AS best_run_id
FROM leaders WINDOW rivals AS (PARTITION BY experiment_id)
QUALIFY row_number() OVER (rivals ORDER BY round(score, 9) DESC, place) = 1"""

LOG_RUN_METRICS = f"""
WITH {_SCORED_CTE}
SELECT run_id, if(regexp_matches(entry_name, '^(test|cv)_'), 'metric', 'param') AS entry_kind,
       entry_name, entry_value, NULL::VARCHAR AS entry_text
FROM per_run UNPIVOT (entry_value FOR entry_name IN (
    n_estimators, max_depth, learning_rate, min_samples_split,
    test_accuracy, test_f1_macro, cv_mean_accuracy, cv_mean_f1_macro))
UNION ALL SELECT run_id, 'param', 'class_weight', NULL, class_weight
FROM model_runs WHERE class_weight IS NOT NULL"""

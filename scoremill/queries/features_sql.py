"""DuckDB SQL equivalents of the encoding, splitting and scaling queries."""

from scoremill.queries.shared_sql import (
    CATEGORY_CODES,
    LOAN_ENTRIES,
    OCCUPATION_EXPR,
    expand_template,
    finite_or_null,
    union_all,
)
from scoremill.schema import FEATURES, LOAN_FLAGS, OCCUPATION_FLAGS

_NORMALIZED_CTE = f"""tidy AS (
    SELECT row_id, {OCCUPATION_EXPR} AS occupation, {LOAN_ENTRIES} AS loans FROM credit_records)"""
_LABELLED_TRAIN = (
    "feature_rows WHERE split_name = 'train' AND credit_score IN (0, 1, 2)"
)
_CELLS = union_all(
    f"SELECT example_id, split_name, '@' AS name, {finite_or_null('@')} AS v FROM feature_rows",
    [*FEATURES, "credit_score"],
)

ENCODE_CATEGORIES = f"""
SELECT row_id, {", ".join(f"({code_expr})::DOUBLE AS {column}" for column, code_expr in CATEGORY_CODES.items())},
       (list_position(['Poor', 'Standard', 'Good'], credit_score) - 1)::INT AS credit_score
FROM credit_records"""

LOAN_MULTI_HOT = f"""
WITH {_NORMALIZED_CTE}, vocabulary AS (
    SELECT coalesce(list(DISTINCT loan ORDER BY loan), []) AS known
    FROM (SELECT unnest(loans) AS loan FROM tidy) WHERE loan <> 'Unknown')
SELECT row_id, len(loans)::INT AS loan_count,
       [list_contains(loans, loan)::TINYINT FOR loan IN known] AS flags,
       ['Loan_' || translate(loan, ' -', '__') FOR loan IN known IF list_contains(loans, loan)]
           AS set_columns
FROM tidy, vocabulary"""

OCCUPATION_ONE_HOT = f"""
WITH {_NORMALIZED_CTE}, vocabulary AS (
    SELECT list(DISTINCT occupation ORDER BY occupation) AS known FROM tidy)
SELECT row_id, occupation, [(name = occupation)::INT FOR name IN known[2:]] AS flags,
       'Occ_' || nullif(occupation, known[1]) AS set_column
FROM tidy, vocabulary"""

FEATURE_LIST_CHECK = f"""
WITH {_NORMALIZED_CTE}, yielded AS (
    SELECT row_id, 'loan_' || translate(loan, ' -', '__') AS name
    FROM (SELECT row_id, unnest(loans) AS loan FROM tidy) WHERE loan <> 'Unknown'
    UNION ALL SELECT row_id, 'occ_' || occupation
    FROM tidy WHERE occupation > (SELECT min(occupation) FROM tidy)
), learned AS (
    SELECT translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS feature_name,
           count(DISTINCT row_id) AS n
    FROM yielded GROUP BY ALL
), fixed AS (
    SELECT unnest([{expand_template("'@'", [*LOAN_FLAGS, *OCCUPATION_FLAGS])}]) AS feature_name, 1 AS listed)
SELECT feature_name, coalesce(n, 0) AS record_count,
       CASE WHEN n IS NULL THEN 'list_only' WHEN listed IS NULL THEN 'data_only' ELSE 'both' END
           AS found_in
FROM learned FULL JOIN fixed USING (feature_name)"""

ORDERED_STRATIFIED_FOLDS = f"""
WITH placed AS (
    SELECT example_id, credit_score, min(example_id) OVER (PARTITION BY credit_score) AS first_id,
           row_number() OVER (PARTITION BY credit_score ORDER BY example_id) AS place
    FROM {_LABELLED_TRAIN}
), dealt AS (
    SELECT credit_score, (row_number() OVER (ORDER BY first_id, place) - 1) % 5 AS fold_no
    FROM placed
), shares AS (
    SELECT *, row_number() OVER (PARTITION BY credit_score ORDER BY fold_no) AS place FROM dealt)
SELECT example_id, credit_score, fold_no::INT AS fold_no
FROM placed JOIN shares USING (credit_score, place)"""

CLASS_WEIGHTS = f"""
SELECT credit_score, count(*) AS row_count, count(*) / sum(count(*)) OVER () AS class_share,
       sum(count(*)) OVER () / (count(*) OVER () * count(*)) AS class_weight
FROM {_LABELLED_TRAIN} GROUP BY credit_score"""

FIT_SCALER = f"""
SELECT name AS feature_name,
       (list_position([{expand_template("'@'", FEATURES)}], name) - 1)::INT AS feature_no,
       count(v) AS value_count, avg(v) AS mean_value, stddev_pop(v) AS std_value,
       CASE WHEN min(v) < max(v) THEN std_value ELSE 1 END AS scale_value
FROM ({_CELLS}) WHERE split_name = 'train' AND name <> 'credit_score' GROUP BY name"""

SCALE_FEATURES = f"""
WITH scaled AS (
    SELECT example_id,
           {expand_template("max((v - mean_value) / scale_value) FILTER (name = '@') AS @", FEATURES)}
    FROM ({_CELLS}) LEFT JOIN ({FIT_SCALER}) ON name = feature_name GROUP BY example_id)
SELECT scaled.*, split_name, credit_score FROM scaled JOIN feature_rows USING (example_id)"""

EXPORT_TRAINING_SPLIT = f"""
SELECT split_name, name AS column_name, count(*) AS row_count, count(v) AS value_count,
       min(v) AS min_value, max(v) AS max_value, avg(v) AS mean_value
FROM ({_CELLS}) WHERE split_name IN ('train', 'test') GROUP BY ALL"""

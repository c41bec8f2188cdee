"""DuckDB SQL equivalents of the exploration queries."""

from scoremill.queries.shared_sql import (
    LOAN_TOKENS,
    PARSED_CTE,
    expand_template,
    upper_fence_expr,
    finite_or_null,
    union_all,
)
from scoremill.schema import (
    CATEGORICAL_COLUMNS,
    MEASURE_COLUMNS,
    NUMERIC_FEATURES,
    RECORD_COLUMNS,
    TEXT_COLUMNS,
)

_MEASURE_SELECT_TEMPLATE = (
    "SELECT row_id, customer_id, occupation, '@' AS column_name, @ AS v FROM parsed"
)
MEASURE_CELLS_CTE = (
    f"{PARSED_CTE}, cells AS ({union_all(_MEASURE_SELECT_TEMPLATE, MEASURE_COLUMNS)})"
)

_BOX_STATS_CTE = f"""{MEASURE_CELLS_CTE}, boxes AS (
    SELECT column_name, quantile_cont(v, 0.25) AS q1, median(v) AS median_value,
           quantile_cont(v, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM cells GROUP BY column_name
), boxed AS (SELECT * FROM cells JOIN boxes USING (column_name))"""

_TYPED_COLUMNS = [column for column in RECORD_COLUMNS if column not in TEXT_COLUMNS]
_COMPARABLE_CTE = f"""comparable AS (
    SELECT * REPLACE ({expand_template("CASE WHEN NOT isnan(@::DOUBLE) THEN @ END AS @", _TYPED_COLUMNS)})
    FROM credit_records)"""

_FREQUENCIES_CTE = f"""frequencies AS (
    SELECT column_name, cell_value, count(*) AS row_count
    FROM ({union_all("SELECT '@' AS column_name, @ AS cell_value FROM credit_records", TEXT_COLUMNS)})
    GROUP BY ALL)"""

PREVIEW_RECORDS = f"""
SELECT row_id, {", ".join(TEXT_COLUMNS)} FROM credit_records ORDER BY row_id LIMIT 10"""

COLUMN_OVERVIEW = f"WITH {_COMPARABLE_CTE} " + " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, {position} AS column_no,
               '{"text" if column in TEXT_COLUMNS else "number"}' AS column_kind,
               count(*) AS row_count, count(*) - count({column}) AS missing_count,
               count({column}) AS value_count, count(DISTINCT {column}) AS distinct_count
        FROM comparable"""
    for position, column in enumerate(["row_id", *RECORD_COLUMNS], 1)
)

DESCRIBE_NUMERIC = f"""
WITH {_BOX_STATS_CTE}
SELECT column_name, count(v) AS value_count, avg(v) AS mean_value, stddev_samp(v) AS std_value,
       min(v) AS min_value, q1, median_value, q3, max(v) AS max_value
FROM boxed GROUP BY ALL"""

BOX_STATS = f"""
WITH {_BOX_STATS_CTE}
SELECT column_name, count(v) AS value_count, q1, median_value, q3,
       min(v) FILTER (v BETWEEN lower_fence AND upper_fence) AS whisker_low,
       max(v) FILTER (v BETWEEN lower_fence AND upper_fence) AS whisker_high,
       count(*) FILTER (v < lower_fence) AS low_fliers,
       count(*) FILTER (v > upper_fence) AS high_fliers
FROM boxed GROUP BY ALL"""

IQR_UPPER_FENCES = f"""
WITH {_BOX_STATS_CTE}
SELECT column_name, count(v) AS value_count, q1, q3, upper_fence,
       count(*) FILTER (v > upper_fence) AS above_count
FROM boxed GROUP BY ALL"""

OUTLIER_CELLS = f"""
WITH {_BOX_STATS_CTE}
SELECT row_id, column_name, customer_id, v AS cell_value, upper_fence FROM boxed
WHERE v > upper_fence AND column_name IN (
    'annual_income', 'interest_rate', 'monthly_inhand_salary', 'num_credit_card', 'num_of_loan',
    'num_of_delayed_payment', 'num_credit_inquiries')"""

DESCRIBE_CATEGORICAL = f"""
WITH {_FREQUENCIES_CTE}, counted AS (
    SELECT *, CASE WHEN cell_value IS NULL THEN 0 ELSE row_count END AS n FROM frequencies)
SELECT column_name, sum(n)::BIGINT AS value_count, count(cell_value) AS distinct_count,
       first(cell_value ORDER BY n DESC, cell_value) AS top_value, max(n) AS top_count
FROM counted GROUP BY ALL"""

VALUE_COUNTS = f"""
WITH {_FREQUENCIES_CTE}
SELECT *, row_count / sum(row_count) OVER (PARTITION BY column_name) AS share_of_values,
       rank() OVER (PARTITION BY column_name ORDER BY row_count DESC, cell_value) AS value_rank
FROM frequencies WHERE cell_value IS NOT NULL AND column_name IN ({expand_template("'@'", CATEGORICAL_COLUMNS)})"""

LOAN_TYPE_COUNTS = f"""
SELECT loan_type, count(*) AS mention_count, count(DISTINCT row_id) AS record_count,
       count(*) OVER () AS distinct_types
FROM (SELECT row_id, trim(unnest({LOAN_TOKENS}), ' ') AS loan_type FROM credit_records)
GROUP BY loan_type"""

DUPLICATE_RECORDS = f"""
WITH {_COMPARABLE_CTE}
SELECT row_id, min(row_id) OVER alike AS first_row_id, count(*) OVER alike AS copy_count
FROM comparable WINDOW alike AS (PARTITION BY {", ".join(RECORD_COLUMNS)})
QUALIFY row_id > first_row_id"""

TOP_INCOME_OUTLIERS = f"""
WITH {PARSED_CTE}
SELECT (row_number() OVER (ORDER BY annual_income DESC, row_id))::INT AS income_rank, row_id, age,
       CASE occupation WHEN '_______' THEN 'Unknown' ELSE occupation END AS occupation,
       annual_income
FROM parsed WHERE annual_income > (SELECT {upper_fence_expr("annual_income")} FROM parsed)
QUALIFY income_rank <= 10"""

TOP_DISTINCT_INTEREST_RATES = """
SELECT (rank() OVER (ORDER BY interest_rate DESC))::INT AS rate_rank, interest_rate,
       count(*) AS row_count
FROM credit_records WHERE interest_rate IS NOT NULL GROUP BY interest_rate
QUALIFY rate_rank <= 10"""

SALARY_INCOME_CHECK = f"""
WITH {PARSED_CTE}, figures AS (
    SELECT {upper_fence_expr("annual_income")} AS income_fence,
           {upper_fence_expr("monthly_inhand_salary")} AS salary_fence,
           max(monthly_inhand_salary) AS max_salary
    FROM parsed)
SELECT *, income_fence / 12 AS income_fence_monthly, salary_fence * 12 AS salary_fence_yearly,
       max_salary * 12 - income_fence AS yearly_gap,
       (SELECT count(*) FROM parsed WHERE monthly_inhand_salary * 12 > income_fence)
           AS salaries_above
FROM figures"""

INCOME_VIEWS_CTE = f"""{PARSED_CTE}, views AS (
    SELECT 'all' AS view_name, annual_income AS v FROM parsed WHERE annual_income IS NOT NULL
    UNION ALL SELECT 'below_300000', annual_income FROM parsed WHERE annual_income < 300000)"""

INCOME_HISTOGRAM = f"""
WITH {INCOME_VIEWS_CTE}, figures AS (
    SELECT view_name, max(v) - min(v) AS reach, if(reach = 0, 0.5, 0) AS margin,
           min(v) - margin AS low, max(v) + margin AS high, reach / (log2(count(*)) + 1) AS by_size,
           2 * (quantile_cont(v, 0.75) - quantile_cont(v, 0.25)) / cbrt(count(*)) AS by_spread
    FROM views GROUP BY view_name
), bins AS (
    SELECT *, least(by_size, nullif(by_spread, 0)) AS finer,
           if(reach = 0, 1, ceil(reach / finer))::BIGINT AS bin_total,
           (high - low) / bin_total AS width,
           least(floor((v - low) / width)::BIGINT, bin_total - 1) AS bin_no
    FROM views JOIN figures USING (view_name))
SELECT view_name, bin_no, bin_total, low + bin_no * width AS bin_start,
       low + (bin_no + 1) * width AS bin_end, count(*) AS row_count
FROM bins GROUP BY ALL"""

_FEATURE_CELLS = union_all(
    f"SELECT example_id, '@' AS name, {finite_or_null('@')} AS v FROM feature_rows",
    NUMERIC_FEATURES,
)

CORRELATION_MATRIX = f"""
WITH cells AS ({_FEATURE_CELLS})
SELECT a.name AS column_a, b.name AS column_b, count(a.v + b.v) AS pair_count,
       {finite_or_null("corr(a.v, b.v)")} AS correlation
FROM cells a JOIN cells b USING (example_id) GROUP BY ALL"""

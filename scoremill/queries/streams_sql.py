"""DuckDB SQL equivalents of the streaming queries' final results."""

from scoremill.queries.deliveries_sql import LINE_KINDS_CTE
from scoremill.queries.scoring_sql import VALIDATE_FORM_REQUESTS, build_json_members_cte
from scoremill.queries.shared_sql import PARSED_CTE, expand_template
from scoremill.schema import TRACKED_MEASURES

_LINE_KINDS = ("skipped", "quarantined", "short", "complete")

STREAM_INGEST_FILES = f"""
WITH {LINE_KINDS_CTE}
SELECT file_name, count(*) AS line_count,
       {expand_template("count(*) FILTER (kind = '@') AS @_lines", _LINE_KINDS)}
FROM line_kinds GROUP BY ALL"""

STREAM_CUSTOMER_LAST_KNOWN = f"""
WITH {PARSED_CTE}
SELECT customer_id, count(*) AS record_count, max(row_id) AS last_row_id,
       {expand_template("arg_max(@, row_id) AS @", TRACKED_MEASURES)}
FROM parsed WHERE customer_id IS NOT NULL GROUP BY ALL"""

STREAM_VALIDATE_REQUESTS = f"""
SELECT submitted_at::DATE AS request_day,
       count(DISTINCT request_id) FILTER (is_valid) AS accepted_count,
       count(DISTINCT request_id) FILTER (NOT is_valid) AS rejected_count
FROM ({VALIDATE_FORM_REQUESTS}) JOIN form_requests USING (request_id) GROUP BY ALL"""

STREAM_DAILY_REPLY_MIX = f"""
WITH {build_json_members_cte("endpoint_replies", "reply_id", "reply_body")}, named AS (
    SELECT reply_id, json_extract_string(value, '$') AS class_name FROM members
    WHERE name = 'credit_score_prediction' AND class_name IN ('Poor', 'Standard', 'Good'))
SELECT replied_at::DATE AS reply_day,
       if(is_object, coalesce(class_name, 'Unknown'), 'Unreadable') AS category,
       count(*) AS reply_count, count(*) / sum(count(*)) OVER (PARTITION BY reply_day) AS day_share
FROM objects LEFT JOIN named USING (reply_id) GROUP BY reply_day, category"""

"""What the plans of :mod:`tocsin.plans.streams` return, in DuckDB's SQL."""

from tocsin.plans.common_sql import MICRO_F1, REVIEW_CTES, STORED_CTES
from tocsin.plans.loading_sql import LATEST_CORRECTIONS

STREAM_REQUEST_VOLUME = """
SELECT date_trunc('hour', coalesce(sent_at, received_at)) AS hour_start, genre,
       count(*) AS requests,
       count(*) FILTER (received_at > sent_at + INTERVAL 1 HOUR) AS late_requests
FROM (SELECT DISTINCT * FROM classify_requests) GROUP BY ALL
"""

STREAM_DASHBOARD = f"""
WITH {STORED_CTES}
SELECT 'genre' AS chart, genre AS name, count(message) AS message_count
FROM messages WHERE genre IS NOT NULL GROUP BY genre
UNION ALL
SELECT 'category', category_name, count(*) FROM matched GROUP BY category_name
"""

STREAM_LABEL_CORRECTIONS = f"""
WITH {LATEST_CORRECTIONS}
SELECT id, correction_id, corrected_at,
       coalesce(string_agg(DISTINCT category_name, ';' ORDER BY category_name), '') AS label_names
FROM winners LEFT JOIN corrected USING (id, correction_id) GROUP BY id, correction_id, corrected_at
"""

STREAM_MODEL_QUALITY = f"""
WITH {REVIEW_CTES}
SELECT model_id, reviewed_at::DATE AS reviewed_on, count(*) AS reviews,
       avg((fp + fn = 0)::INT) AS accuracy, {MICRO_F1} AS micro_f1
FROM usable GROUP BY model_id, reviewed_on
"""

"""What the plans of :mod:`tocsin.plans.labels` return, in DuckDB's SQL."""

from tocsin.plans.common_sql import STORED_CTES, display_name

JOIN_MESSAGES_LABELS = (
    f"WITH {STORED_CTES} SELECT id, message, category_name FROM matched"
)

DISTINCT_LABELS = f"WITH {STORED_CTES} SELECT category_name FROM dictionary"

LABEL_DICTIONARY = f"""
WITH {STORED_CTES}
SELECT category_name, label_no AS id, {display_name("category_name")} AS display_name
FROM dictionary
"""

LABEL_DISPLAY_NAME = f"""
WITH {STORED_CTES}
SELECT category_name, {display_name("category_name")} AS display_name
FROM (SELECT DISTINCT category_name FROM categories)
"""

ATTACH_INDICATORS = f"""
WITH {STORED_CTES}
SELECT id, message, category_name,
       repeat('0,', label_no - 1) || '1'
           || repeat(',0', (SELECT count(*) FROM dictionary) - label_no) AS indicators
FROM matched JOIN dictionary USING (category_name)
"""

ONE_HOT_LABELS = f"SELECT * EXCLUDE (message) FROM ({ATTACH_INDICATORS})"

MULTI_HOT_MATRIX = f"""
WITH {STORED_CTES},
cells AS (
    SELECT id, label_no, count(stored) AS n
    FROM (SELECT DISTINCT id FROM matched)
    JOIN dictionary ON true
    LEFT JOIN (SELECT *, 1 AS stored FROM categories) USING (id, category_name)
    GROUP BY ALL
)
SELECT id, message, string_agg(n, ',' ORDER BY label_no) AS label_counts
FROM cells JOIN messages USING (id) GROUP BY ALL
"""

PROJECT_COLUMNS = f"""
WITH {STORED_CTES} SELECT id, message, array_to_string(labels, ';') AS label_names FROM examples
"""

ORDER_BY_ID = (
    f"SELECT *, row_number() OVER (ORDER BY id) AS row_no FROM ({PROJECT_COLUMNS})"
)

GENRE_COUNTS = f"""
WITH {STORED_CTES}
SELECT genre, count(message) AS message_count FROM messages WHERE genre IS NOT NULL GROUP BY genre
"""

TOP_CATEGORIES = f"""
WITH {STORED_CTES}
SELECT category_name, count(*) AS message_count
FROM matched GROUP BY category_name ORDER BY message_count DESC, category_name LIMIT 15
"""

DASHBOARD_JOB = f"""
SELECT 'genre' AS chart, row_number() OVER (ORDER BY genre) AS bar_no, genre AS name, message_count
FROM ({GENRE_COUNTS})
UNION ALL
SELECT 'category', row_number() OVER (ORDER BY message_count DESC, category_name), *
FROM ({TOP_CATEGORIES})
"""

CATEGORY_COUNTS = f"""
WITH {STORED_CTES}
SELECT category_name,
       count(*) FILTER (flag = 0) AS off_entries,
       count(*) FILTER (flag = 1) AS on_entries,
       count(*) FILTER (flag NOT IN (0, 1)) AS other_entries,
       count(messages.id) FILTER (flag = 1) AS message_count,
       count(DISTINCT messages.id) FILTER (flag = 1) AS distinct_messages
FROM entries LEFT JOIN messages ON entries.id = messages.id
WHERE problem IS NULL GROUP BY category_name
"""

GENRE_CATEGORY_COUNTS = f"""
WITH {STORED_CTES},
genres AS (SELECT genre, count(DISTINCT id) AS genre_messages FROM matched GROUP BY genre)
SELECT genre, category_name, count(DISTINCT id) AS message_count, genre_messages,
       count(DISTINCT id) / genre_messages AS share
FROM matched JOIN genres USING (genre) GROUP BY genre, category_name, genre_messages
"""

LABEL_COOCCURRENCE = f"""
WITH {STORED_CTES},
held AS (
    SELECT *, count(*) OVER (PARTITION BY category_name) AS total
    FROM (SELECT DISTINCT id, category_name FROM matched)
)
SELECT a.category_name AS label_a, b.category_name AS label_b,
       a.total AS messages_a, b.total AS messages_b, count(*) AS messages_both,
       count(*) * (SELECT count(DISTINCT id) FROM held) / (a.total * b.total) AS lift
FROM held a JOIN held b ON a.id = b.id AND a.category_name < b.category_name
GROUP BY label_a, label_b, messages_a, messages_b
"""

LABEL_SET_COUNTS = f"""
WITH {STORED_CTES}
SELECT array_to_string(labels, ';') AS label_set, len(labels) AS n_labels, count(*) AS examples,
       count(*) / (SELECT count(*) FROM examples) AS share
FROM examples GROUP BY labels
"""

STALE_DICTIONARY_CHECK = f"""
WITH {STORED_CTES},
places AS (
    SELECT *, unnest(generate_series(
        1, greatest(len(category_names), (SELECT count(*) FROM dictionary))
    )) AS label_no
    FROM past_models
)
SELECT model_id, places.label_no, category_names[places.label_no] AS model_name,
       here.category_name AS dictionary_name,
       coalesce(model_name = dictionary_name, false) AS agrees, moved.label_no AS moved_to
FROM places
LEFT JOIN dictionary here ON here.label_no = places.label_no
LEFT JOIN dictionary moved ON moved.category_name = category_names[places.label_no]
"""

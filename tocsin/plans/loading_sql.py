"""What the plans of :mod:`tocsin.plans.loading` return, in DuckDB's SQL."""

from tocsin.plans.common_sql import STORED_CTES, label_entries_sql, is_blank

DEDUP_KEEP_FIRST = f"WITH {STORED_CTES} FROM first_messages"

DROP_BLANK_MESSAGES = f"SELECT * FROM raw_messages WHERE NOT {is_blank('message')}"

CLEAN_MESSAGES = f"WITH {STORED_CTES} FROM messages"

SPLIT_PACKED_LABELS = f"""
WITH {STORED_CTES}
SELECT record_no, id, nullif(count(entry), 0) AS entries, count(problem) AS broken_entries
FROM entries GROUP BY ALL
"""

EXPLODE_LABELS = (
    f"WITH {STORED_CTES} SELECT record_no, id, entry_no, entry FROM entries"
)

PARSE_LABEL_PAIR = f"""
WITH {STORED_CTES}
SELECT record_no, id, entry_no, category_name, split_part(entry, '-', 2) AS flag_text
FROM entries WHERE problem IS NULL
"""

CAST_LABEL_FLAG = f"WITH {STORED_CTES} SELECT record_no, id, entry_no, entry, flag, problem FROM entries"

KEEP_POSITIVE_LABELS = f"""
WITH {STORED_CTES} SELECT record_no, id, entry_no, category_name FROM entries WHERE flag = 1
"""

NORMALIZE_CATEGORIES = f"WITH {STORED_CTES} FROM categories"

QUARANTINE_LABEL_ENTRIES = f"""
WITH {STORED_CTES}
SELECT record_no, entry_no, id, entry, problem AS reason FROM entries WHERE problem IS NOT NULL
"""

TABLE_OVERWRITE = CLEAN_MESSAGES

TABLE_SCAN = f"WITH {STORED_CTES} SELECT id, message, genre FROM messages"

SQL_OVER_TABLES = f"""
WITH {STORED_CTES}
SELECT row_number() OVER (ORDER BY id, category_name) AS row_no, id, message, category_name
FROM matched
"""

ETL_ROW_COUNTS = f"""
WITH {STORED_CTES}
SELECT (SELECT count(*) FROM raw_messages) AS message_records,
       (SELECT count(*) FROM first_messages) AS message_ids,
       (SELECT count(*) FROM messages) AS stored_messages,
       (SELECT count(*) FROM raw_categories) AS category_records,
       (SELECT count(*) FROM first_categories) AS category_ids,
       (SELECT count(*) FROM categories) AS positive_labels
"""

REPEATED_ID_AUDIT = f"""
WITH {STORED_CTES},
dropped AS (
    SELECT 'messages' AS dataset, kept.id, kept.record_no AS kept_record_no,
           (kept.message, kept.source_text, kept.genre)
               IS DISTINCT FROM (other.message, other.source_text, other.genre) AS differs
    FROM first_messages kept JOIN raw_messages other
      ON kept.id IS NOT DISTINCT FROM other.id AND kept.record_no <> other.record_no
    UNION ALL
    SELECT 'categories', kept.id, kept.record_no, kept.categories IS DISTINCT FROM other.categories
    FROM first_categories kept JOIN raw_categories other
      ON kept.id IS NOT DISTINCT FROM other.id AND kept.record_no <> other.record_no
)
SELECT dataset, id, kept_record_no, count(*) AS dropped_records,
       count(*) FILTER (differs) AS differing_records
FROM dropped GROUP BY ALL
"""

JOIN_LOSS_AUDIT = f"""
WITH {STORED_CTES},
ids AS (SELECT id AS known FROM raw_messages UNION SELECT id FROM raw_categories),
judged AS (
    SELECT known AS id, CASE
        WHEN NOT EXISTS (FROM raw_messages WHERE id = known) THEN 'no_message'
        WHEN NOT EXISTS (FROM messages WHERE id = known) THEN 'blank_message'
        WHEN NOT EXISTS (FROM raw_categories WHERE id = known) THEN 'no_label_record'
        WHEN NOT EXISTS (FROM categories WHERE id = known) THEN 'no_positive_label'
        WHEN NOT EXISTS (FROM texts WHERE id = known) THEN 'null_message' END AS reason,
        (SELECT count(*) FROM categories WHERE id = known) AS lost_labels
    FROM ids WHERE known IS NOT NULL
)
FROM judged WHERE reason IS NOT NULL
"""

LATEST_CORRECTIONS = f"""
winners AS (
    FROM label_corrections WHERE id IS NOT NULL AND categories IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY corrected_at DESC, correction_id DESC) = 1
),
corrected AS (SELECT id, category_name, correction_id FROM ({label_entries_sql("winners")}) WHERE flag = 1)
"""

UPSERT_LABEL_CORRECTIONS = f"""
WITH {STORED_CTES}, {LATEST_CORRECTIONS}
FROM corrected
UNION ALL
SELECT id, category_name, NULL FROM categories ANTI JOIN winners USING (id)
"""

CORRECTION_IMPACT = f"""
WITH {STORED_CTES}, {LATEST_CORRECTIONS},
loaded AS (SELECT DISTINCT *, true AS was_on FROM categories SEMI JOIN winners USING (id)),
latest AS (
    SELECT DISTINCT id, category_name, true AS is_on
    FROM corrected SEMI JOIN raw_categories USING (id)
)
SELECT category_name, count(*) FILTER (was_on AND is_on) AS confirmed,
       count(*) FILTER (is_on IS NULL) AS removed, count(*) FILTER (was_on IS NULL) AS added
FROM loaded FULL JOIN latest USING (id, category_name) GROUP BY category_name
"""

PUBLISH_TABLES = f"""
WITH kept AS ({CLEAN_MESSAGES}),
     loaded AS ({NORMALIZE_CATEGORIES}),
     corrected AS ({UPSERT_LABEL_CORRECTIONS})
SELECT 'messages' AS table_name, id, message, source_text, genre, NULL::VARCHAR AS category_name
FROM kept
UNION ALL
SELECT 'categories', id, NULL, NULL, NULL, category_name FROM corrected
UNION ALL
SELECT 'categories_labels', row_number() OVER (ORDER BY category_name), NULL, NULL, NULL,
       category_name
FROM (SELECT DISTINCT category_name FROM loaded SEMI JOIN kept USING (id))
"""

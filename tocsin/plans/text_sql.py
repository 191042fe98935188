"""What the plans of :mod:`tocsin.plans.text` return, in DuckDB's SQL."""

from tocsin.plans.common_sql import (
    CORPUS_CTES,
    REQUEST_CTES,
    STORED_CTES,
    lower_case,
    tokens_sql,
)


def _format_terms(term_expr: str, alias: str) -> str:
    concat_expr = f"coalesce(string_agg({term_expr}, ' ' ORDER BY place), '')"
    return f"count({term_expr}) AS n_{alias}, {concat_expr} AS {alias}"


LOWERCASE_TEXT = (
    f"WITH {STORED_CTES} SELECT id, {lower_case('message')} AS message FROM texts"
)

WORD_TOKENIZE = f"""
WITH {CORPUS_CTES} SELECT id, {_format_terms("token", "tokens")} FROM message_words GROUP BY id
"""

CLEAN_TOKENS = f"""
WITH {STORED_CTES}
SELECT spelling, {lower_case("spelling")} AS token, count(*) AS occurrences
FROM (SELECT unnest({tokens_sql("message")}) AS spelling FROM texts) GROUP BY spelling
"""

REMOVE_STOPWORDS = f"""
WITH {CORPUS_CTES}
SELECT id, {_format_terms("token", "tokens")}
FROM texts LEFT JOIN (FROM message_tokens WHERE NOT is_stop) USING (id) GROUP BY id
"""

LEMMATIZE_TOKENS = f"""
WITH {CORPUS_CTES} SELECT token, lemma, count(*) AS occurrences FROM message_tokens GROUP BY ALL
"""

ANALYZE_TRAINING = f"""
WITH {CORPUS_CTES}
SELECT id, {_format_terms("term", "terms")} FROM texts LEFT JOIN message_terms USING (id) GROUP BY id
"""

ANALYZE_SERVING = f"""
WITH {REQUEST_CTES}
SELECT request_id, {_format_terms(f"trim({lower_case('lemma')})", "terms")}
FROM requests LEFT JOIN request_tokens USING (id) GROUP BY request_id
"""

ANALYZER_MISMATCH = f"""
WITH {CORPUS_CTES}, {REQUEST_CTES},
both_ways AS (
    SELECT id, term, true AS is_training FROM request_terms
    UNION ALL
    SELECT id, trim({lower_case("lemma")}), false FROM request_tokens
)
SELECT id AS request_id, term, count(*) FILTER (is_training) AS training_count,
       count(*) FILTER (NOT is_training) AS serving_count
FROM both_ways SEMI JOIN vocabulary USING (term)
GROUP BY id, term HAVING training_count <> serving_count
"""

NGRAM_RANGE = f"""
WITH {CORPUS_CTES} SELECT id, n, term AS gram, count(*) AS gram_count FROM message_grams GROUP BY ALL
"""

UNKNOWN_TERM_RATE = f"""
WITH {CORPUS_CTES}, {REQUEST_CTES},
seen AS (
    SELECT received_at::DATE AS received_on, id, term, term_index
    FROM requests LEFT JOIN request_terms USING (id) LEFT JOIN vocabulary USING (term)
),
commonest AS (
    SELECT received_on, term AS top_unknown
    FROM seen WHERE term IS NOT NULL AND term_index IS NULL GROUP BY received_on, term
    QUALIFY row_number() OVER (PARTITION BY received_on ORDER BY count(*) DESC, term) = 1
)
SELECT received_on, count(DISTINCT id) AS requests, count(term) AS n_terms,
       count(term) - count(term_index) AS unknown_terms,
       (count(term) - count(term_index)) / greatest(count(term), 1) AS unknown_share,
       count(DISTINCT id) - count(DISTINCT id) FILTER (term_index IS NOT NULL) AS empty_vectors,
       any_value(top_unknown) AS top_unknown
FROM seen LEFT JOIN commonest USING (received_on) GROUP BY received_on
"""

# Exact baselines for the three approximate plans.

EXACT_VOCABULARY_SIZE = f"""
WITH {CORPUS_CTES}
SELECT genre, count(DISTINCT id) AS messages,
       count(DISTINCT term) FILTER (n = 1) AS distinct_terms,
       count(DISTINCT term) FILTER (n = 2) AS distinct_pairs
FROM texts LEFT JOIN message_grams USING (id)
GROUP BY ROLLUP (genre) HAVING genre IS NOT NULL OR grouping(genre) = 1
"""

EXACT_PAIR_COUNTS = f"""
WITH {REQUEST_CTES}
SELECT term AS gram, count(*) AS occurrences FROM request_grams WHERE n = 2 GROUP BY term
"""

EXACT_MESSAGE_LENGTHS = f"""
WITH {STORED_CTES}
SELECT genre, list_sort(list(length(message))) AS lengths
FROM messages WHERE genre IS NOT NULL AND message IS NOT NULL GROUP BY genre
"""

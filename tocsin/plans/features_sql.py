"""What the plans of :mod:`tocsin.plans.features` return, in DuckDB's SQL."""

from tocsin.plans.common_sql import (
    CORPUS_CTES,
    REQUEST_CTES,
    STORED_CTES,
    lower_case,
    vocabulary_sql,
)


def _tfidf_sql(terms_table: str, vocabulary_table: str) -> str:
    return f"""(
    SELECT *, term_count * idf / sqrt(sum((term_count * idf) ^ 2) OVER (PARTITION BY id)) AS weight
    FROM (SELECT id, term, count(*) AS term_count FROM {terms_table} GROUP BY ALL)
    JOIN {vocabulary_table} USING (term))"""


BUILD_VOCABULARY = f"WITH {CORPUS_CTES} FROM vocabulary"

IDF_WEIGHTS = f"WITH {CORPUS_CTES} SELECT term, idf FROM vocabulary"

TERM_COUNTS = f"""
WITH {CORPUS_CTES}
SELECT id, term_index, count(*) AS term_count
FROM message_terms JOIN vocabulary USING (term) GROUP BY ALL
"""

TFIDF_VECTORS = f"""
WITH {CORPUS_CTES} SELECT id, term, weight FROM {_tfidf_sql("message_terms", "vocabulary")}
"""

CUSTOM_TOKENIZER = rf"""
WITH {STORED_CTES},
terms AS (
    SELECT id, unnest(regexp_extract_all({lower_case("message")}, '[\p{{L}}\p{{N}}_#@]+')) AS term
    FROM texts
),
vocabulary AS ({vocabulary_sql("terms")})
SELECT id, term, term_count, weight FROM {_tfidf_sql("terms", "vocabulary")}
"""

VECTORIZE_REQUESTS = f"""
WITH {CORPUS_CTES}, {REQUEST_CTES}
SELECT id AS request_id, term_index, term, weight FROM {_tfidf_sql("request_terms", "vocabulary")}
"""

FEATURE_UNION = f"""
WITH {CORPUS_CTES},
pairs AS (FROM message_grams WHERE n = 2),
pair_vocabulary AS ({vocabulary_sql("pairs")})
SELECT id, term_index AS feature_index, 'terms' AS branch, term AS feature, weight
FROM {_tfidf_sql("message_terms", "vocabulary")}
UNION ALL
SELECT id, term_index + (SELECT count(*) FROM vocabulary), 'pairs', term, weight
FROM {_tfidf_sql("pairs", "pair_vocabulary")}
"""

PRUNE_VOCABULARY = f"""
WITH {CORPUS_CTES},
kept AS (
    SELECT term AS gram, count(DISTINCT id) AS doc_freq FROM message_grams
    GROUP BY term HAVING doc_freq >= 2 ORDER BY doc_freq DESC, gram LIMIT 5000
)
SELECT gram, row_number() OVER (ORDER BY gram) - 1 AS gram_index, doc_freq FROM kept
"""

LABEL_TOP_TERMS = f"""
WITH {CORPUS_CTES},
held AS (SELECT id, unnest(labels) AS category_name FROM examples),
used AS (SELECT DISTINCT id, term FROM message_terms SEMI JOIN examples USING (id)),
cells AS (
    SELECT category_name, term, count(*)::HUGEINT AS a, any_value(with_term) - a AS b,
           any_value(with_label) - a AS c
    FROM (SELECT *, count(*) OVER (PARTITION BY category_name) AS with_label FROM held)
    JOIN (SELECT *, count(*) OVER (PARTITION BY term) AS with_term FROM used) USING (id)
    GROUP BY category_name, term
),
scored AS (
    SELECT category_name, term, a::BIGINT AS messages_both,
           (a + b + c + d) * (a * d - b * c) * (a * d - b * c)
               / ((a + b) * (c + d) * (a + c) * (b + d)) AS chi_square
    FROM (SELECT *, (SELECT count(*) FROM examples) - a - b - c AS d FROM cells)
    WHERE a * d > b * c
)
SELECT category_name,
       row_number() OVER (PARTITION BY category_name ORDER BY chi_square DESC, term) AS term_no,
       term, messages_both, chi_square
FROM scored QUALIFY term_no <= 20
"""

"""Shared CTEs and SQL expressions for the DuckDB reference queries.

They follow the definitions as literally as SQL allows and share no logic with the Spark code.
"""

_SPACE = r"\t-\r\x1c-\x1f\x{85}\p{Z}"
_WORD = r"\p{L}\p{N}_"


def is_blank(text: str) -> str:
    """Build a SQL predicate that checks whether ``text`` is empty or only whitespace."""
    return f"coalesce(regexp_full_match({text}, '[{_SPACE}]*'), false)"


def lower_case(text: str) -> str:
    """Build SQL to lowercase ``text``, adding the final-sigma and dotted-I rules DuckDB omits."""
    final_sigma = (
        rf"regexp_replace({text}, '([\p{{Lu}}\p{{Ll}}])Σ($|\P{{L}})', '\1ς\2', 'g')"
    )
    return f"lower(replace({final_sigma}, 'İ', 'i' || chr(775)))"


def tokens_sql(text: str) -> str:
    """Build SQL to tokenize ``text``. DuckDB lacks lookahead, so spaces split false contractions."""
    spaced = f"replace({text}, 'n''t', ' n''t')"
    preprocessed = (
        rf"regexp_replace({spaced}, '''((?:s|m|d|ll|re|ve)[{_WORD}])', ''' \1', 'g')"
    )
    word_pattern = rf"[{_WORD}]+(?:[-./][{_WORD}]+|[,:]\p{{N}}+)*"
    token_pattern = rf"n''t|{word_pattern}|''(?:s|m|d|ll|re|ve)|\.\.\.|--|[^{_SPACE}]"
    return f"regexp_extract_all({preprocessed}, '{token_pattern}')"


def display_name(name: str) -> str:
    """Build SQL to title-case a label name per character and replace underscores with spaces."""
    return rf"""
    CASE WHEN {name} IS NOT NULL THEN replace(coalesce(array_to_string([
        CASE WHEN i > 1 AND regexp_matches({name}[i - 1], '[\p{{Lu}}\p{{Ll}}\p{{Lt}}]')
             THEN lower({name}[i]) ELSE upper({name}[i]) END
        FOR i IN range(1, length({name}) + 1)], ''), ''), '_', ' ') END"""


def label_entries_sql(records: str) -> str:
    """Build SQL to explode packed labels in ``records``; ``flag`` is null for malformed entries."""
    return rf"""
    SELECT *, split_part(entry, '-', 1) AS category_name,
           CASE WHEN problem IS NULL THEN trim(split_part(entry, '-', 2))::BIGINT END AS flag
    FROM (
        SELECT *, CASE
            WHEN entry IS NULL THEN 'missing'
            WHEN length(entry) - length(replace(entry, '-', '')) <> 1 THEN 'hyphens'
            WHEN NOT regexp_full_match(split_part(entry, '-', 2), ' *\+?[0-9]{{1,18}} *')
                THEN 'flag' END AS problem
        FROM (
            SELECT * EXCLUDE (parts), unnest(parts) AS entry,
                   generate_subscripts(parts, 1) AS entry_no
            FROM (SELECT *, coalesce(string_split(categories, ';'), [NULL]) AS parts FROM {records})
        )
    )"""


def stored_tables_sql(message_records: str, category_records: str) -> str:
    """Build CTEs that load ``messages`` and ``categories`` from records in ``record_no`` order."""
    return f"""
first_messages AS (
    FROM {message_records} QUALIFY row_number() OVER (PARTITION BY id ORDER BY record_no) = 1
),
first_categories AS (
    FROM {category_records} QUALIFY row_number() OVER (PARTITION BY id ORDER BY record_no) = 1
),
messages AS (
    SELECT id, message, source_text, genre FROM first_messages WHERE NOT {is_blank("message")}
),
entries AS ({label_entries_sql("first_categories")}),
categories AS (SELECT id, category_name FROM entries WHERE flag = 1),
texts AS (SELECT id, genre, message FROM messages WHERE id IS NOT NULL AND message IS NOT NULL),
matched AS (SELECT id, genre, message, category_name FROM messages JOIN categories USING (id)),
dictionary AS (
    SELECT category_name, row_number() OVER (ORDER BY category_name) AS label_no
    FROM matched GROUP BY category_name
),
examples AS (
    SELECT id, genre, message, list_sort(list(DISTINCT category_name)) AS labels
    FROM matched WHERE message IS NOT NULL GROUP BY ALL
)"""


def analyzer_sql(prefix: str, table: str) -> str:
    """Build ``<prefix>_tokens``, ``_terms`` and ``_grams`` CTEs from ``table(id, message)``."""
    return f"""
{prefix}_words AS (
    SELECT id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place
    FROM (SELECT id, {tokens_sql(lower_case("message"))} AS tokens FROM {table})
),
{prefix}_candidates AS (
    WITH seen AS (SELECT DISTINCT token FROM {prefix}_words),
         irregular AS (FROM irregular_forms WHERE word_class = 'noun')
    SELECT token, token AS candidate FROM seen
    UNION ALL
    SELECT token, base_word FROM seen JOIN irregular ON token = inflected
    UNION ALL
    SELECT token, substr(token, 1, length(token) - length(plural)) || singular
    FROM seen JOIN (
        VALUES ('s', ''), ('ses', 's'), ('ves', 'f'), ('xes', 'x'), ('zes', 'z'), ('ches', 'ch'),
               ('shes', 'sh'), ('men', 'man'), ('ies', 'y')
    ) endings(plural, singular) ON ends_with(token, plural)
    WHERE token NOT IN (SELECT inflected FROM irregular)
),
{prefix}_tokens AS (
    SELECT id, place, token, coalesce(candidate, token) AS lemma,
           token IN (SELECT word FROM stop_words WHERE lang = 'english') AS is_stop
    FROM {prefix}_words LEFT JOIN (
        FROM {prefix}_candidates
        WHERE candidate IN (SELECT word FROM lexicon WHERE word_class = 'noun')
        QUALIFY row_number() OVER (
            PARTITION BY token ORDER BY length(candidate), candidate <> token, candidate
        ) = 1
    ) USING (token)
),
{prefix}_terms AS (SELECT id, place, lemma AS term FROM {prefix}_tokens WHERE NOT is_stop),
{prefix}_grams AS (
    SELECT id, 1::BIGINT AS n, term FROM {prefix}_terms
    UNION ALL
    SELECT id, 2, term || ' ' || lead(term) OVER (PARTITION BY id ORDER BY place) AS pair
    FROM {prefix}_terms QUALIFY pair IS NOT NULL
)"""


def vocabulary_sql(terms_table: str) -> str:
    """Build the vocabulary query for a table of ``id`` and ``term`` derived from ``texts``."""
    return f"""
    SELECT term, row_number() OVER (ORDER BY term) - 1 AS term_index,
           count(DISTINCT id) AS doc_freq,
           ln((1 + (SELECT count(*) FROM texts)) / (1 + count(DISTINCT id))) + 1 AS idf
    FROM {terms_table} GROUP BY term"""


STORED_CTES = stored_tables_sql("raw_messages", "raw_categories")

CORPUS_CTES = f"""{STORED_CTES}, {analyzer_sql("message", "texts")},
vocabulary AS ({vocabulary_sql("message_terms")})"""

REQUEST_CTES = f"""
requests AS (SELECT DISTINCT *, request_id AS id, query_text AS message FROM classify_requests),
{analyzer_sql("request", "requests")}"""

REVIEW_CTES = """
reviews AS (
    SELECT *, len(category_names) AS width,
           coalesce(len(true_flags) = width AND len(predicted_flags) = width, false) AS is_usable
    FROM (SELECT DISTINCT * FROM model_reviews) JOIN past_models USING (model_id)
),
model_labels AS (
    SELECT model_id, generate_subscripts(category_names, 1) AS label_no,
           unnest(category_names) AS category_name
    FROM past_models
),
flags AS (
    SELECT model_id, review_id, label_no, category_name,
           coalesce(true_flags[label_no] = 1, false) AS truth,
           coalesce(predicted_flags[label_no] = 1, false) AS predicted
    FROM reviews JOIN model_labels USING (model_id) WHERE is_usable
),
usable AS (
    SELECT model_id, review_id, sample_id, genre, reviewed_at,
           count(*) FILTER (truth AND predicted) AS tp,
           count(*) FILTER (predicted AND NOT truth) AS fp,
           count(*) FILTER (truth AND NOT predicted) AS fn
    FROM reviews LEFT JOIN flags USING (model_id, review_id) WHERE is_usable GROUP BY ALL
)"""

MICRO_F1 = "coalesce(2 * sum(tp) / nullif(sum(2 * tp + fp + fn), 0), 0)"

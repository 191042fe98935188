"""What the plans of :mod:`tocsin.plans.reviews` return, in DuckDB's SQL."""

from tocsin.plans.common_sql import MICRO_F1, REVIEW_CTES, display_name

_METRICS = """
    tp / greatest(tp + fp, 1) AS "precision", tp / greatest(tp + fn, 1) AS recall,
    2 * tp / greatest(2 * tp + fp + fn, 1) AS f1"""

_REPORT_CTE = f"""
report AS (
    SELECT *, {_METRICS}, tp + fn AS support
    FROM (
        SELECT model_id, label_no, model_labels.category_name,
               count(*) FILTER (truth AND predicted) AS tp,
               count(*) FILTER (predicted AND NOT truth) AS fp,
               count(*) FILTER (truth AND NOT predicted) AS fn,
               count(*) FILTER (NOT truth AND NOT predicted) AS tn
        FROM model_labels LEFT JOIN flags USING (model_id, label_no) GROUP BY ALL
    )
)"""

NAME_PREDICTIONS = f"""
WITH {REVIEW_CTES},
shown AS (SELECT *, {display_name("category_name")} AS display_name FROM model_labels)
SELECT review_id, label_no, category_name, display_name,
       coalesce(predicted_flags[label_no] = 1, false) AS is_on
FROM reviews JOIN shown USING (model_id) WHERE label_no <= len(predicted_flags)
"""

SUBSET_ACCURACY = f"""
WITH {REVIEW_CTES}
SELECT model_id, count(tp) AS reviews, count(review_id) - count(tp) AS skipped,
       count(*) FILTER (fp + fn = 0) AS exact_matches, avg((fp + fn = 0)::INT) AS accuracy
FROM past_models LEFT JOIN reviews USING (model_id) LEFT JOIN usable USING (model_id, review_id)
GROUP BY model_id
"""

LABEL_REPORT = f"WITH {REVIEW_CTES}, {_REPORT_CTE} FROM report"

REPORT_AVERAGES = f"""
WITH {REVIEW_CTES}, {_REPORT_CTE},
totals AS (SELECT model_id, sum(tp) AS tp, sum(fp) AS fp, sum(fn) AS fn FROM report GROUP BY ALL),
parts AS (
    SELECT model_id, 'micro' AS average, 1 AS weight, {_METRICS} FROM totals
    UNION ALL SELECT model_id, 'macro', 1, {_METRICS} FROM report
    UNION ALL SELECT model_id, 'weighted', support, {_METRICS} FROM report
    UNION ALL SELECT model_id, 'samples', 1, {_METRICS} FROM usable
    UNION ALL SELECT model_id, unnest(['micro', 'macro', 'weighted', 'samples']), 0, 0, 0, 0
              FROM past_models
)
SELECT model_id, average,
       sum(weight * "precision") / greatest(sum(weight), 1) AS "precision",
       sum(weight * recall) / greatest(sum(weight), 1) AS recall,
       sum(weight * f1) / greatest(sum(weight), 1) AS f1,
       coalesce(any_value(tp + fn), 0)::BIGINT AS support
FROM parts LEFT JOIN totals USING (model_id) GROUP BY model_id, average
"""

QUALITY_BY_GENRE = f"""
WITH {REVIEW_CTES},
overall AS (SELECT model_id, {MICRO_F1} AS model_f1 FROM usable GROUP BY model_id)
SELECT model_id, genre, count(*) AS reviews, avg((fp + fn = 0)::INT) AS accuracy,
       {MICRO_F1} AS micro_f1, model_f1
FROM usable JOIN overall USING (model_id) GROUP BY model_id, genre, model_f1
"""

LABEL_CONFUSIONS = f"""
WITH {REVIEW_CTES},
missed AS (
    SELECT *, count(*) OVER (PARTITION BY model_id, label_no) AS misses
    FROM flags WHERE truth AND NOT predicted
),
added AS (FROM flags WHERE predicted AND NOT truth)
SELECT model_id, missed.label_no AS missed_no, added.label_no AS added_no,
       missed.category_name AS missed_name, added.category_name AS added_name,
       count(*) AS reviews, count(*) / any_value(misses) AS share
FROM missed JOIN added USING (model_id, review_id) GROUP BY ALL
"""

COMPARE_MODELS = f"""
WITH {REVIEW_CTES},
verdicts AS (
    SELECT model_id, sample_id, category_names AS names, coalesce(wrong, []) AS wrong
    FROM usable JOIN past_models USING (model_id) LEFT JOIN (
        SELECT review_id, list(category_name) AS wrong
        FROM flags WHERE truth <> predicted GROUP BY review_id
    ) USING (review_id)
    QUALIFY row_number() OVER (PARTITION BY model_id, sample_id ORDER BY review_id DESC) = 1
),
pairs AS (
    SELECT a.model_id AS model_a, b.model_id AS model_b,
           len(list_intersect(a.names, b.names)) AS shared_labels,
           NOT list_has_any(a.wrong, b.names) AS a_right,
           NOT list_has_any(b.wrong, a.names) AS b_right
    FROM verdicts a JOIN verdicts b ON a.sample_id = b.sample_id AND a.model_id < b.model_id
)
SELECT model_a, model_b, shared_labels, count(*) AS samples,
       count(*) FILTER (a_right AND b_right) AS both_right,
       count(*) FILTER (a_right AND NOT b_right) AS only_a_right,
       count(*) FILTER (b_right AND NOT a_right) AS only_b_right,
       count(*) FILTER (NOT a_right AND NOT b_right) AS neither_right
FROM pairs GROUP BY ALL
"""

_SCORED_CTES = f"""{REVIEW_CTES},
scored AS (
    SELECT model_id, label_no, category_name, scores[label_no] AS score,
           coalesce(true_flags[label_no] = 1, false)::INT AS truth
    FROM reviews JOIN model_labels USING (model_id)
    WHERE len(true_flags) = width AND len(scores) = width AND scores[label_no] BETWEEN 0 AND 1
)"""

SCORE_CALIBRATION = f"""
WITH {_SCORED_CTES}
SELECT model_id, label_no, category_name, least(floor(score * 10), 9)::BIGINT AS score_band,
       count(*) AS reviews, avg(score) AS mean_score, avg(truth) AS true_share
FROM scored GROUP BY ALL
"""

TUNE_THRESHOLDS = f"""
WITH {_SCORED_CTES},
cutoffs AS (
    SELECT DISTINCT model_id, label_no, category_name, score AS threshold,
           2 * sum(truth) OVER above / (count(*) OVER above + sum(truth) OVER whole) AS best_f1,
           2 * sum(truth * (score > 0.5)::INT) OVER whole
               / greatest(sum(truth + (score > 0.5)::INT) OVER whole, 1) AS default_f1
    FROM scored
    WINDOW whole AS (PARTITION BY model_id, label_no),
           above AS (PARTITION BY model_id, label_no ORDER BY score DESC)
)
FROM cutoffs QUALIFY row_number() OVER (
    PARTITION BY model_id, label_no ORDER BY best_f1 DESC, threshold DESC
) = 1
"""

# TP, FP and FN counts per valid review, resampled to compute the bootstrap confidence interval.
REVIEW_COUNTS = f"WITH {REVIEW_CTES} SELECT model_id, tp, fp, fn FROM usable"

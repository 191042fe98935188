"""Tests that sketch estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.support import sql_rows
from tocsin.operators import sketches
from tocsin.plans import features, features_sql, text
from tocsin.plans.common_sql import CORPUS_CTES, REQUEST_CTES, STORED_CTES


@pytest.fixture(params=["sample", "awkward_rows", "no_rows"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_vocabulary_sizes(spark, data_dir):
    counts_sql = """count(DISTINCT id), count(DISTINCT term) FILTER (n = 1),
               count(DISTINCT term) FILTER (n = 2) FROM texts LEFT JOIN message_grams USING (id)"""
    statement = f"""WITH {CORPUS_CTES} SELECT genre, {counts_sql} WHERE genre IS NOT NULL GROUP BY genre
                    UNION ALL SELECT NULL, {counts_sql}"""
    exact_counts = {genre: counts for genre, *counts in sql_rows(data_dir, statement)}
    rows = text.approx_vocabulary_size(spark, data_dir).collect()
    assert Counter(row.genre for row in rows) == Counter(list(exact_counts))
    for genre, message_count, *estimates in rows:
        assert message_count == exact_counts[genre][0]
        assert estimates == [
            n and pytest.approx(n, rel=0.05, abs=2) for n in exact_counts[genre][1:]
        ]


def assert_reports_heavy_hitters(
    rows: list, exact_counts: dict[str, int], min_support: float
) -> None:
    total = sum(exact_counts.values())
    assert {ngram for ngram, n in exact_counts.items() if n >= min_support * total} <= {
        row[0] for row in rows
    }
    for ngram, occurrences, reported_total in rows:
        assert reported_total == total
        assert exact_counts[ngram] >= min_support * total / 2
        assert occurrences == pytest.approx(
            exact_counts[ngram], abs=min_support * total / 2
        )


def test_approx_frequent_bigrams(spark, data_dir):
    bigrams_sql = f"WITH {REQUEST_CTES} SELECT term, count(*) FROM request_grams WHERE n = 2 GROUP BY term"
    rows = text.approx_frequent_terms(spark, data_dir).collect()
    assert_reports_heavy_hitters(
        rows, dict(sql_rows(data_dir, bigrams_sql)), text.MIN_BIGRAM_SUPPORT
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    id_col = F.col("id")
    term = (
        F.when(id_col % 3 == 0, "hot")
        .when(id_col % 66 == 1, "warm")
        .otherwise(F.hex(id_col))
    )
    corpus_df = spark.range(60_000).select(F.array(term).alias("terms"))
    exact_counts = Counter(row.terms[0] for row in corpus_df.collect())
    assert_reports_heavy_hitters(
        sketches.frequent_ngrams(corpus_df, 1, 0.01).collect(), exact_counts, 0.01
    )


def test_approx_message_length_percentiles(spark, data_dir):
    statement = f"""WITH {STORED_CTES} SELECT genre, list_sort(list(length(message))) FROM messages
                    WHERE genre IS NOT NULL AND message IS NOT NULL GROUP BY genre"""
    lengths_by_genre = dict(sql_rows(data_dir, statement))
    rows = sorted(text.approx_message_lengths(spark, data_dir).collect())
    assert [row[:2] for row in rows] == [
        (g, p) for g in sorted(lengths_by_genre) for p in (50, 90, 99)
    ]
    for genre, percentile, message_count, length in rows:
        lengths = lengths_by_genre[genre]
        ranks = range(
            bisect_left(lengths, length) + 1, bisect_right(lengths, length) + 1
        )
        assert message_count == len(lengths)
        assert any(
            abs(rank - message_count * percentile / 100) <= 0.005 * message_count + 1
            for rank in ranks
        )


def test_hashed_term_counts_preserve_totals_with_few_collisions(spark, data_dir):
    def sum_counts_by_id(rows: list) -> dict[int, int]:
        sums = defaultdict(int)
        for row_id, _, count in rows:
            sums[row_id] += count
        return sums

    exact_counts = sql_rows(data_dir, features_sql.TERM_COUNTS)
    hashed_counts = features.hashed_term_counts(spark, data_dir).collect()
    assert sum_counts_by_id(hashed_counts) == sum_counts_by_id(exact_counts)
    assert (
        len({row[:2] for row in hashed_counts})
        == len(hashed_counts)
        >= 0.99 * len(exact_counts)
    )
    assert all(0 <= row.bucket < 1 << 20 for row in hashed_counts)
    assert len({row.bucket for row in hashed_counts}) >= 0.95 * len(
        {row[1] for row in exact_counts}
    )

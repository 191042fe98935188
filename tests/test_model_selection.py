"""Tests for cross-validation, grid search and model experiments, evaluated on held-out data."""

import math
from collections import Counter, defaultdict
from itertools import product

import pytest

from tests.support import assert_rows, label_set, majority_f1, micro_f1, sql_rows
from tocsin.plans import features_sql, labels, labels_sql, models, text_sql
from tocsin.plans.common_sql import STORED_CTES
from tocsin.plans.data_folder import DataFolder


@pytest.fixture(scope="module")
def truth(sample) -> dict[int, set[str]]:
    rows = sql_rows(sample, f"WITH {STORED_CTES} SELECT id, labels FROM examples")
    return {row_id: set(label_names) for row_id, label_names in rows}


@pytest.fixture(scope="module")
def terms(sample, truth) -> dict[int, list[str]]:
    corpus = sql_rows(sample, text_sql.ANALYZE_TRAINING)
    return {
        row_id: joined_terms.split()
        for row_id, _, joined_terms in corpus
        if row_id in truth
    }


@pytest.fixture(scope="module")
def baseline(truth) -> float:
    return majority_f1(list(truth.values()), list(truth.values()))


def test_cross_validation_predicts_every_example_in_its_fold(
    spark, sample, truth, baseline
):
    rows = models.cross_validate_forest(spark, sample).collect()
    assert_rows(
        labels.kfold_assign(spark, sample), [(row.id, row.fold) for row in rows]
    )
    assert {row.id: label_set(row.true_labels) for row in rows} == truth
    f1_score = micro_f1(
        (truth[row.id], label_set(row.predicted_labels)) for row in rows
    )
    assert baseline + 0.1 < f1_score < 0.95


def test_grid_search_selects_highest_mean_accuracy(spark, small_sample):
    rows = models.grid_search(spark, small_sample).collect()
    [(example_count,)] = sql_rows(
        small_sample, f"WITH {STORED_CTES} SELECT count(*) FROM examples"
    )
    assert sorted(row[:3] for row in rows) == list(
        product((1, 2), (50, 100, 200), (2, 3, 4))
    )
    assert {row.train_examples for row in rows} == {
        example_count - math.ceil(example_count / 5)
    }
    best = min(
        rows,
        key=lambda row: (-row.mean_accuracy, row.min_split, row.trees, row.max_ngram),
    )
    assert [row for row in rows if row.is_best] == [best]


def test_fully_grown_trees_fit_examples_with_unique_features(
    spark, sample, truth, terms
):
    scores = defaultdict(dict)
    misclassified_ids = set()
    for row in models.multilabel_forest(spark, sample).collect():
        assert (row.actual, row.predicted) == (
            row.category_name in truth[row.id],
            row.score > 0.5,
        )
        scores[row.id][row.category_name] = row.score
        if row.actual != row.predicted:
            misclassified_ids.add(row.id)
    label_names = {row[0] for row in sql_rows(sample, labels_sql.LABEL_DICTIONARY)}
    assert {
        row_id: set(row_scores) for row_id, row_scores in scores.items()
    } == dict.fromkeys(truth, label_names)

    ids_by_terms = defaultdict(list)
    for row_id, doc_terms in terms.items():
        ids_by_terms[tuple(sorted(doc_terms))].append(row_id)
    assert all(
        scores[row_id] == scores[ids[0]]
        for ids in ids_by_terms.values()
        for row_id in ids
    )
    unique_example_ids = {ids[0] for ids in ids_by_terms.values() if len(ids) == 1}
    assert len(unique_example_ids & misclassified_ids) < 0.02 * len(unique_example_ids)


def test_f1_improves_with_training_set_size(spark, sample, truth, baseline):
    rows = sorted(models.learning_curve(spark, sample).collect())
    test_size = math.ceil(len(truth) / 5)
    assert [row[:3] for row in rows] == [
        (percent, math.ceil((len(truth) - test_size) * percent / 100), test_size)
        for percent in (10, 25, 50, 100)
    ]
    assert rows[-1].micro_f1 > max(rows[0].micro_f1, baseline + 0.1)


def test_model_generalizes_to_each_large_held_out_genre(spark, sample, truth):
    genre_by_id = dict(
        sql_rows(sample, f"WITH {STORED_CTES} SELECT id, genre FROM examples")
    )
    sizes = Counter(genre for genre in genre_by_id.values() if genre is not None)
    rows = sorted(models.genre_holdout(spark, sample).collect())
    large_genres = sorted(
        genre for genre, size in sizes.items() if 20 * size >= len(truth)
    )
    assert [row[:3] for row in rows] == [
        (g, len(truth) - sizes[g], sizes[g]) for g in large_genres
    ]
    for row in rows:
        train_labels = [
            truth[row_id] for row_id in truth if genre_by_id[row_id] != row.genre
        ]
        test_labels = [
            truth[row_id] for row_id in truth if genre_by_id[row_id] == row.genre
        ]
        assert (
            row.micro_f1
            > row.baseline_f1
            == pytest.approx(majority_f1(train_labels, test_labels))
        )


def test_top_label_terms_have_high_feature_importance(spark, sample, terms):
    rows = models.term_importance(spark, sample).collect()
    doc_freqs = Counter(term for doc_terms in terms.values() for term in set(doc_terms))
    assert sorted(row[:2] for row in rows) == sorted(doc_freqs.items())
    assert min(row.importance for row in rows) == 0
    assert sum(row.importance for row in rows) == pytest.approx(1)
    top_terms = {row[2] for row in sql_rows(sample, features_sql.LABEL_TOP_TERMS)}
    assert sum(row.importance for row in rows if row.term in top_terms) > 0.25


def test_model_with_sentence_aware_tokenizer_beats_baseline(spark, sample, baseline):
    tp, fp, fn = (
        models.text_classifier(spark, sample).groupBy().sum("tp", "fp", "fn").first()
    )
    assert 2 * tp / (2 * tp + fp + fn) > baseline + 0.1


def test_promotion_selects_more_accurate_model(spark, sample, baseline):
    candidate, current = sorted(models.retrain_and_promote(spark, sample).collect())
    assert candidate.is_live == (candidate.subset_accuracy >= current.subset_accuracy)
    assert current.is_live != candidate.is_live
    assert min(candidate.micro_f1, current.micro_f1) > baseline + 0.05

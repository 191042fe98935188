"""Test evaluation metrics against hand-computed values and a reference bootstrap."""

import numpy as np
import pytest

from tests.support import assert_rows, sql_rows
from tocsin.operators import evaluation
from tocsin.plans import reviews, reviews_sql
from tocsin.session import create_local_df


def test_report_matches_hand_computed_metrics(spark):
    pairs = [("ab", "ab"), ("ab", "a"), ("c", ""), ("a", "ab")]
    schema = "truth array<string>, predicted array<string>"
    predictions = create_local_df(spark, [map(list, pair) for pair in pairs], schema)
    report = evaluation.label_report(
        predictions, create_local_df(spark, "abc", "label string")
    )
    assert evaluation.overall_metrics(predictions).first().subset_accuracy == 0.25
    assert_rows(
        report.select("label", "precision", "recall", "f1", "support"),
        [("a", 1.0, 1.0, 1.0, 3), ("b", 0.5, 0.5, 0.5, 2), ("c", 0.0, 0.0, 0.0, 1)],
    )
    assert_rows(
        evaluation.report_averages(predictions, report),
        [
            ("micro", 0.8, 2 / 3, 8 / 11, 6),
            ("macro", 0.5, 0.5, 0.5, 6),
            ("weighted", 2 / 3, 2 / 3, 2 / 3, 6),
            ("samples", 0.625, 0.625, 7 / 12, 6),
        ],
    )


@pytest.mark.parametrize("folder", ["sample", "awkward_rows"])
def test_f1_intervals_match_review_level_bootstrap(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    query = f"""SELECT model_id, list_sort(list([2 * tp, 2 * tp + fp + fn]))
                    FROM ({reviews_sql.REVIEW_COUNTS}) GROUP BY model_id"""
    counts = {model_id: np.array(rows) for model_id, rows in sql_rows(data_dir, query)}
    actual = reviews.f1_intervals(spark, data_dir).collect()
    assert sorted(row.model_id for row in actual) == sorted(counts)
    for row in actual:
        numer, denom = counts[row.model_id].T
        assert row.reviews == len(numer)
        assert row.micro_f1 == pytest.approx(numer.sum() / max(denom.sum(), 1))
        assert 0 <= row.f1_low <= row.f1_high <= 1
        if row.reviews >= 100:
            indices = np.random.default_rng(1).integers(
                row.reviews, size=(10_000, row.reviews)
            )
            low, high = np.quantile(
                numer[indices].sum(1) / denom[indices].sum(1), [0.025, 0.975]
            )
            assert [row.f1_low, row.f1_high] == pytest.approx(
                [low, high], abs=0.1 * (high - low)
            )
    assert_rows(reviews.f1_intervals(spark, data_dir), actual)

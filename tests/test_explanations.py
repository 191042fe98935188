"""Tests for prediction explanations. The inline messages are synthetic."""

from collections import defaultdict

import pytest

from tocsin.jobs import scoring
from tocsin.ml.classifier import Classifier, ModelSettings
from tocsin.ml.features import FeatureSettings
from tocsin.ml.forest import ForestSettings
from tocsin.ml.training_set import TrainingSet
from tocsin.operators.analyzer import Analyzer
from tocsin.plans.data_folder import DataFolder
from tocsin.session import create_local_df


def test_positive_predictions_have_contributions_for_all_terms(spark, small_sample):
    data = DataFolder(spark, small_sample)
    path = data.saved_model()
    model = Classifier.load(spark, path)
    positives_df = model.by_label(model.score(data.requests(), "query_text")).where(
        "predicted = 1"
    )
    scores = {
        (row.request_id, row.category_name): row.score for row in positives_df.collect()
    }
    terms = dict(data.analyzer.analyze(data.requests(), "query_text").collect())

    explanations = defaultdict(list)
    base_scores = set()
    for row in scoring.explanations(path, data.read("classify_requests")).collect():
        explanations[row.request_id, row.category_name].append(row)
        base_scores.add((row.category_name, row.base_score))
    assert scores and explanations.keys() == scores.keys()
    assert len(base_scores) == len(dict(base_scores))
    for key, rows in explanations.items():
        expected_terms = {None, *terms[key[0]]}
        assert (
            len(rows) == len(expected_terms)
            and {row.term for row in rows} == expected_terms
        )
        assert {row.score for row in rows} == {scores[key]}
        total_contribution = sum(row.contribution for row in rows)
        assert rows[0].base_score + total_contribution == pytest.approx(
            scores[key], abs=1e-9
        )


def test_attributes_score_to_presence_or_absence_of_predictive_term(spark):
    templates = [("need", ["other"]), ("need water", ["water"])]
    rows = [(i, *templates[i % 2]) for i in range(40)]
    examples = create_local_df(
        spark, rows, "id long, message string, labels array<string>"
    )
    features = FeatureSettings(levels=1, branches=[(3, 3), (1, 1)])
    settings = ModelSettings(features, ForestSettings(trees=9))
    model = Classifier.fit(TrainingSet.of(examples, Analyzer()), settings)
    texts = create_local_df(
        spark, [(1, " WATER need bread"), (2, None)], "id long, text string"
    )

    actual = {(row.id, row.term): row for row in model.explain(texts, "text").collect()}
    water = actual.pop((1, "water"))
    other = actual.pop((2, None))
    assert (water.category_name, other.category_name) == ("water", "other")
    assert water.score == other.score == 1
    assert water.contribution == pytest.approx(other.base_score)
    assert other.contribution == pytest.approx(water.base_score)
    assert {term for _, term in actual} == {None, "need", "bread", "water need bread"}
    assert [row.contribution for row in actual.values()] == pytest.approx([0] * 4)

"""Tests for positive-unlabelled (PU) learning: class prior, risk and held-out accuracy."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm import plain
from tests.support import assert_rows, write_parquet
from tocsin.llm import quality, queries


@pytest.mark.parametrize("good_share", [0.3, 0.85])
def test_recovers_prior_and_classes_without_negative_labels(spark, good_share):
    num_docs = 3_000
    texts = [plain.random_text(n, 40 + n % 50) for n in range(num_docs)]
    is_good = [n < good_share * num_docs for n in range(num_docs)]
    # Deliberately corrupt the remaining texts to create low-quality examples.
    rows = [
        (n, t if is_good[n] else t.upper().replace(" ", "!! "))
        for n, t in enumerate(texts)
    ]
    docs = plain.documents(spark, rows)
    is_labelled = (F.col("doc_id") < good_share * num_docs) & (F.col("doc_id") % 2 == 0)
    model = quality.fit_quality_model(
        quality.with_features(docs), is_labelled, sample_rows=1_000
    )
    assert model.prior == pytest.approx(good_share, abs=0.03)
    scores = model.score(docs).select("doc_id", "score").collect()
    assert np.mean([(score >= 0.5) == is_good[n] for n, score in scores]) >= 0.98


def test_prior_matches_hand_computed_value():
    positives = np.array([500, 500, 0])
    unlabelled = np.array([3_000, 3_000, 4_000])
    assert quality.best_bin_prior(positives, unlabelled) == pytest.approx(0.6)


def test_negative_class_risk_stays_non_negative():
    rng = np.random.default_rng(1)
    positives = rng.normal(size=(15, 40))
    unlabelled = rng.normal(size=(25, 40))
    model = quality.minimize_risk(positives, unlabelled, prior=0.5)
    margins = [x @ model.weights + model.bias for x in (unlabelled, positives)]
    negative_class_losses = [np.mean(1 / (1 + np.exp(-margin))) for margin in margins]
    assert negative_class_losses[0] - 0.5 * negative_class_losses[1] > -0.05


def test_handles_edge_cases(spark):
    rows = [*enumerate(plain.ODD_TEXTS), *[(None, plain.random_text(1, 100_000))] * 2]
    docs = plain.documents(spark, rows)
    model = quality.fit_quality_model(quality.with_features(docs), F.col("doc_id") > 6)
    results = model.score(docs).collect()
    assert len(results) == len(rows)
    assert all(0 <= row.score <= 1 and row.key == "key" for row in results)
    assert len({row.score for row in results if not row.text}) == 1


def test_score_defaults_to_half_without_positives_or_rows(spark):
    docs = plain.documents(spark, [(1, "some words")])
    for corpus in (docs, docs.limit(0)):
        model = quality.fit_quality_model(quality.with_features(corpus), F.lit(None))
        assert model.score(docs).first().score == 0.5
    assert model.score(docs.limit(0)).isEmpty()


def test_held_out_accuracy_without_label_leakage(spark, sample, tmp_path):
    labels = dict(plain.table_rows(sample, "labels", "doc_id", "quality"))
    results = queries.quality_scores(spark, sample).collect()
    eval_rows = [row for row in results if row.held_out and row.doc_id in labels]
    assert np.mean([row.predicted == labels[row.doc_id] for row in eval_rows]) >= 0.93
    assert (
        np.mean([row.predicted == 0 for row in eval_rows if labels[row.doc_id] == 0])
        >= 0.7
    )

    train_positives = [
        (n, 1)
        for n, label in labels.items()
        if label and zlib.crc32(b"%d" % n) % 3 != 1
    ]
    texts = plain.table_rows(sample, "documents", "doc_id", "text")
    write_parquet(
        tmp_path / "labels.parquet", train_positives, "doc_id long, quality int"
    )
    write_parquet(tmp_path / "documents.parquet", texts, "doc_id long, text string")
    assert_rows(queries.quality_scores(spark, str(tmp_path)), results)

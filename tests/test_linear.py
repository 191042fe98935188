"""Compare the linear model with the exact minimiser from Newton's method on dense matrices."""

import numpy as np
import pytest

from tests.support import sql_rows
from tocsin.ml import linear
from tocsin.ml.training_set import TrainingSet
from tocsin.operators.analyzer import Analyzer
from tocsin.operators.tfidf import idf_weights
from tocsin.plans import features_sql, labels_sql, models
from tocsin.plans.common_sql import STORED_CTES
from tocsin.session import create_local_df
from tocsin.sources.scratch import materialize


def dense_design_matrix(
    ids: list[int], term_indices: dict[str, int], weights: list[tuple]
) -> np.ndarray:
    """Build a matrix with a row per id, a column per term and a final intercept column of ones."""
    rows = {row_id: np.append(np.zeros(len(term_indices)), 1) for row_id in ids}
    for row_id, *_, term, weight in weights:
        if row_id in rows:
            rows[row_id][term_indices[term]] = weight
    return np.array(list(rows.values()))


def exact_probabilities(x: np.ndarray, y: np.ndarray, x_test: np.ndarray) -> np.ndarray:
    if y.min() == y.max():
        return np.full(len(x_test), float(y[0]))
    coefs = np.zeros(x.shape[1])
    ridge = np.append(np.full(x.shape[1] - 1, 2 * linear.PENALTY), 0)
    for _ in range(12):
        p = 1 / (1 + np.exp(-x @ coefs))
        gradient = x.T @ (p - y) / len(y) + ridge * coefs
        coefs -= np.linalg.solve(
            (x.T * p * (1 - p)) @ x / len(y) + np.diag(ridge), gradient
        )
    assert np.abs(gradient).max() < 1e-9
    return 1 / (1 + np.exp(-x_test @ coefs))


@pytest.mark.parametrize(
    ("folder", "group_bytes", "shared"),
    [
        ("small_sample", 1 << 25, 10**6),
        ("awkward_rows", 2_000, 10**6),
        ("small_sample", 1 << 25, 900),
    ],
)
def test_probabilities_match_exact_minimiser(
    spark, request, monkeypatch, folder, group_bytes, shared
):
    monkeypatch.setattr(linear, "SHARED_FEATURES", shared)
    monkeypatch.setattr(linear, "GROUP_BYTES", group_bytes)
    data_dir = request.getfixturevalue(folder)
    labels_by_id = dict(
        sql_rows(data_dir, f"WITH {STORED_CTES} SELECT id, labels FROM examples")
    )
    request_ids = [
        n
        for (n,) in sql_rows(
            data_dir, "SELECT DISTINCT request_id FROM classify_requests"
        )
    ]
    term_indices = {
        row[0]: row[1] for row in sql_rows(data_dir, features_sql.BUILD_VOCABULARY)
    }
    x = dense_design_matrix(
        list(labels_by_id), term_indices, sql_rows(data_dir, features_sql.TFIDF_VECTORS)
    )
    x_test = dense_design_matrix(
        request_ids, term_indices, sql_rows(data_dir, features_sql.VECTORIZE_REQUESTS)
    )
    # The optimum lies in the span of the training examples, so projecting onto that subspace
    # gives the exact solution from a much smaller problem.
    basis = np.linalg.qr(x[:, :-1].T).Q
    x, x_test = (
        np.column_stack([matrix[:, :-1] @ basis, matrix[:, -1]])
        for matrix in (x, x_test)
    )

    expected = {}
    for label, *_ in sql_rows(data_dir, labels_sql.LABEL_DICTIONARY):
        y = np.array([label in labels for labels in labels_by_id.values()], dtype=float)
        expected |= {
            (n, label): p
            for n, p in zip(request_ids, exact_probabilities(x, y, x_test))
        }
    rows = models.linear_classifier(spark, data_dir).collect()
    assert len(rows) == len(expected)
    assert {row[:2]: row.probability for row in rows} == pytest.approx(
        expected, rel=0.01, abs=0
    )


def test_rare_terms_in_long_document_contribute_to_probability(spark):
    # Synthetic data: each term in the long document has a negligible weight, but together they
    # shift its probability by 7%.
    texts = [["water"], ["fire"], [f"word{n}" for n in range(9_000)]]
    text_indices = np.append(np.arange(11_000) % 2, 2)
    y = (np.arange(len(text_indices)) % 7 == 0) | (text_indices == 2)
    rows = [
        (n, ["urgent"] if y[n] else [], texts[index])
        for n, index in enumerate(text_indices)
    ]
    schema = "id bigint, labels array<string>, terms array<string>"
    examples_df = materialize(create_local_df(spark, rows, schema))
    corpus_df = examples_df.drop("labels")

    training_set = TrainingSet(examples_df, ["urgent"], Analyzer())
    model = linear.LinearClassifier.fit(
        training_set, materialize(idf_weights(corpus_df))
    )
    # The three texts share no term, so their vectors are orthonormal.
    vectors = np.column_stack([np.eye(len(texts)), np.ones(len(texts))])
    expected = exact_probabilities(vectors[text_indices], y.astype(float), vectors)[-1]
    actual = model.probabilities(corpus_df.where(f"id = {len(rows) - 1}")).first()
    assert actual.probability == pytest.approx(expected, rel=0.01)


def test_rare_term_gradients_are_not_collected_to_driver_with_constant_label(
    spark, monkeypatch
):
    # Synthetic data: short messages plus four long documents with 10,000 unique words each.
    texts = [
        ["water"],
        ["fire"],
        *([f"word{k}_{n}" for n in range(10_000)] for k in range(4)),
    ]
    text_indices = np.append(np.arange(11_000) % 2, [2, 3, 4, 5])
    y = (np.arange(len(text_indices)) % 7 == 0) | (text_indices > 1)
    rows = [
        (n, ["seen"] + ["urgent"] * int(y[n]), texts[index])
        for n, index in enumerate(text_indices)
    ]
    schema = "id bigint, labels array<string>, terms array<string>"
    examples_df = materialize(create_local_df(spark, rows, schema).coalesce(2))
    corpus_df = examples_df.drop("labels")
    gradient_sizes = []
    original_log_loss = linear._log_loss

    def log_loss_spy(*args):
        loss, gradient = original_log_loss(*args)
        gradient_sizes.append(len(gradient))
        return loss, gradient

    monkeypatch.setattr(linear, "_log_loss", log_loss_spy)
    training_set = TrainingSet(examples_df, ["seen", "urgent"], Analyzer())
    model = linear.LinearClassifier.fit(
        training_set, materialize(idf_weights(corpus_df))
    )
    assert max(gradient_sizes) < 40_000
    vectors = np.column_stack([np.eye(len(texts)), np.ones(len(texts))])
    expected = exact_probabilities(vectors[text_indices], y.astype(float), vectors)[-1]
    actual = (
        model.probabilities(corpus_df.where(f"id = {len(rows) - 1}"))
        .drop("id")
        .collect()
    )
    assert dict(actual) == pytest.approx({"seen": 1, "urgent": expected}, rel=0.01)

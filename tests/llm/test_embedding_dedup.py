"""Tests for the E8 decoder, LSH recall and duplicate clusters against an all-pairs reference."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm import plain
from tests.support import assert_rows
from tocsin.llm import lattice, queries
from tocsin.llm.embedding_dedup import near_duplicate_vectors
from tocsin.session import create_local_df

SCHEMA = "vec_id long, embedding array<double>, label int"


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def expected_groups(rows: list[tuple]) -> list[tuple]:
    ids, vectors, labels = map(np.array, zip(*rows))
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.98) & (
        labels[:, None] == labels
    )
    edges = np.argwhere(np.triu(adjacency, 1)).tolist()
    degrees = Counter(node for edge in edges for node in edge)
    groups = enumerate(zip(ids.tolist(), plain.component_min_ids(ids.tolist(), edges)))
    return [
        (row_id, degrees[n], min_id, row_id == min_id) for n, (row_id, min_id) in groups
    ]


def test_decoder_returns_nearest_lattice_point():
    points = np.random.default_rng(0).normal(0, 3, (2_000, 8))
    decoded = lattice.nearest_point(points)
    steps = lattice.neighbour_steps()
    assert len(steps) == 240
    assert (decoded.sum(axis=1) % 2 == 0).all() and (
        (decoded - decoded[:, :1]) % 1 == 0
    ).all()
    assert (2 * decoded % 1 == 0).all()
    assert ((points - decoded) @ steps.T <= 1 + 1e-9).all()


@pytest.mark.parametrize("dimension, threshold", [(64, 0.98), (300, 0.9)])
def test_recall_at_similarity_threshold(dimension, threshold):
    a, unrelated = (
        l2_normalize(np.random.default_rng(n).normal(size=(2_000, dimension)))
        for n in (1, 2)
    )
    orthogonal = l2_normalize(
        unrelated - (unrelated * a).sum(axis=1, keepdims=True) * a
    )
    b = threshold * a + np.sqrt(1 - threshold**2) * orthogonal
    find_cells = lattice.CellFinder(lattice.LatticeHash(), dimension, threshold).cells

    def collision_rate(x: np.ndarray, y: np.ndarray) -> float:
        return ((x == y[:, :, :1]) | (y == x[:, :, :1])).any(axis=(1, 2)).mean()

    assert collision_rate(find_cells(a), find_cells(b)) >= 0.995
    assert collision_rate(find_cells(a), find_cells(unrelated)) <= (
        0.002 if threshold == 0.98 else 0.1
    )


def test_skewed_cells_count_each_edge_once(spark, many_partitions):
    rng = np.random.default_rng(3)
    centroids = l2_normalize(rng.normal(size=(40, 32)))[
        np.maximum(rng.integers(-30, 40, 240), 0)
    ]
    vectors = (centroids + rng.normal(0, 0.012, centroids.shape)) * rng.uniform(
        1, 9, (240, 1)
    )
    vectors = np.concatenate([vectors, vectors[:30], vectors[:5]])
    rows = [(1_000 - n, vector.tolist(), n % 2) for n, vector in enumerate(vectors)]
    result_df = near_duplicate_vectors(
        create_local_df(spark, rows, SCHEMA), slice_rows=12
    )
    assert_rows(result_df, expected_groups(rows))


def test_chain_has_edges_only_between_adjacent_vectors(spark):
    angles = np.arange(12) * np.arccos(0.99)
    rows = [
        (n, [np.cos(angle), np.sin(angle), 0.0], 1) for n, angle in enumerate(angles)
    ]
    unlabelled_df = create_local_df(spark, rows, SCHEMA).drop("label")
    result_df = near_duplicate_vectors(unlabelled_df, label_column=None)
    assert_rows(
        result_df, [(n, 1 if n in (0, 11) else 2, 0, n == 0) for n in range(12)]
    )


def test_handles_edge_cases(spark, either_join):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 2.0], None), (21, [1.0, 2.0], None), (22, [1.0, 2.0, 0.0], 1)]
    expected = [(row[0], 0, row[0], True) for row in rows]
    rows += [(30, [1.0, 2.0], 1), (30, [1.0, 2.0], 1), (31, [1e300, 2e300], 1)]
    rows += [(None, [1e-300, 2e-300], 1), (None, [5.0, 1.0], 1)]
    expected += [(30, 3, 30, True)] * 2 + [(31, 3, 30, False)]
    expected += [(None, 3, 30, False), (None, 0, None, False)]
    vectors_df = create_local_df(spark, rows, SCHEMA).withColumns(
        dict.fromkeys(["id", "node"], F.lit(0))
    )
    assert_rows(near_duplicate_vectors(vectors_df), expected)


def test_handles_empty_input(spark):
    assert near_duplicate_vectors(create_local_df(spark, [], SCHEMA)).isEmpty()


def test_sample_embeddings_match_reference(spark, sample):
    rows = plain.table_rows(sample, "embeddings", "vec_id", "embedding", "label")
    assert_rows(queries.embedding_groups(spark, sample), expected_groups(rows))

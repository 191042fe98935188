"""Tests that examples are serialized losslessly and compactly for tree-training tasks."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tocsin.ml.classifier import Classifier
from tocsin.ml.features import FeatureSettings, Vectorizer
from tocsin.ml.forest import ForestSettings, packing
from tocsin.ml.training_set import TrainingSet
from tocsin.operators.analyzer import Analyzer
from tocsin.session import create_local_df

N_TEXTS, N_WORDS = 3_000, 30


@pytest.fixture(scope="module")
def data(spark) -> TrainingSet:
    """Build a synthetic training set with a few frequent words and many rare ones."""
    texts = (
        (500 ** np.random.default_rng(0).random((N_TEXTS, N_WORDS)))
        .astype(int)
        .tolist()
    )
    rows = [
        (n, ["ab"[7 in words]], list(map(str, words))) for n, words in enumerate(texts)
    ]
    examples_df = create_local_df(
        spark, rows, "id bigint, labels array<string>, terms array<string>"
    )
    return TrainingSet(examples_df.coalesce(1), ["a", "b"], Analyzer())


@pytest.fixture(scope="module")
def vectorizer(data) -> Vectorizer:
    return Vectorizer.fit(data.examples, FeatureSettings())


def shuffled_bytes(spark) -> int:
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()


def count_weights(data: TrainingSet) -> int:
    return data.examples.agg(F.sum(F.size(F.array_distinct("terms")))).first()[0]


@pytest.mark.parametrize("broadcast_terms", [0, 70_000])
def test_packing_round_trip_preserves_arbitrary_levels(
    spark, monkeypatch, broadcast_terms
):
    monkeypatch.setattr(packing, "BROADCAST_TERMS", broadcast_terms)
    rng = np.random.default_rng(0)
    sizes = [0, 0, 1, 300, 0, 2, 17, 0]
    terms = [np.sort(rng.choice(70_000, size, replace=False)) for size in sizes]
    levels = [rng.choice([1, 2, 777, 20_001, 32_767], size) for size in sizes]
    examples = pa.table(
        {
            "labels": pa.array(
                [range(size % 3) for size in sizes], pa.list_(pa.int32())
            ),
            "terms": pa.array(terms).cast(pa.list_(pa.int32())),
            "levels": pa.array(levels).cast(pa.list_(pa.int16())),
            "node": rng.integers(-(1 << 63), 1 << 63, len(sizes)),
        }
    )
    vocabulary_df = spark.range(70_000).selectExpr(
        "id AS term_index", "1 + id % 97 / 7 AS idf"
    )
    with packing.packer_for(vocabulary_df, 70_000) as packer:
        packed = [
            packer.pack(batch) for batch in (examples[:0], examples[:2], examples[2:])
        ]
        assert packer.open(pa.table({"parcel": packed})) == examples


def test_large_trees_shuffle_few_bytes_per_weight(spark, data, vectorizer, monkeypatch):
    weight_count = count_weights(data)
    settings = ForestSettings(trees=2)
    bytes_before = shuffled_bytes(spark)
    model = Classifier.fit_forest(
        data, vectorizer, replace(settings, task_load=weight_count * 2 // 3)
    )
    assert model.forest.chains is not None
    assert shuffled_bytes(spark) - bytes_before < 2.5 * weight_count * settings.trees

    monkeypatch.setattr(packing, "BROADCAST_TERMS", 0)
    reference_model = Classifier.fit_forest(data, vectorizer, settings)
    assert (
        model.label_scores(data).collect()
        == reference_model.label_scores(data).collect()
    )


def test_bundled_trees_shuffle_few_bytes_per_weight(spark, data, vectorizer):
    weight_count = count_weights(data)
    cores = spark.sparkContext.defaultParallelism
    bytes_before = shuffled_bytes(spark)
    model = Classifier.fit_forest(data, vectorizer, ForestSettings(trees=cores + 1))
    assert model.forest.layout.n_bundles == cores
    assert shuffled_bytes(spark) - bytes_before < 2 * weight_count * cores

"""Tests for model persistence, evaluation and backfills after a reload. Messages are synthetic."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import functions as F
from tests.support import assert_rows
from tocsin.jobs import acceptance, etl, scoring, tables, vocabulary
from tocsin.jobs.corrections import apply_corrections
from tocsin.ml.classifier import Classifier, ModelSettings
from tocsin.ml.estimator import MessageClassifier
from tocsin.ml.forest import ForestSettings
from tocsin.ml.training_set import TrainingSet
from tocsin.operators import joins
from tocsin.operators.analyzer import Analyzer
from tocsin.operators.labels import training_examples
from tocsin.session import create_local_df
from tocsin.sources.store import Store

SMALL_MODEL_SETTINGS = ModelSettings(forest=ForestSettings(trees=9))


@pytest.fixture
def store(spark, tmp_path, plain_delivery):
    return etl.load_files(*plain_delivery, Store(spark, tmp_path / "store"))


@pytest.fixture
def texts(spark):
    rows = [(1, "water"), (2, "fire"), (3, "water")]
    return create_local_df(spark, rows, "request_id bigint, query_text string")


def training_set(store: Store, analyzer: Analyzer) -> TrainingSet:
    return TrainingSet.build(
        store.table(tables.MESSAGES), store.table(tables.CATEGORIES), analyzer
    )


def fail(*_, **__):
    raise OSError("power cut")


def test_custom_tokenizer_is_required_on_load(
    spark, store, texts, tmp_path, monkeypatch
):
    def by_space(text):
        return F.split(text, " ")

    Classifier.fit(
        training_set(store, Analyzer(tokenizer=by_space)), SMALL_MODEL_SETTINGS
    ).save(tmp_path / "m")
    with pytest.raises(ValueError, match="needs the tokenizer by_space"):
        Classifier.load(spark, tmp_path / "m")
    with pytest.raises(FileNotFoundError):
        Classifier.load(spark, store.path)
    for inline_rows in (100, 0):
        monkeypatch.setattr(joins, "INLINE_ROWS", inline_rows)
        loaded_model = Classifier.load(spark, tmp_path / "m", tokenizer=by_space)
        assert_rows(
            loaded_model.predict(texts.limit(2), "query_text"),
            [(1, ["related", "water"]), (2, ["fire", "related"])],
        )


def test_classifier_saves_and_loads_as_pipeline_stage(spark, store, texts, tmp_path):
    rename_stage = SQLTransformer(
        statement="SELECT *, query_text AS text FROM __THIS__"
    )
    classifier_stage = MessageClassifier(inputCol="text", predictionCol="on")
    Pipeline(stages=[rename_stage, classifier_stage]).save(str(tmp_path / "unfitted"))
    pipeline = Pipeline.load(str(tmp_path / "unfitted"))
    examples_df = training_examples(
        store.table(tables.MESSAGES), store.table(tables.CATEGORIES)
    )
    param_map = {pipeline.getStages()[1].numTrees: 3}
    pipeline.fit(
        examples_df.withColumnRenamed("message", "query_text"), param_map
    ).save(str(tmp_path / "fitted"))

    loaded_model = PipelineModel.load(str(tmp_path / "fitted"))
    assert loaded_model.stages[1].classifier.forest.layout.trees == 3
    assert_rows(
        loaded_model.transform(texts.limit(2)).select("request_id", "text", "on"),
        [(1, "water", ["related", "water"]), (2, "fire", ["fire", "related"])],
    )


def test_new_delivery_is_evaluated_and_reload_leaves_no_stale_rows(
    spark, store, tmp_path
):
    model_path = (
        Classifier.fit(training_set(store, Analyzer()), SMALL_MODEL_SETTINGS)
        .save(tmp_path / "model")
        .path
    )
    paths = tmp_path / "messages.csv", tmp_path / "categories.csv"
    paths[0].write_text(
        "id,message\n1,known id\n50,Need water here\n51,Big fire here\n"
    )
    paths[1].write_text(
        "id,categories\n1,fire-1\n50,related-1;water-1\n51,related-1;smoke-1\n"
    )
    output_store = acceptance.evaluate_delivery(
        model_path, store, *paths, Store(spark, tmp_path / "output")
    )
    assert_rows(
        output_store.table(tables.DELIVERY_REPORT),
        [
            ("fire", True, 2, 0, 0, 1, 0, 0.0, 0.0, 0.0, 0.5),
            ("related", True, 2, 2, 2, 0, 0, 1.0, 1.0, 1.0, 0.5),
            ("smoke", False, 2, 1, 0, 0, 1, 0.0, 0.0, 0.0, 0.5),
            ("water", True, 2, 1, 1, 0, 0, 1.0, 1.0, 1.0, 0.5),
        ],
    )

    for message_count in (40, 3):
        store = scoring.backfill_labels(store, model_path)
        store = vocabulary.update_vocabulary(
            store, store.table(tables.MESSAGES), Analyzer()
        )
        assert store.table(tables.MESSAGE_LABELS).count() == message_count
        assert (
            store.table(tables.VOCABULARY)
            .where(F.col("doc_freq") > message_count)
            .isEmpty()
        )
        store = etl.load_files(*paths, store)

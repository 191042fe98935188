"""Tests for disk usage during training and for cleanup of scratch tables and shuffle files."""

import time
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from hashlib import sha256
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark import SparkFiles

from tests import awkward
from tests.support import assert_rows
from tocsin.jobs import acceptance, etl, tables
from tocsin.ml import training_set
from tocsin.ml.classifier import Classifier, ModelSettings
from tocsin.ml.features import FeatureSettings, Vectorizer
from tocsin.ml.forest import ForestSettings
from tocsin.ml.training_set import TrainingSet
from tocsin.operators import sampling
from tocsin.operators.analyzer import Analyzer
from tocsin.plans import models
from tocsin.plans.data_folder import DataFolder, scratch_store
from tocsin.sources import scratch

SMALL_MODEL_SETTINGS = ModelSettings(forest=ForestSettings(trees=3))


@pytest.fixture
def shared(tmp_path, monkeypatch) -> Path:
    """Redirect the test's scratch tables to a temporary directory and return its path."""
    monkeypatch.setattr(scratch, "shared_folder", lambda spark: str(tmp_path))
    return tmp_path


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> DataFolder:
    """Create 40 synthetic messages, labelled ``water`` for even ids and ``fire`` for odd ids."""
    labels = ("water", "fire")
    genres = ("sms", "news", "social", "hotline")
    messages = [
        (n, n, f"{labels[n % 2]} here", None, genres[n // 10]) for n in range(40)
    ]
    categories = [(n, n, f"{labels[n % 2]}-1") for n in range(40)]
    rows = {"raw_messages": messages, "raw_categories": categories}
    return DataFolder(
        spark, awkward.write_data_dir(tmp_path_factory.mktemp("export"), rows)
    )


def scratch_tables(shared: Path) -> set[Path]:
    return set(shared.rglob("table-*"))


def test_training_deletes_scratch_tables_and_keeps_saved_model(spark, folder, shared):
    model = Classifier.load(spark, folder.saved_model())
    assert not scratch_tables(shared)
    predictions = model.predict(
        folder.messages.where("id < 2").select("id", "message"), "message"
    )
    assert dict(predictions.collect()) == {0: ["water"], 1: ["fire"]}


@contextmanager
def leaves_no_shuffle_files() -> Iterator[None]:
    local_dir = Path(SparkFiles.getRootDirectory()).parents[1]
    existing_files = set(local_dir.glob("blockmgr-*/*/shuffle_*.data"))

    def count_shuffle_bytes() -> int:
        total = 0
        for file in set(local_dir.glob("blockmgr-*/*/shuffle_*.data")) - existing_files:
            with suppress(FileNotFoundError):
                total += file.stat().st_size
        return total

    yield
    # Executors delete shuffle files asynchronously.
    deadline = time.monotonic() + 10
    while count_shuffle_bytes() > 100_000 and time.monotonic() < deadline:
        time.sleep(0.1)
    assert count_shuffle_bytes() <= 100_000


def test_training_set_preparation_cleans_up_shuffle_files(spark):
    columns = "id", "sha2(string(id), 256) AS message", "array('a') AS labels"
    messages = spark.range(20_000).selectExpr(*columns)
    with leaves_no_shuffle_files():
        train, test = TrainingSet.of(messages.repartition("id"), Analyzer()).split()
    assert (train.size, test.size) == (16_000, 4_000)


def test_shuffle_cleanup_restores_session_config(spark):
    config_key = scratch.SHUFFLE_CLEANUP_SETTING
    session = spark.newSession()
    with scratch.freed_shuffles(session):
        with scratch.freed_shuffles(session):
            pass
        assert session.conf.get(config_key) == "true"
    assert session.conf.get(config_key, None) is None
    session.conf.set(config_key, "false")
    with scratch.freed_shuffles(session):
        assert session.conf.get(config_key) == "false"
    assert session.conf.get(config_key, None) == "false"


@pytest.fixture
def open_scopes(shared, monkeypatch) -> list[int]:
    """Record the number of scratch scopes after each fit, treating every training set as large."""
    original_fit_forest = Classifier.fit_forest
    scope_counts = []

    def fit_forest_spy(*args):
        model = original_fit_forest(*args)
        scope_counts.append(len(list(shared.glob("*/scope-*"))))
        return model

    monkeypatch.setattr(training_set, "LARGE_TERMS_PER_CORE", 0, raising=False)
    monkeypatch.setattr(Classifier, "fit_forest", fit_forest_spy)
    return scope_counts


def test_backfill_does_not_materialize_export_before_training(
    spark, folder, shared, monkeypatch
):
    def interrupt(_):
        raise InterruptedError

    monkeypatch.setattr(DataFolder, "saved_model", interrupt)
    with pytest.raises(InterruptedError):
        models.backfill_labels(spark, folder.path)
    assert not list(shared.rglob("*.parquet"))


def test_forest_fit_on_small_training_set_cleans_up_shuffle_files(spark):
    text_expr = (
        "array_join(transform(sequence(50, 150), n -> string(n * 200 + id % n)), ' ')"
    )
    messages = spark.range(1_000).selectExpr(
        "id", f"{text_expr} AS message", "array('a') AS labels"
    )
    train, test = TrainingSet.of(messages, Analyzer()).split()
    forest_settings = ForestSettings(trees=spark.sparkContext.defaultParallelism + 1)
    vectorizer = Vectorizer.fit(train.examples, FeatureSettings())
    with leaves_no_shuffle_files():
        model = Classifier.fit_forest(train, vectorizer, forest_settings)
    assert model.outcomes(test).where("truth = predicted").count() == test.size


def tables_with_column(shared: Path, column: str) -> set[Path]:
    files = shared.glob("**/table-*/*.parquet")
    return {file.parent for file in files if column in pq.read_schema(file).names}


def test_multi_pass_sort_of_large_training_set_matches_single_pass(spark, monkeypatch):
    messages = spark.range(400).selectExpr(
        "id", "string(id) AS message", "array('a') AS labels"
    )
    single_pass_splits = TrainingSet.of(messages, Analyzer()).split()
    original_number_rows = sampling.number_rows
    row_counts = []

    def number_rows_spy(df, *args):
        row_counts.append(df.count())
        return original_number_rows(df, *args)

    monkeypatch.setattr(training_set, "LARGE_TERMS_PER_CORE", 0)
    monkeypatch.setattr(sampling, "number_rows", number_rows_spy)
    for actual, expected in zip(
        TrainingSet.of(messages, Analyzer()).split(), single_pass_splits
    ):
        assert_rows(actual.examples, expected.examples.collect())
    assert sum(row_counts) == 400 and max(row_counts) < 150


def test_only_one_copy_of_examples_is_on_disk_at_fit_time(folder, shared, monkeypatch):
    def check_and_interrupt(*_):
        assert len(tables_with_column(shared, "genre")) == 1
        raise InterruptedError

    monkeypatch.setattr(Classifier, "fit", check_and_interrupt)
    with pytest.raises(InterruptedError):
        folder.saved_model()


def test_examples_are_deleted_before_model_is_saved(spark, folder, shared, monkeypatch):
    def check_and_interrupt(*_):
        assert tables_with_column(shared, "ballots") and not tables_with_column(
            shared, "genre"
        )
        raise InterruptedError

    monkeypatch.setattr(Classifier, "save", check_and_interrupt)
    with pytest.raises(InterruptedError):
        models.explain_predictions(spark, folder.path)


def test_vectorizer_fit_cleans_up_shuffle_files(spark):
    documents = spark.range(20_000).selectExpr(
        "array(sha2(string(id % 10000), 256)) AS terms"
    )
    with leaves_no_shuffle_files():
        vectorizer = Vectorizer.fit(documents, FeatureSettings())
    assert vectorizer.vocabulary.count() == 10_000


def test_per_fold_vectorizer_fit_cleans_up_shuffle_files(spark):
    documents = spark.range(20_000).selectExpr(
        "id", "array(sha2(string(id div 4), 256)) AS terms"
    )
    fold_filters = [documents.id % 2 == fold for fold in range(2)]
    with leaves_no_shuffle_files():
        vectorizers = Vectorizer.fit_each(documents, fold_filters, FeatureSettings())
    assert [vectorizer.vocabulary.count() for vectorizer in vectorizers] == [
        5_000,
        5_000,
    ]


def test_load_export_cleans_up_shuffle_files(spark):
    columns = "id AS record_no", "id", "sha2(string(id), 256) AS message"
    records = spark.range(20_000).selectExpr(*columns).repartition(2)
    with leaves_no_shuffle_files():
        store = etl.load_export(scratch_store(spark), records)
    assert store.table(tables.MESSAGES).count() == 20_000


def test_only_one_copy_of_delivered_messages_is_on_disk_at_scoring_time(
    spark, folder, shared, monkeypatch
):
    model_path = folder.saved_model()
    store = etl.load_export(scratch_store(spark), *folder.export())
    # Synthetic water requests, each padded with a hash digest so that the text compresses poorly.
    ids = range(100, 3_100)
    paths = (shared / "messages.csv", shared / "categories.csv")
    message_lines = [f"{n},water here {sha256(bytes(n)).hexdigest()}" for n in ids]
    paths[0].write_text("\n".join(["id,message", *message_lines]))
    paths[1].write_text("\n".join(["id,categories", *[f"{n},water-1" for n in ids]]))
    original_predict = Classifier.predict
    copy_counts = []

    def predict_spy(*args):
        copy_counts.append(len(tables_with_column(shared, "message")))
        return original_predict(*args)

    monkeypatch.setattr(Classifier, "predict", predict_spy)
    with leaves_no_shuffle_files():
        output = acceptance.evaluate_delivery(
            model_path, store, *paths, scratch_store(spark)
        )
    assert copy_counts == [1]
    report = output.table(tables.DELIVERY_REPORT).select(
        "category_name", "tp", "fp", "fn"
    )
    assert_rows(report, [("fire", 0, 0, 0), ("water", 3_000, 0, 0)])

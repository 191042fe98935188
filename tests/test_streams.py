"""Tests that streaming results match batch results across micro-batch splits and restarts."""

import os
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests import awkward
from tests.support import assert_matches_sql, write_parquet
from tocsin.plans import streams_sql
from tocsin.plans.data_folder import DataFolder
from tocsin.sources.inputs import SCHEMAS
from tocsin.sources.store import Store
from tocsin.streaming import corrections, dashboard, quality
from tocsin.streaming.sink import ROCKSDB_PROVIDER, TriggerConfig


@pytest.fixture
def run_with_a_stop(spark, tmp_path, monkeypatch):
    """Run a stream with one file per micro-batch, failing and restarting after the first commit."""
    output = Store(spark, tmp_path / "output")
    checkpoint = tmp_path / "checkpoint"
    original_commit = Store.commit

    def commit_then_fail(store: Store, **changes) -> None:
        original_commit(store, **changes)
        raise OSError("power cut")

    def run(start, **files: list[list[tuple]]) -> Store:
        sources = [
            write_stream_input(tmp_path / table, table, batches)
            for table, batches in files.items()
        ]
        resume = partial(
            start,
            *sources,
            output=output,
            checkpoint=checkpoint,
            pace=TriggerConfig(None, 1),
        )
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power"
        ):
            patch.setattr(Store, "commit", commit_then_fail)
            resume().awaitTermination()
        assert output.latest().version == 1
        resume().awaitTermination()
        assert output.latest().version == max(map(len, files.values()))
        return output.latest()

    return run


def write_stream_input(input_dir: Path, table: str, batches: list[list[tuple]]) -> str:
    for index, rows in enumerate(batches):
        write_parquet(input_dir / f"{index}.parquet", rows, SCHEMAS[table])
        os.utime(input_dir / f"{index}.parquet", (1e9 + index, 1e9 + index))
    return str(input_dir)


def out_of_order_batches_with_duplicates(rows: list[tuple]) -> list[list[tuple]]:
    return [rows[2::3], rows[1::3], rows[::-1]]


@pytest.fixture(scope="module")
def data(spark, awkward_rows):
    return DataFolder(spark, awkward_rows)


@pytest.fixture(scope="module")
def model_path(data):
    return data.saved_model()


@pytest.fixture
def rocksdb_state(spark):
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    yield
    spark.conf.unset("spark.sql.streaming.stateStore.providerClass")


def test_labels_are_counted_after_their_message_arrives(run_with_a_stop, data):
    messages = sorted(awkward.RAW_MESSAGES)
    labels = awkward.RAW_CATEGORIES
    store = run_with_a_stop(
        dashboard.live_counts,
        raw_messages=[messages[:2], messages[2:15], messages[15:]],
        raw_categories=[labels[:1], labels[1:9] + labels[13:14], labels[9:]],
    )
    assert_matches_sql(
        store.table(dashboard.LIVE_COUNTS), data.path, streams_sql.STREAM_DASHBOARD
    )


def test_older_correction_does_not_overwrite_newer_one(run_with_a_stop, data):
    rows = awkward.LABEL_CORRECTIONS
    store = run_with_a_stop(
        corrections.follow_corrections,
        label_corrections=[[rows[0], rows[2]], rows[1:], rows[1:3]],
    )
    latest_df = store.table(corrections.LATEST_CORRECTIONS)
    assert_matches_sql(latest_df, data.path, streams_sql.STREAM_LABEL_CORRECTIONS)


def test_late_reviews_update_metrics_for_their_event_date(run_with_a_stop, data):
    start = partial(quality.daily_quality, models=data.read("past_models"))
    store = run_with_a_stop(
        start, model_reviews=out_of_order_batches_with_duplicates(awkward.MODEL_REVIEWS)
    )
    daily_quality_df = store.table(quality.DAILY_QUALITY)
    assert_matches_sql(daily_quality_df, data.path, streams_sql.STREAM_MODEL_QUALITY)

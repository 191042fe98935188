"""Tests for the load, merge, correction and streaming jobs. All records are synthetic."""

import os
from itertools import batched

import pytest
from pyspark.sql import functions as F

from tests import awkward
from tests.support import assert_matches_sql, assert_rows
from tocsin.jobs import etl, tables, vocabulary
from tocsin.jobs.corrections import (
    apply_corrections,
    uncorrected_labels,
    labels_with_origin,
)
from tocsin.operators.analyzer import Analyzer
from tocsin.plans import loading_sql
from tocsin.plans.data_folder import DataFolder, scratch_store
from tocsin.session import create_local_df
from tocsin.sources.inputs import SCHEMAS
from tocsin.sources.store import Store
from tocsin.streaming.etl import load_arriving_files
from tocsin.streaming.sink import TriggerConfig

MESSAGE_FILES = [
    '1,We need water,,direct\n1,A later copy,,news\n3,"   ",,direct\n4,,,social\n,no id,,sms\n',
    '3,Text after a blank,,direct\n5,"Two\nlines",,social\nx,bad id,,sms\nNA,no id again,,sms\n',
    "1,Much later,,sms\n6,More water,orig,\n",
]
CATEGORY_FILES = [
    "1,related-1;water-1;fire-0\n1,fire-1\n6,water-1;water-1;first-aid-1\n5,related-2\n",
    "",
    "5,related-1\n99,orphan-1\n4,related-1,extra\n4,\n",
]
MESSAGES = [
    (1, "We need water", None, "direct"),
    (4, None, None, "social"),
    (None, "no id", None, "sms"),
    (5, "Two\nlines", None, "social"),
    (6, "More water", "orig", None),
]
CATEGORIES = [(1, "related"), (1, "water"), (6, "water"), (6, "water"), (99, "orphan")]


def deliver(landing_dir, *file_indices: int) -> tuple[str, str]:
    """Write the selected CSV files, setting modification times to simulate arrival by index."""
    datasets = {
        "messages": ("id,message,source_text,genre", MESSAGE_FILES),
        "categories": ("id,categories", CATEGORY_FILES),
    }
    for dataset, (header, contents) in datasets.items():
        (landing_dir / dataset).mkdir(parents=True, exist_ok=True)
        for index in file_indices:
            path = landing_dir / dataset / f"{index}.csv"
            path.write_text(f"{header}\n{contents[index]}")
            os.utime(path, (1e9 + index, 1e9 + index))
    return str(landing_dir / "messages"), str(landing_dir / "categories")


def assert_fully_loaded(store: Store) -> None:
    assert_rows(store.table(tables.MESSAGES), MESSAGES)
    assert_rows(store.table(tables.CATEGORIES), CATEGORIES)
    assert_rows(
        store.table(tables.REJECTED_RECORDS),
        [
            ("messages", "1.csv", "x,bad id,,sms", "bad_id"),
            ("categories", "2.csv", "4,related-1,extra", "extra_fields"),
        ],
    )
    assert_rows(
        store.table(tables.BROKEN_ENTRIES).drop("record_no"),
        [("0.csv", 6, 3, "first-aid-1", "hyphens"), ("2.csv", 4, 1, None, "missing")],
    )
    assert etl.load_totals(store) == (6, 5, 5)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "store")


def test_full_load_overwrites_existing_data(spark, store, tmp_path, awkward_rows):
    store = etl.load_export(store, *DataFolder(spark, awkward_rows).export())
    assert_fully_loaded(etl.load_files(*deliver(tmp_path, 0, 1, 2), store))


def test_incremental_merge_is_idempotent_and_matches_full_load(store, tmp_path):
    for index in (0, 1):
        store = etl.merge_files(*deliver(tmp_path / str(index), index), store)
    messages_dir, categories_dir = deliver(tmp_path, 0, 1, 2)
    store = etl.merge_files(None, categories_dir, store)
    assert_fully_loaded(etl.merge_files(messages_dir, categories_dir, store))


def test_streaming_with_restart_matches_full_load(store, tmp_path):
    for file_indices in [(0,), (1, 2)]:
        paths = deliver(tmp_path, *file_indices)
        trigger = TriggerConfig(files_per_batch=1)
        load_arriving_files(
            *paths, store, tmp_path / "progress", trigger
        ).awaitTermination()
    assert store.latest().version == 3
    assert_fully_loaded(store.latest())


def test_streaming_orders_files_by_name_not_modification_time(store, tmp_path):
    paths = deliver(tmp_path, 0, 1, 2)
    for path in tmp_path.glob("*/*.csv"):
        os.utime(path, (1e9, 1e9 - int(path.stem)))
    trigger = TriggerConfig(files_per_batch=1)
    load_arriving_files(
        *paths, store, tmp_path / "progress", trigger
    ).awaitTermination()
    assert_fully_loaded(store.latest())


def test_correction_rewrites_only_files_containing_its_id(spark, store):
    categories_df = spark.range(0, 8, numPartitions=4).withColumn(
        "category_name", F.lit("water")
    )
    before = store.commit(replace={tables.CATEGORIES: categories_df})
    correction_df = create_local_df(
        spark, [(1, 7, awkward.at(0), "fire-1")], SCHEMAS["label_corrections"]
    )
    after = apply_corrections(before, correction_df)
    assert_rows(
        after.table(tables.CATEGORIES), [*((n, "water") for n in range(7)), (7, "fire")]
    )
    old_files, new_files = (
        {*snapshot.table(tables.CATEGORIES).inputFiles()}
        for snapshot in (before, after)
    )
    unused_files = [
        os.path.basename(row.path) for row in after.unused_files().collect()
    ]
    assert len(old_files & new_files) == 3 and unused_files == [
        *map(os.path.basename, old_files - new_files)
    ]


def test_validation_reports_every_file(spark, tmp_path):
    assert_rows(
        etl.validate_files(spark, *deliver(tmp_path, 0, 1, 2)),
        [
            ("messages", "0.csv", 5, 0, 1, 0, True),
            ("messages", "1.csv", 3, 1, 1, 0, False),
            ("messages", "2.csv", 2, 0, 0, 0, True),
            ("categories", "0.csv", 4, 0, 0, 1, False),
            ("categories", "1.csv", 0, 0, 0, 0, True),
            ("categories", "2.csv", 3, 1, 0, 1, False),
        ],
    )


def test_strict_jobs_fail_before_writing(spark, store, tmp_path, awkward_rows):
    paths = deliver(tmp_path, 0)
    with pytest.raises(etl.InvalidInput, match="0.csv"):
        etl.validate_files(spark, *paths, strict=True)
    with pytest.raises(etl.InvalidInput, match="0.csv"):
        etl.load_files(*paths, store, strict=True)
    with pytest.raises(etl.InvalidInput, match="broken label entries"):
        etl.load_export(store, *DataFolder(spark, awkward_rows).export(), strict=True)
    assert not (tmp_path / "store").exists()


def test_strict_job_loads_valid_files(store, tmp_path):
    messages_dir, categories_dir = deliver(tmp_path, 0, 1)
    store = etl.load_files(
        f"{messages_dir}/0.csv", f"{categories_dir}/1.csv", store, strict=True
    )
    assert_rows(store.table(tables.MESSAGES), MESSAGES[:3])


def test_corrections_are_idempotent_and_order_independent(spark, store, awkward_rows):
    data = DataFolder(spark, awkward_rows)
    schema = SCHEMAS["label_corrections"]
    store = etl.load_export(store, raw_categories=data.read("raw_categories"))
    shuffled = [awkward.LABEL_CORRECTIONS[n] for n in (0, 3, 5, 8, 2, 1, 4, 6, 7)]
    for batch in [*batched(shuffled, 4), shuffled]:
        store = apply_corrections(store, create_local_df(spark, batch, schema))

    assert_matches_sql(
        labels_with_origin(store), data.path, loading_sql.UPSERT_LABEL_CORRECTIONS
    )
    assert_matches_sql(
        uncorrected_labels(store), data.path, loading_sql.NORMALIZE_CATEGORIES
    )
    assert_rows(
        store.table(tables.IGNORED_CORRECTIONS).select("correction_id"), [(5,), (6,)]
    )
    assert_rows(
        store.table(tables.BROKEN_CORRECTIONS).select("id", "entry"), [(1, "bad")]
    )


def test_late_arriving_label_record_does_not_overwrite_correction(
    spark, store, tmp_path
):
    store = etl.load_files(*deliver(tmp_path, 0), store)
    correction = [(1, 99, awkward.at(0), "fire-1")]
    store = apply_corrections(
        store, create_local_df(spark, correction, SCHEMAS["label_corrections"])
    )
    store = etl.merge_files(*deliver(tmp_path, 2), store)
    assert_rows(store.table(tables.CATEGORIES).where("id = 99"), [(99, "fire")])


def test_vocabulary_update_is_idempotent_and_matches_full_rebuild(spark, store):
    texts = [
        (1, "water tent"),
        (2, None),
        (None, "ignored"),
        (3, "food water"),
        (4, "a"),
    ]
    messages_df = create_local_df(spark, texts, "id bigint, message string")
    analyzer = Analyzer()
    rebuilt_store = vocabulary.build_vocabulary(
        scratch_store(spark), messages_df, analyzer
    )
    store = vocabulary.build_vocabulary(store, messages_df.where("id < 3"), analyzer)
    for old_indices in ([None, None, 0, 1], [0, 1, 2, 3]):
        store = vocabulary.update_vocabulary(store, messages_df, analyzer)
        updated_df = store.table(vocabulary.VOCABULARY)
        assert_rows(
            updated_df.drop("old_index"),
            rebuilt_store.table(vocabulary.VOCABULARY).collect(),
        )
        assert_rows(
            updated_df.select("term_index", "old_index"), enumerate(old_indices)
        )

"""Tests for the versioned table store and scratch tables."""

from functools import partial
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows
from tocsin.session import run_concurrently
from tocsin.sources import scratch
from tocsin.sources import store as store_module
from tocsin.sources.store import ConcurrentModificationError, TableNotFoundError, Store


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "a store")


def test_replace_overwrites_rows_and_keeps_old_snapshots_readable(spark, store):
    first = store.commit(replace={"numbers": spark.range(3)})
    second = first.commit(replace={"numbers": first.table("numbers").where("id = 1")})
    assert_rows(second.table("numbers"), [(1,)])
    assert_rows(first.table("numbers"), [(0,), (1,), (2,)])
    assert store.latest().version == 2


def test_commit_is_atomic_when_a_write_fails(spark, store):
    store = store.commit(replace={"a": spark.range(1), "b": spark.range(1)})
    failing_df = spark.range(1).select(
        F.raise_error("disk full").cast("long").alias("id")
    )
    with pytest.raises(Exception, match="disk full"):
        store.commit(
            replace={"a": spark.range(5), "b": failing_df}, notes={"done": True}
        )
    assert_rows(store.latest().table("a"), [(0,)])
    assert store.latest().notes == {}


def test_compaction_preserves_appends_and_upserts(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "FOLDERS_PER_GENERATION", 2)
    keys = ["a", None, "a", "b", None, "a", "c"]
    for value, key in enumerate(keys):
        df = spark.range(value, value + 1, 1, 1).select(
            F.lit(key).cast("string").alias("k"), "id"
        )
        store = store.commit(append={"log": df}, upsert={"last": (df, ["k"])})
    assert_rows(store.table("log"), [(key, value) for value, key in enumerate(keys)])
    assert_rows(store.table("last"), [("a", 5), (None, 4), ("b", 3), ("c", 6)])
    assert len(store.table("log").inputFiles()) == 3


def test_append_rejects_mismatched_columns(spark, store):
    store = store.commit(append={"numbers": spark.range(1)})
    with pytest.raises(ValueError, match="has columns"):
        store.commit(append={"numbers": spark.range(1).toDF("other")})


def test_commits_conflict_only_on_the_same_table(spark, store):
    store.commit(replace={"a": spark.range(1)}, notes={"first": 1})
    merged = store.commit(replace={"b": spark.range(1)}, notes={"second": 2})
    assert (merged.names, merged.notes) == (["a", "b"], {"first": 1, "second": 2})
    with pytest.raises(ConcurrentModificationError):
        store.commit(append={"a": spark.range(1)})


def test_concurrent_commits_do_not_lose_updates(spark, store):
    run_concurrently(
        spark, [partial(store.commit, notes={name: 1}) for name in "abcdefgh"]
    )
    assert store.latest().notes == dict.fromkeys("abcdefgh", 1)


def test_keyed_table_rejects_appends(spark, store):
    store = store.commit(upsert={"numbers": (spark.range(1), ["id"])})
    with pytest.raises(ValueError, match="takes only upserts"):
        store.commit(append={"numbers": spark.range(1)})


def test_latest_returns_most_recent_version(store):
    for version in range(1, 21):
        store = store.commit(notes={"number": version})
        assert store.latest().notes == {"number": version}


def test_tables_are_queryable_by_name_until_dropped(spark, store):
    store = store.commit(replace={"a": spark.range(3), "b": spark.range(2, 5)})
    assert_rows(store.sql("SELECT id, '{x}' FROM a JOIN b USING (id)"), [(2, "{x}")])
    with pytest.raises(TableNotFoundError):
        store.commit(drop=["a"]).table("a")


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope(spark):
        inner_path = Path(
            urlparse(scratch.materialize(spark.range(3)).inputFiles()[0]).path
        )
        assert inner_path.is_relative_to(urlparse(scratch.shared_folder(spark)).path)
        assert inner_path.exists()
    assert not inner_path.exists()
    assert outer_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "k8s://example", "local-cluster[2,1,1024]"])
def test_cluster_requires_a_configured_shared_folder(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        conf={scratch.CHECKPOINT_SETTING: "hdfs:///x"}, sparkContext=context
    )
    assert scratch.shared_folder(session) == "hdfs:///x"
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.shared_folder(SimpleNamespace(conf={}, sparkContext=context))

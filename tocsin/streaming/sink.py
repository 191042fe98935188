"""Write a stream to a store with exactly-once semantics."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tocsin.sources.scratch import materialize, scratch_scope
from tocsin.sources.store import Store

ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_SETTINGS = {
    _STATE_STORE_SETTING: ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Builds the keyword arguments for ``Store.commit`` from the current store and a micro-batch.
ChangeBuilder = Callable[[Store, DataFrame], dict]


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings: run every ``interval`` until stopped, or use ``availableNow`` if unset."""

    interval: str | None = None
    files_per_batch: int | None = None


AVAILABLE_NOW = TriggerConfig()


def write_to_store(
    stream_df: DataFrame,
    output: Store,
    checkpoint: str,
    build_changes: ChangeBuilder,
    pace: TriggerConfig,
) -> StreamingQuery:
    """Start a streaming query that commits each micro-batch to ``output``.

    The batch id is committed atomically with the rows, making writes idempotent. If the job stops
    between that commit and Spark's own, the replayed batch is detected and not applied again.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        store = Store(spark, output.path)
        progress_key = (
            f"stream {spark.sparkContext.getLocalProperty('sql.streaming.queryId')}"
        )
        if store.notes.get(progress_key, -1) >= batch_id:
            # A replayed batch must still run, or upstream stateful operators would miss its rows.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(spark):
            store.commit(
                **build_changes(store, batch_df), notes={progress_key: batch_id}
            )

    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(commit_batch)
        .trigger(**trigger)
    )
    with _use_rocksdb_state_store(stream_df.sparkSession):
        return writer.option("checkpointLocation", str(checkpoint)).start()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started in this context, unless a provider is set.

    Their state retains every id seen, which outgrows Spark's default on-heap state store.
    """
    defaults = (
        _ROCKSDB_SETTINGS if spark.conf.get(_STATE_STORE_SETTING, None) is None else {}
    )
    for setting, value in defaults.items():
        spark.conf.set(setting, value)
    try:
        yield
    finally:
        for setting in defaults:
            spark.conf.unset(setting)


def upsert_into(table: str, key: Sequence[str]) -> ChangeBuilder:
    """Return a ``ChangeBuilder`` that upserts each micro-batch into ``table`` by ``key``."""
    return lambda _, batch_df: {"upsert": {table: (batch_df, key)}}


def increment_counts(
    store: Store, table: str, key: Sequence[str], increments: DataFrame
) -> dict:
    """Build an upsert that adds ``increments`` (one row per key) to the existing counts."""
    if table in store:
        increments = materialize(increments)
        updated_keys = increments.select(F.struct(*key).alias("_key"))
        existing = store.table(table).join(
            updated_keys, F.struct(*key) == F.col("_key"), "left_semi"
        )
        sum_exprs = [F.sum(name).alias(name) for name in increments.drop(*key).columns]
        increments = existing.unionByName(increments).groupBy(*key).agg(*sum_exprs)
    return {"upsert": {table: (increments, key)}}

"""Deduplication by key.

Each task pre-aggregates its rows before the shuffle, so a hot key costs no more than any other.
Null keys form one group.
"""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, key: Sequence[str], order: Column | str) -> DataFrame:
    """Return the row with the lowest ``order`` for each key."""
    return _select_per_key(df, key, order, F.min_by)


def last_per_key(df: DataFrame, key: Sequence[str], order: Column | str) -> DataFrame:
    """Return the row with the highest ``order`` for each key."""
    return _select_per_key(df, key, order, F.max_by)


def drop_duplicates(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a table or stream by ``key``, assuming rows with equal keys are identical."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[key].unique(), batch[key]))

    # Deduplicate streams locally first, or Spark would shuffle every duplicate to the single task
    # that holds the state for its key.
    if df.isStreaming:
        df = df.mapInArrow(deduplicate_batches, df.schema)
    return df.dropDuplicates([key])


def _select_per_key(
    df: DataFrame, key: Sequence[str], order: Column | str, agg_fn: Callable
) -> DataFrame:
    """Select one row per key using ``agg_fn``. Rows that tie on ``order`` must be identical.

    Aggregating each column separately, rather than as a struct, lets Catalyst prune the columns
    that are unused downstream.
    """
    agg_exprs = [
        agg_fn(name, order).alias(name) for name in df.columns if name not in key
    ]
    return df.groupBy(*key).agg(*agg_exprs).select(*df.columns)

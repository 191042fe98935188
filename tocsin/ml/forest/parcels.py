"""Shuffle each node's samples to the task that splits it, with bounded disk usage.

A sample is one training example in one tree. Samples are shuffled as compressed payloads (the
``parcel`` column), a fraction of the size of the equivalent Spark rows. The shuffle runs in waves of
a few tasks per core, and each wave's shuffle files are deleted once its result is materialized.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from threading import Semaphore

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tocsin.ml.forest.packing import TableCodec
from tocsin.ml.forest.routing import Router, Vectors
from tocsin.ml.forest.tasks import Crown, ship_modules, row_blocks, row_slices
from tocsin.session import run_concurrently
from tocsin.sources.scratch import materialize

ship_modules(__name__)

PAYLOAD_SCHEMA = "task int, parcel binary"
WAVE_TASKS_PER_CORE = 2
# Maximum number of trees' bootstrap samples per wave, once every core has a task.
WAVE_SAMPLES = 3

# Allow two waves at once (one shuffling, one processing), even across concurrent forest fits.
_WAVE_SEMAPHORE = Semaphore(2)
# Rows are partitioned in slices whose samples contain about this many weights.
_PARTITION_BATCH_LOAD = 4_000_000
# Batches are first coalesced to about this size to amortize the fixed overhead per payload.
_PARTITION_BATCH_BYTES = 8 << 20


def wave_tasks(spark: SparkSession) -> int:
    """Return the maximum number of fully loaded tasks per wave."""
    return WAVE_TASKS_PER_CORE * spark.sparkContext.defaultParallelism


def wave_size(spark: SparkSession, tree_tasks: float) -> int:
    """Return the number of fully loaded tasks per wave, given ``tree_tasks`` tasks per tree."""
    cores = spark.sparkContext.defaultParallelism
    return min(max(int(WAVE_SAMPLES * tree_tasks), cores), wave_tasks(spark))


def deliver(
    waves: Iterable[DataFrame],
    n_tasks: int,
    work: Callable[[pa.Table], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Group each wave's payloads by ``task``, apply ``work`` and union the materialized results."""

    def run_wave(payloads: DataFrame) -> DataFrame:
        groups = payloads.repartitionById(n_tasks, "task").groupBy("task")
        with _WAVE_SEMAPHORE:
            # Only the RDD API can delete shuffle files without waiting for garbage collection.
            results = groups.applyInArrow(lambda rows: work(rows), schema).rdd
            try:
                return materialize(
                    spark.createDataFrame(results, schema, verifySchema=False)
                )
            finally:
                results.cleanShuffleDependencies(blocking=True)

    waves = list(waves)
    spark = waves[0].sparkSession
    return reduce(
        DataFrame.union,
        run_concurrently(spark, [partial(run_wave, wave) for wave in waves]),
    )


def assign_samples_to_leaves(
    crown: Crown, trees: list[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield slices of rows with each sample's row index, tree, draws and leaf in ``crown``.

    Each row's ``draws`` column lists its bootstrap count for each of ``trees``.
    """
    router = Router(crown.splits)
    for block in _coalesce_batches(batches):
        for rows in row_slices(block, _PARTITION_BATCH_LOAD // len(trees)):
            draws = (
                rows["draws"]
                .combine_chunks()
                .flatten()
                .to_numpy()
                .reshape(-1, len(trees))
            )
            tree_idx, row_idx = np.nonzero(draws.T)
            tree_ids = np.array(trees)[tree_idx]
            yield rows, row_idx, tree_ids, draws[row_idx, tree_idx], router.leaves(
                Vectors.of(rows), row_idx, tree_ids
            )


def deal_to_bundles(
    packer: TableCodec,
    crown: Crown,
    steps: np.ndarray,
    n_bundles: int,
    trees: list[int],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Partition the samples of the subtrees below ``crown`` by bundle and serialize them.

    ``steps`` holds each subtree's starting step, indexed by leaf.
    """
    bundles = crown.exits % n_bundles
    is_subtree = crown.votes[:, 0] == 0
    for rows, row_idx, tree_ids, draws, leaves in assign_samples_to_leaves(
        crown, trees, batches
    ):
        order = np.argsort(bundles[leaves] << 32 | leaves)
        order = order[is_subtree[leaves[order]]]
        tree_ids, leaves = tree_ids[order], leaves[order]
        samples = rows.select(["labels", "terms", "levels"]).take(row_idx[order])
        metadata = {
            "trees": tree_ids,
            "draws": draws[order],
            "node": crown.exits[leaves] ^ tree_ids,
        }
        for name, values in (
            metadata | {"step": steps[leaves], "bundle": bundles[leaves]}
        ).items():
            samples = samples.append_column(name, pa.array(values))
        task_ids, starts, counts = np.unique(
            bundles[leaves], return_index=True, return_counts=True
        )
        payloads = [packer.pack(samples.slice(*span)) for span in zip(starts, counts)]
        yield _to_payload_batch(task_ids, payloads)


def deal_rows(
    packer: TableCodec, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Partition rows by their existing ``bundle`` column and serialize them."""
    for rows in _coalesce_batches(batches):
        bundles = rows["bundle"].to_numpy()
        task_ids = np.unique(bundles)
        yield _to_payload_batch(
            task_ids,
            [packer.pack(rows.filter(bundles == task_id)) for task_id in task_ids],
        )


def grow_dealt(
    packer: TableCodec, grow: Callable[[pa.Table], pa.Table], parcels: pa.Table
) -> pa.Table:
    """Deserialize a bundle's samples and grow its subtrees. Each row belongs to a single tree."""
    samples = packer.open(parcels)
    for name in ("trees", "draws"):
        list_column = pa.ListArray.from_arrays(
            np.arange(len(samples) + 1), samples[name].chunk(0)
        )
        samples = samples.drop_columns(name).append_column(name, list_column)
    return grow(samples)


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    return (
        rows.combine_chunks()
        for rows in row_blocks(batches, lambda _: 0, _PARTITION_BATCH_BYTES)
    )


def _to_payload_batch(task: np.ndarray, payloads: list[bytes]) -> pa.RecordBatch:
    columns = [pa.array(task, pa.int32()), pa.array(payloads, pa.binary())]
    return pa.record_batch(columns, names=["task", "parcel"])

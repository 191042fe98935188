"""Intermediate tables in the cluster's shared checkpoint directory.

Results that are read more than once are written as Parquet rather than cached, so they survive
executor loss and downstream steps still get column pruning and accurate size statistics.
"""

import tempfile
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tocsin.sources.files import SharedPath

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_APP_SCRATCH_DIR = f"tocsin-{uuid4().hex}"
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_active_cleanups: Counter[SparkSession] = Counter()
_CLEANUP_LOCK = Lock()


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to the temp directory only in local mode."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] == "local":
        return tempfile.gettempdir()
    raise RuntimeError(
        f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
    )


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path that is deleted on scope exit, or on application exit if unscoped."""
    scratch_dir = _scope.get()
    if scratch_dir is None:
        scratch_dir = f"{shared_folder(spark).rstrip('/')}/{_APP_SCRATCH_DIR}"
        SharedPath(spark, scratch_dir).create_until_exit()
    return f"{scratch_dir}/{purpose}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables created in the block on exit; required for long-running streams."""
    scope_dir = new_scratch_path(spark, "scope")
    token = _scope.set(scope_dir)
    try:
        yield
    finally:
        _scope.reset(token)
        SharedPath(spark, scope_dir).remove()


@contextmanager
def freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each query in the block, unless explicitly configured.

    Spark otherwise keeps shuffle files until the driver runs garbage collection. The setting applies
    to the whole session while any such block is open, so use it only for queries that write their
    results to storage.
    """
    with _CLEANUP_LOCK:
        if (
            owns_setting := spark in _active_cleanups
            or spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) is None
        ):
            spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
            _active_cleanups[spark] += 1
    try:
        yield
    finally:
        with _CLEANUP_LOCK:
            if owns_setting:
                _active_cleanups[spark] -= 1
                if not _active_cleanups[spark]:
                    del _active_cleanups[spark]
                    spark.conf.unset(SHUFFLE_CLEANUP_SETTING)


class ScratchTable:
    """A DataFrame materialized as Parquet and read back from shared storage."""

    def __init__(self, rows: DataFrame):
        spark = rows.sparkSession
        self._path = new_scratch_path(spark, "table")
        rows.write.parquet(self._path)
        self.rows = spark.read.schema(rows.schema).parquet(self._path)

    def release(self) -> None:
        """Delete the table's files before the application exits; ``rows`` is unreadable afterwards."""
        SharedPath(self.rows.sparkSession, self._path).remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to a scratch table and read it back, truncating the lineage."""
    return ScratchTable(rows).rows


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build`` and delete its intermediate scratch tables."""
    return consume_with_cleanup(spark, build, materialize)


def consume_with_cleanup[A, B](
    spark: SparkSession, build: Callable[[], A], use: Callable[[A], B]
) -> B:
    """Pass the result of ``build`` to ``use``, then delete the scratch tables ``build`` created.

    Scratch tables created by ``use`` are kept, and its result must not depend on any others.
    """
    outer_context = copy_context()
    with scratch_scope(spark):
        return outer_context.run(use, build())

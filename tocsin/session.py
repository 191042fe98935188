"""SparkSession setup for the CLI and general Spark helpers."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from urllib.parse import unquote

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tocsin.sources.files import SharedPath

# Input sizes worth repartitioning, in on-disk bytes per core. Smaller inputs are too little work to
# parallelize, and larger ones already get enough tasks.
REPARTITION_BYTES_PER_CORE = range(16 << 10, 2 << 20)
REPARTITION_FILES_PER_CORE = 8


def build_session(app_name: str = "tocsin", web_ui: bool = False) -> SparkSession:
    """Return the active session or create one; master and resources come from ``spark-submit``."""
    return SparkSession.getActiveSession() or (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", web_ui)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], object]]
) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def spread(df: DataFrame) -> DataFrame:
    """Repartition a moderately sized input across all cores before a CPU-intensive step.

    Spark sizes tasks by bytes, so such a step would otherwise run on only one or two cores. Large
    inputs are returned unchanged, without a shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    files = [] if df.isStreaming else df.inputFiles()
    if len(files) > REPARTITION_FILES_PER_CORE * cores:
        return df
    total_bytes = sum(SharedPath(df.sparkSession, unquote(uri)).size() for uri in files)
    return (
        df.repartition(cores)
        if total_bytes // cores in REPARTITION_BYTES_PER_CORE
        else df
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame backed by a local relation, which needs no Python workers to read."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )

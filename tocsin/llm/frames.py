"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable, Iterator
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tocsin.llm.batches import release_memory, slice_text_batches
from tocsin.operators.joins import lookup_join
from tocsin.sources.scratch import ScratchTable

SLICE_BYTES = 2 << 20
ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

TextFunction = Callable[[pa.Array], list]


def as_valid_text(column: str) -> Column:
    """Replace nulls with empty strings and malformed UTF-8 with U+FFFD in a text column."""
    return F.make_valid_utf8(F.coalesce(F.col(column), F.lit("")))


def as_utf8_bytes(column: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating nulls as empty strings."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")


def digest(value: Column) -> Column:
    """Hash a string or binary value to 16 bytes for use as a join or grouping key."""
    return F.unhex(F.substring(F.sha2(value, 256), 1, 32))


def unique_column_name() -> str:
    """Generate a column name that will not collide with any input column."""
    return f"_{uuid4().hex}"


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to a few text slices, unless the session already sets a limit.

    Both the JVM and the Python worker buffer each batch, and both retain that memory afterwards.
    """
    if spark.conf.get(ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES, 2 * SLICE_BYTES)


def store(rows: DataFrame) -> ScratchTable:
    """Materialize a DataFrame to shared storage and clean up its upstream shuffle files."""
    use_small_batches(rows.sparkSession)
    conf = rows.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP)
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        return ScratchTable(rows)
    finally:
        conf.set(SHUFFLE_CLEANUP, previous_value)


def map_texts(
    docs: DataFrame,
    text: Column,
    make_transform: Callable[[], TextFunction],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns of ``schema``, computed from ``text`` in Arrow batches without a shuffle.

    ``make_transform`` is called once per task and returns a function that maps a slice of texts to
    those columns.
    """
    use_small_batches(docs.sparkSession)
    result_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_schema))

    @F.arrow_udf(result_schema)
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = None
        for texts in slice_text_batches(batches, slice_bytes):
            transform = transform or make_transform()
            columns = zip(transform(texts), fields, strict=True)
            arrays = [pa.array(values, field.type) for values, field in columns]
            yield pa.StructArray.from_arrays(arrays, fields=fields)
        del transform
        release_memory()

    # Unpack the struct with a generator so that filter pushdown cannot duplicate the UDF call.
    struct_column = unique_column_name()
    computed = docs.withColumn(struct_column, compute(text)).drop(*result_schema.names)
    return computed.select("*", F.inline(F.array(struct_column))).drop(struct_column)


def join_lookup(
    docs: DataFrame, join_key: Column, table: DataFrame
) -> tuple[DataFrame, str]:
    """Left join ``docs`` to a materialized lookup ``table`` whose first column is a unique key.

    Returns the joined DataFrame and the name of its one added column, a struct of the table's
    non-key columns that is null for unmatched rows. Hot keys are broadcast or salted, and column
    names cannot collide with those of ``docs``.
    """
    match_column = unique_column_name()
    key_column, *value_columns = table.columns
    keyed_docs = docs.select(F.struct("*").alias("row"), join_key.alias("key"))
    lookup = table.select(
        F.col(key_column).alias("key"), F.struct(*value_columns).alias(match_column)
    )
    return (
        lookup_join(keyed_docs, lookup, ["key"], "left").select("row.*", match_column),
        match_column,
    )

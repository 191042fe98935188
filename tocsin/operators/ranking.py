"""Row numbers, running totals and top-N rows without processing a whole group in one task.

A window function sorts each window partition in a single task. These operators instead
range-partition the rows, compute within each partition and add an offset for the preceding ones.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tocsin.functions.arrays import nested_literal
from tocsin.operators.joins import lookup_join
from tocsin.sources.scratch import materialize

Order = Sequence[Column | str]

# ``monotonically_increasing_id`` stores the row index in the low 33 bits, the partition id above.
_PARTITION_SHIFT = 33


def number_rows(rows: DataFrame, order: Order, name: str, start: int = 0) -> DataFrame:
    """Add column ``name`` with consecutive row numbers in ``order``, beginning at ``start``."""
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    with_ids = materialize(
        sorted_rows.withColumn("_mark", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("_mark", _PARTITION_SHIFT).cast("int")
    sizes = dict(with_ids.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(n, 0) for n in range(max(sizes, default=0))), initial=start
    )
    partition_offset = F.get(
        nested_literal(list(offsets), "array<bigint>"), partition_id
    )
    row_number = partition_offset + F.col("_mark") % (1 << _PARTITION_SHIFT)
    return with_ids.withColumn(name, row_number).drop("_mark")


def number_rows_within(
    rows: DataFrame, group_cols: Sequence[str], order: Order, name: str, start: int = 0
) -> DataFrame:
    """Number rows like :func:`number_rows`, restarting per group. Group keys must be non-null."""
    numbered = number_rows(rows, [*group_cols, *order], name)
    group_offsets = numbered.groupBy(*group_cols).agg(F.min(name).alias("_first"))
    return (
        lookup_join(numbered, group_offsets, group_cols)
        .withColumn(name, F.col(name) - F.col("_first") + start)
        .drop("_first")
    )


def running_totals(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Order,
    measures: Mapping[str, Column],
    block: str | None = None,
) -> DataFrame:
    """Add the cumulative sum of each of ``measures`` per group, including the current row.

    If ``rows`` is materialized and already split into bounded-size blocks that ascend with
    ``order``, pass that column as ``block`` to avoid a sort. Group keys must be non-null.
    """
    if block is None:
        partitioned = rows.repartitionByRange(*group_cols, *order)
        blocks = materialize(partitioned.withColumn("_block", F.spark_partition_id()))
        return running_totals(blocks, group_cols, order, measures, "_block").drop(
            "_block"
        )

    offset_window = (
        Window.partitionBy(*group_cols)
        .orderBy(block)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = (
        rows.groupBy(*group_cols, block)
        .agg(*[F.sum(expr).alias(name) for name, expr in measures.items()])
        .withColumns(
            {name: F.zeroifnull(F.sum(name).over(offset_window)) for name in measures}
        )
    )
    running_window = (
        Window.partitionBy(*group_cols, block)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return lookup_join(rows, block_offsets, [*group_cols, block]).withColumns(
        {
            name: F.col(name) + F.sum(expr).over(running_window)
            for name, expr in measures.items()
        }
    )


def top_per_group(
    rows: DataFrame, group_cols: Sequence[str], order: Order, limit: int, name: str
) -> DataFrame:
    """Return the first ``limit`` rows per group in ``order``, ranked from 1 in column ``name``."""
    threshold = int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if limit > threshold:
        return number_rows_within(rows, group_cols, order, name, start=1).where(
            F.col(name) <= limit
        )
    # Up to the threshold, Spark applies the limit in every task before the shuffle.
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    top_rows = rows.withColumn(name, row_number).where(F.col(name) <= limit)
    return top_rows.withColumn(name, F.col(name).cast("long"))

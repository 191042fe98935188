"""Half-open ranges of bytes or words within texts."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPANS_TYPE = "array<struct<begin: int, end: int>>"


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge ``digest``, ``begin`` and ``end`` rows into a sorted ``spans`` array per text.

    Overlapping or adjacent spans are merged. Group size is bounded by one text's span count.
    """
    window = Window.partitionBy("digest").orderBy("begin", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        spans.withColumn("after_gap", F.col("begin") > prev_max_end)
        .withColumn("run", F.count_if("after_gap").over(running_window))
        .groupBy("digest", "run")
        .agg(F.min("begin").alias("begin"), F.max("end").alias("end"))
        .groupBy("digest")
        .agg(F.sort_array(F.collect_list(F.struct("begin", "end"))).alias("spans"))
    )


def coalesce_spans(spans: Column) -> Column:
    """Replace null with an empty span array."""
    return F.coalesce(spans, F.array().cast(SPANS_TYPE))


def total_span_length(spans: Column) -> Column:
    """Return the total length of disjoint spans."""
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.begin
    )


def outside(
    spans: Column, size: Column, slice_fn: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``slice_fn(position, length)`` to the gaps before, between and after sorted spans.

    Positions are 1-based, as ``substring`` and ``slice`` expect.
    """
    begins = F.concat(F.array(F.lit(0)), spans["end"])
    ends = F.concat(spans["begin"], F.array(size))
    return F.zip_with(
        begins, ends, lambda a, b: slice_fn(a + 1, F.greatest(b - a, F.lit(0)))
    )

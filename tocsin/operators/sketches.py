"""Estimates from fixed-size sketches. The text is scanned once and only sketches are shuffled."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tocsin.functions.arrays import after
from tocsin.functions.text import ngrams
from tocsin.sources.scratch import materialize

# 2^15 registers give distinct counts a standard error of about 0.6%.
HLL_PRECISION = 15

# A quantile's rank error is at most 1 / QUANTILE_ACCURACY of the row count.
QUANTILE_ACCURACY = 2_000

# Sketches are merged in two stages, so no single task merges those of every input partition.
MERGE_GROUPS = 64


def vocabulary_sizes(corpus: DataFrame, group_col: str) -> DataFrame:
    """Estimate distinct terms and bigrams per non-null group, plus a total with a null group."""
    next_terms = after(F.col("terms"), F.lit(0))
    bigrams = F.arrays_zip(F.col("terms").alias("term"), next_terms.alias("following"))
    exploded = corpus.select(
        group_col, F.posexplode_outer(bigrams).alias("index", "pair")
    )

    def build_sketch(*cols: Column) -> Column:
        return F.hll_sketch_agg(
            F.when(cols[-1].isNotNull(), F.xxhash64(*cols)), HLL_PRECISION
        )

    sketches = exploded.groupBy(group_col).agg(
        F.count_if(F.zeroifnull("index") == 0).alias("messages"),
        build_sketch(F.col("pair.term")).alias("terms"),
        build_sketch(F.col("pair.term"), F.col("pair.following")).alias("pairs"),
    )
    sketches = materialize(sketches)
    grand_total = sketches.agg(
        F.zeroifnull(F.sum("messages")).alias("messages"),
        *[F.hll_union_agg(name).alias(name) for name in ("terms", "pairs")],
    )
    return (
        sketches.where(F.col(group_col).isNotNull())
        .unionByName(grand_total, allowMissingColumns=True)
        .select(
            group_col,
            "messages",
            *[
                F.hll_sketch_estimate(name).alias(f"distinct_{name}")
                for name in ("terms", "pairs")
            ],
        )
    )


def frequent_ngrams(corpus: DataFrame, n: int, min_support: float) -> DataFrame:
    """Return all n-grams with relative frequency at least ``min_support``, none below half of it.

    ``total`` is exact, and the error in ``occurrences`` is at most ``min_support / 4`` of it: a
    frequent-items sketch that tracks k items has a maximum error of 3.5 / k of the total.
    """
    max_tracked = math.ceil(16 / min_support)
    top_k = math.ceil(2 / min_support)
    exploded_ngrams = corpus.select(
        (F.spark_partition_id() % MERGE_GROUPS).alias("merge_group"),
        F.explode(ngrams(F.col("terms"), n)).alias("gram"),
    )
    partial_sketch = F.call_function(
        "approx_top_k_accumulate", F.col("gram"), F.lit(max_tracked)
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), F.lit(max_tracked)
    )
    top_ngrams = F.call_function("approx_top_k_estimate", F.col("sketch"), F.lit(top_k))
    return (
        exploded_ngrams.groupBy("merge_group")
        .agg(partial_sketch.alias("sketch"), F.count("*").alias("total"))
        # Group by a constant so empty input yields no rows; merging zero sketches would fail.
        .groupBy(F.lit("all"))
        .agg(merged_sketch.alias("sketch"), F.sum("total").alias("total"))
        .select(F.inline(top_ngrams).alias("gram", "occurrences"), "total")
        .where(F.col("occurrences") >= 0.75 * min_support * F.col("total"))
    )


def length_percentiles(
    messages: DataFrame, length: Column, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate percentiles of ``length`` per genre, ignoring null genres and lengths."""
    fractions = [percentile / 100 for percentile in percentiles]
    lengths = F.percentile_approx(length.cast("long"), fractions, QUANTILE_ACCURACY)
    percentile_array = (
        F.lit(list(percentiles)).cast("array<bigint>").alias("percentile")
    )
    return (
        messages.where(F.col("genre").isNotNull() & length.isNotNull())
        .groupBy("genre")
        .agg(F.count("*").alias("messages"), lengths.alias("message_length"))
        .select(
            "genre",
            "messages",
            F.inline(F.arrays_zip(percentile_array, "message_length")),
        )
        .select("genre", "percentile", "messages", "message_length")
    )

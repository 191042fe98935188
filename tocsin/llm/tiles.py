"""Pairwise comparisons within hash buckets, partitioned into tiles of bounded size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tocsin.llm.frames import store
from tocsin.operators.joins import lookup_join


def assign_tiles(entries: DataFrame, slice_size: int) -> DataFrame:
    """Replace the ``bucket`` of each ``node`` with the tiles in which it is compared.

    A bucket of up to ``slice_size`` entries is one ``tile``. Larger buckets are hash-partitioned
    into slices of about that size, with one tile per pair of slices. Each pair of entries in a
    bucket is compared exactly once: in a tile where both have ``side`` 0, or sides -1 and 1.
    """
    sizes = entries.groupBy("bucket").count().where(F.col("count") > slice_size)
    oversized = store(
        sizes.select("bucket", F.ceil(F.col("count") / slice_size).alias("slices"))
    )
    n_slices = F.coalesce("slices", F.lit(1))
    salt = F.pmod(F.xxhash64("node"), n_slices)
    other = F.col("other")
    return (
        lookup_join(entries, oversized.rows, ["bucket"], "left")
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_slices - 1)))
        .withColumn(
            "tile", F.xxhash64("bucket", F.least(salt, other), F.greatest(salt, other))
        )
        .withColumn("side", F.signum(salt - other).cast("byte"))
        .drop("bucket", "slices", "other")
    )


def repartition_by_tile(entries: DataFrame) -> DataFrame:
    """Repartition by tile and sort each partition by tile and side."""
    return entries.repartition("tile").sortWithinPartitions("tile", "side")

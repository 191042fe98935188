"""Forest training: bootstrap and split large nodes in Spark, then shuffle small nodes to tasks."""

import math
from bisect import bisect
from functools import partial
from itertools import accumulate, batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tocsin.functions.arrays import nested_literal
from tocsin.ml.forest import parcels
from tocsin.ml.forest.histograms import TreeParams
from tocsin.ml.forest.model import Forest, ForestLayout
from tocsin.ml.forest.packing import TableCodec, packer_for
from tocsin.ml.forest.schedule import Schedule
from tocsin.ml.forest.settings import (
    ROOT,
    ForestSettings,
    bundle_for_node,
    root_groups,
    row_load,
)
from tocsin.ml.forest.tasks import BUNDLE_SCHEMA, grow_bundle
from tocsin.ml.forest.trunks import grow_trunks
from tocsin.sources.scratch import freed_shuffles, materialize

_QUANTILES = 1_024
_EXAMPLE_COLUMNS = ["labels", "terms", "levels"]


def bootstrap_counts(seed: int, tree: Column, rate: float = 1.0) -> Column:
    """Return how many times the row's ``id`` occurs in a tree's bootstrap sample (mean ``rate``).

    Independent Poisson counts approximate sampling with replacement. They are derived from a hash,
    so they need no coordination and are deterministic across task retries.
    """
    cdf = list(
        accumulate(math.exp(-rate) * rate**k / math.factorial(k) for k in range(10))
    )
    counts = [bisect(cdf, (i + 0.5) / _QUANTILES) for i in range(_QUANTILES)]
    quantile = (
        F.xxhash64(F.lit(seed), tree, "id").bitwiseAND(_QUANTILES - 1).cast("int")
    )
    return F.get(nested_literal(counts, "array<tinyint>"), quantile)


def grow_forest(
    vectors: DataFrame,
    n_labels: int,
    n_terms: int,
    settings: ForestSettings,
    vocabulary: DataFrame | None = None,
) -> Forest:
    """Train a random forest over a vocabulary of ``n_terms`` terms.

    ``vectors`` is scanned more than once. Its columns are ``id``, ``labels`` (positive label
    indices), ``terms`` (ascending indices) and ``levels`` (weights as positive 16-bit integers).
    Passing a ``vocabulary`` with the ``idf`` of each ``term_index`` greatly reduces the shuffle
    size of TF-IDF vectors without affecting the trees.
    """
    with packer_for(vocabulary, n_terms) as codec:
        return _grow_forest(vectors, n_labels, n_terms, settings, codec)


def _grow_forest(
    vectors: DataFrame,
    n_labels: int,
    n_terms: int,
    settings: ForestSettings,
    codec: TableCodec,
) -> Forest:
    spark = vectors.sparkSession
    min_splits = list(settings.min_splits)
    n_cores = spark.sparkContext.defaultParallelism
    schedule = Schedule.for_vocabulary(n_terms, settings.seed)
    grow = partial(grow_bundle, n_labels, schedule, min_splits)
    total_load = vectors.agg(F.sum(row_load(n_labels))).first()[0] or 0

    def draw_counts(trees: Column) -> Column:
        seed, rate = settings.seed, settings.sample_rate
        return F.transform(
            trees, lambda tree: bootstrap_counts(seed, tree, rate)
        ).alias("draws")

    def bootstrap(trees: list[int]) -> DataFrame:
        return vectors.select(
            *_EXAMPLE_COLUMNS, draw_counts(nested_literal(trees, "array<int>"))
        )

    if total_load <= settings.task_load and n_cores < settings.trees:
        # Each tree fits in a single task, and the trees in a bundle share one copy of the examples.
        trees = F.col("trees")
        node = F.lit(ROOT).cast("long").alias("node")
        bundles = (
            vectors.withColumn("trees", root_groups(settings.trees, n_cores))
            .select(
                *_EXAMPLE_COLUMNS,
                trees,
                draw_counts(trees),
                node,
                F.lit(0).cast("long").alias("step"),
            )
            .withColumn("bundle", bundle_for_node(trees[0], F.col("node"), n_cores))
            .mapInArrow(partial(parcels.deal_rows, codec), parcels.PAYLOAD_SCHEMA)
            .repartitionById(n_cores, "task")
            .groupBy("task")
            .applyInArrow(lambda payloads: grow(codec.open(payloads)), BUNDLE_SCHEMA)
        )
        layout = ForestLayout(n_labels, settings.trees, min_splits, n_cores, 0)
        with freed_shuffles(spark):
            return Forest(layout, materialize(bundles), None)

    tree_load = max(total_load * (1 - math.exp(-settings.sample_rate)), 1)
    tasks_per_tree = tree_load / settings.task_load
    wave_size = parcels.wave_size(spark, tasks_per_tree)
    params = TreeParams(
        n_labels, schedule, settings.min_splits, settings.task_load, codec
    )
    chains, tiers, crown, steps = grow_trunks(
        bootstrap, settings.trees, tree_load, params, wave_size
    )
    trees_per_wave = min(math.ceil(wave_size / tasks_per_tree), settings.trees)
    # Branches are hash-partitioned, so leave each task headroom for skew.
    n_partitions = max(math.ceil(2 * trees_per_wave * tasks_per_tree), n_cores)
    n_bundles = settings.trees if chains is None else n_partitions

    def build_payloads(trees: list[int]) -> DataFrame:
        partition_rows = partial(
            parcels.deal_to_bundles, codec, crown, steps, n_bundles, trees
        )
        return bootstrap(trees).mapInArrow(partition_rows, parcels.PAYLOAD_SCHEMA)

    waves = map(
        build_payloads, map(list, batched(range(settings.trees), trees_per_wave))
    )
    grow_partition = partial(parcels.grow_dealt, codec, grow)
    bundles = parcels.deliver(waves, n_bundles, grow_partition, BUNDLE_SCHEMA)
    return Forest(
        ForestLayout(n_labels, settings.trees, min_splits, n_bundles, tiers),
        bundles,
        chains,
    )

"""A trained random forest stored as DataFrames, with map-side scoring where possible."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from threading import Lock
from typing import NamedTuple

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tocsin.functions.arrays import let
from tocsin.ml.forest.branches import Branches
from tocsin.ml.forest.credits import credit_in_place
from tocsin.ml.forest.settings import ROOT, bundle_for_node, root_groups
from tocsin.ml.forest.tasks import (
    Crown,
    VariantSpec,
    read_bundles,
    vote_in_bundle,
    vote_in_place,
)
from tocsin.ml.forest.trunks import traverse_trunks, with_children
from tocsin.operators.joins import fits_broadcast, lookup_join
from tocsin.sources.scratch import materialize

# Forests up to BROADCAST_BYTES are broadcast; up to STREAMED_BYTES, tasks stream them from storage.
# Rows are shuffled only for larger forests, or when pyarrow cannot read the storage.
BROADCAST_BYTES = 256 << 20
STREAMED_BYTES = 32 << 30
_SUPPORTED_SCHEMES = ("file:", "hdfs:", "s3:", "s3a:", "gs:", "abfs:", "abfss:")

# Per-task limit on the number of array elements in the rows shuffled to one bundle.
SHARD_LOAD = 16_000_000

# Collect concurrently fitted forests one at a time to limit peak driver memory.
_FETCH_LOCK = Lock()

_VECTOR_COLUMNS = ["terms", "levels"]
_PARTIAL_VOTES_SCHEMA = "_row bigint, votes array<bigint>"


class ForestVariant(NamedTuple):
    """A subset of a trained forest: its first ``trees`` trees, pruned to ``min_split``."""

    trees: int
    min_split: int


@dataclass(frozen=True)
class ForestLayout:
    """Metadata needed to read a forest's tables."""

    n_labels: int
    trees: int
    min_splits: list[int]
    n_bundles: int
    tiers: int


@dataclass
class Forest:
    """A forest stored as two tables: ``chains`` of trunk splits and ``bundles`` of subtrees.

    ``chains`` is ``None`` when every tree was small enough to be grown as a single subtree.
    """

    layout: ForestLayout
    bundles: DataFrame
    chains: DataFrame | None

    def score(self, vectors: DataFrame) -> DataFrame:
        """Replace ``terms`` and ``levels`` with ``scores``, each label's mean leaf probability."""
        full_forest = ForestVariant(self.layout.trees, min(self.layout.min_splits))
        return self.score_variants(vectors, [full_forest]).drop("variant")

    def score_variants(
        self, vectors: DataFrame, variants: Sequence[ForestVariant]
    ) -> DataFrame:
        """Score the rows with all ``variants`` in a single traversal.

        Returns one row per input row and ``variant``, which is an index into ``variants``.
        """
        if any(trees > self.layout.trees for trees, _ in variants):
            raise ValueError(f"the forest has only {self.layout.trees} trees")
        specs = [
            (trees, self.layout.min_splits.index(min_split))
            for trees, min_split in variants
        ]
        compute_votes = (
            self._vote_in_place if self._shared_copy else self._vote_by_shuffle
        )
        width = 1 + self.layout.n_labels

        def normalize_votes(votes: Column) -> Column:
            total = F.greatest(votes[0], F.lit(1))
            return F.transform(
                F.slice(votes, 2, width - 1), lambda count: count / total
            )

        scores = F.transform(
            F.sequence(F.lit(0), F.lit(len(variants) - 1)),
            lambda variant: let(
                F.slice("votes", variant * width + 1, width), normalize_votes
            ),
        )
        votes_df = compute_votes(vectors, specs)
        return votes_df.select(
            "*", F.posexplode(scores).alias("variant", "scores")
        ).drop("votes")

    def credit(self, vectors: DataFrame) -> DataFrame:
        """Replace ``terms`` and ``levels`` with feature contributions for each row's ``labels``.

        For each label index, ``bases`` holds the mean root value and ``credits`` the mean change
        in value at the splits on each of ``terms``. This runs map-side only, so the forest must be
        small enough to broadcast or be streamable from storage.
        """
        if "draws" not in self.bundles.columns:
            raise ValueError(
                "this forest was saved without the sizes of its leaves; fit it again"
            )
        if not self._shared_copy:
            raise ValueError(
                "only a forest that tasks can read in place can be explained"
            )
        min_split_idx = self.layout.min_splits.index(min(self.layout.min_splits))
        output_types = {"bases": "array<double>", "credits": "array<array<double>>"}
        return self._in_place(vectors, credit_in_place, min_split_idx, output_types)

    def gains(self) -> DataFrame:
        """Return the total weighted Gini impurity decrease for each ``term_index``."""
        split_gains = self.bundles.select("terms", "gains")
        if self.chains is not None:
            split_gains = split_gains.union(self.chains.select("split_terms", "gains"))
        # Sum as decimals for a deterministic result; a sum of doubles depends on row order.
        return (
            split_gains.select(F.inline(F.arrays_zip("terms", "gains")))
            .toDF("term_index", "gain")
            .groupBy("term_index")
            .agg(F.sum(F.col("gain").cast("decimal(28,9)")).alias("gain"))
        )

    def release(self) -> None:
        """Destroy the model broadcast. Previously scored DataFrames can no longer be evaluated."""
        if broadcast := vars(self).pop("_shared_copy", None):
            broadcast.destroy()

    @cached_property
    def _shared_copy(self) -> Broadcast | None:
        """Broadcast of the trunks and the bundles (or their file paths) for map-side scoring."""
        n_bytes = self.bundles.agg(F.sum("n_bytes")).first()[0] or 0
        files = self.bundles.inputFiles()
        is_streamable = n_bytes <= STREAMED_BYTES and all(
            uri.startswith(_SUPPORTED_SCHEMES) for uri in files
        )
        if n_bytes > BROADCAST_BYTES and not is_streamable:
            return None
        chains = (
            None if self.chains is None else with_children(self.chains).drop("gains")
        )
        if chains is not None and not fits_broadcast(chains):
            return None
        with _FETCH_LOCK:
            chain_records = [] if chains is None else chains.toArrow().to_pylist()
            crown = Crown.of(chain_records, self.layout.trees, self.layout.n_labels)
            bundles = self.bundles.toArrow() if n_bytes <= BROADCAST_BYTES else files
            # Use plain tuples because a broadcast does not serialize class definitions.
            model_data = tuple(crown.splits), crown.exits, crown.votes, bundles
            return self.bundles.sparkSession.sparkContext.broadcast(model_data)

    def _vote_in_place(self, vectors: DataFrame, specs: list[VariantSpec]) -> DataFrame:
        return self._in_place(vectors, vote_in_place, specs, {"votes": "array<bigint>"})

    def _in_place(
        self,
        vectors: DataFrame,
        task: Callable,
        task_arg: object,
        output_types: dict[str, str],
    ) -> DataFrame:
        """Run ``task`` map-side on the full forest, replacing the vectors with its output columns."""
        broadcast = self._shared_copy

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            splits, exits, votes, source = broadcast.value
            load_bundles = (
                partial(read_bundles, source)
                if isinstance(source, list)
                else lambda: [source]
            )
            return task(
                Crown(Branches(*splits), exits, votes), load_bundles, task_arg, batches
            )

        null_columns = {
            name: F.lit(None).cast(dtype) for name, dtype in output_types.items()
        }
        return vectors.mapInArrow(
            process_partition,
            vectors.drop(*_VECTOR_COLUMNS).withColumns(null_columns).schema,
        )

    def _vote_by_shuffle(
        self, vectors: DataFrame, specs: list[VariantSpec]
    ) -> DataFrame:
        """Route each row through the trunks, if any, to its subtrees and sum its votes."""
        layout = self.layout
        rows = materialize(vectors.withColumn("_row", F.monotonically_increasing_id()))
        routed = rows.select(
            "_row", *_VECTOR_COLUMNS, F.lit(ROOT).cast("long").alias("node")
        )
        if self.chains is None:
            trees = root_groups(layout.trees, layout.n_bundles)
            votes = self._branch_votes(routed.withColumn("trees", trees), specs)
        else:
            tree = F.explode(F.sequence(F.lit(0), F.lit(layout.trees - 1)))
            routed = traverse_trunks(
                routed.withColumn("tree", tree), self.chains, layout.tiers
            )
            zeros = F.array_repeat(F.lit(0).cast("long"), 1 + layout.n_labels)
            variant_votes = [
                F.when(F.col("tree") < n, F.col("votes")).otherwise(zeros)
                for n, _ in specs
            ]
            is_at_leaf = F.col("votes").isNotNull()
            trunk_votes = routed.where(is_at_leaf).select(
                "_row", F.concat(*variant_votes)
            )
            pending = routed.where(~is_at_leaf).withColumn("trees", F.array("tree"))
            votes = self._branch_votes(pending.drop("tree", "votes"), specs).union(
                trunk_votes
            )
        n_votes = len(specs) * (1 + layout.n_labels)
        totals = F.array(*[F.sum(F.col("votes")[n]) for n in range(n_votes)]).alias(
            "votes"
        )
        return rows.join(votes.groupBy("_row").agg(totals), "_row").drop(
            "_row", *_VECTOR_COLUMNS
        )

    def _branch_votes(self, routed: DataFrame, specs: list[VariantSpec]) -> DataFrame:
        """Compute votes by cogrouping materialized rows with their bundle, in bounded shards."""
        layout = self.layout
        bundle = bundle_for_node(F.col("trees")[0], F.col("node"), layout.n_bundles)
        routed = routed.withColumn("bundle", bundle)
        load = F.sum(
            F.size("terms") + F.size("trees") + len(specs) * (1 + layout.n_labels)
        )
        n_shards = F.ceil(load / SHARD_LOAD).alias("shards")
        shard_counts = materialize(routed.groupBy("bundle").agg(n_shards))

        def group_by_shard(df: DataFrame, shard: Column) -> GroupedData:
            df = lookup_join(df, shard_counts, ["bundle"]).select(
                *df.columns, shard.alias("shard")
            )
            return df.groupBy("bundle", "shard")

        compute_votes = partial(vote_in_bundle, specs, layout.n_labels)
        return (
            group_by_shard(routed, F.pmod(F.xxhash64("_row"), F.col("shards")))
            .cogroup(
                group_by_shard(
                    self.bundles, F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
                )
            )
            .applyInArrow(
                lambda rows, bundles: compute_votes(rows, bundles),
                _PARTIAL_VOTES_SCHEMA,
            )
        )

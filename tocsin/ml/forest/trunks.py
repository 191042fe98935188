"""Distributed splitting of nodes that have too many examples for a single task.

On text data, a split separates the few examples that contain a term from all the rest, so large
nodes form long *chains* along the low side. One pass over the data per level would take hundreds of
passes. Instead, each pass evaluates a *split plan* for every large node: a run of upcoming steps
whose blocks contain about as many weights as one task can process. Only those weights are shuffled,
and a task evaluates the steps sequentially. The examples are never rewritten: each pass routes them
again through the chains computed so far.
"""

from collections.abc import Callable
from functools import partial, reduce
from itertools import batched
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tocsin.ml.forest import histograms
from tocsin.ml.forest.histograms import SplitPlan, TreeParams
from tocsin.ml.forest.parcels import deliver
from tocsin.ml.forest.settings import NODE_KEY, ROOT, row_load
from tocsin.ml.forest.tasks import Crown
from tocsin.operators.joins import fits_broadcast, lookup_join
from tocsin.sources.scratch import ScratchTable, materialize

STEPS_PER_DRAFT = 8_192

# Trunk traversal materializes its rows after this many joins to keep the query plans short.
PASSES_PER_STAGE = 8

_CHAIN_FIELDS = ["split_terms", "thresholds", "gains", "votes", "draws"]

# Returns the examples with a ``draws`` array holding their sample count for each given tree.
Sampler = Callable[[list[int]], DataFrame]


class Trunks(NamedTuple):
    """Chains built in ``tiers`` passes, their ``crown`` form, and each exit's schedule step."""

    chains: DataFrame | None
    tiers: int
    crown: Crown
    steps: np.ndarray


def grow_trunks(
    sampler: Sampler, n_trees: int, load: float, params: TreeParams, batch_size: int
) -> Trunks:
    """Split trees of about ``load`` each, ``batch_size`` nodes at a time, until all fit a task."""
    roots = range(n_trees) if load > params.task_load else []
    plans = [_plan_splits(tree, ROOT, 0, load, params) for tree in roots]
    tier_dfs, all_chains, steps, crown = (
        [],
        [],
        {},
        Crown.of([], n_trees, params.n_labels),
    )
    while plans:
        chains = ScratchTable(
            _compute_chains(sampler, crown, sorted(plans), params, batch_size)
        ).rows
        tier_dfs.append(
            chains.select(F.lit(len(tier_dfs)).alias("tier"), *NODE_KEY, *_CHAIN_FIELDS)
        )
        new_chains, plans = (
            with_children(chains).drop("gains").toArrow().to_pylist(),
            [],
        )
        for chain in (chain for chain in new_chains if not chain["votes"]):
            children = zip(
                chain["children"], chain["child_steps"], chain["child_loads"]
            )
            for node, step, child_load in children:
                steps[node ^ chain["tree"]] = step
                if child_load:
                    plans.append(
                        _plan_splits(chain["tree"], node, step, child_load, params)
                    )
        all_chains += new_chains
        crown = Crown.of(all_chains, n_trees, params.n_labels)
    chains = (
        materialize(reduce(DataFrame.union, tier_dfs).repartition("tier"))
        if tier_dfs
        else None
    )
    return Trunks(
        chains,
        len(tier_dfs),
        crown,
        np.array([steps.get(key, 0) for key in crown.exits]),
    )


def _plan_splits(
    tree: int, node: int, step: int, load: float, params: TreeParams
) -> SplitPlan:
    """Plan a node's next steps within one cycle, sized so their weights roughly fill a task."""
    cycle_steps = params.schedule.steps
    n_steps = max(int(cycle_steps * params.task_load / load), 1)
    return SplitPlan(
        tree,
        node,
        step,
        min(n_steps, STEPS_PER_DRAFT, cycle_steps - step % cycle_steps),
    )


def _compute_chains(
    sampler: Sampler,
    crown: Crown,
    plans: list[SplitPlan],
    params: TreeParams,
    batch_size: int,
) -> DataFrame:
    """Compute the chain for each split plan."""
    derived_cols = {
        "load": row_load(params.n_labels),
        "vector_hash": F.xxhash64("terms", "levels"),
    }

    def build_shuffle_input(plans_by_id: dict[int, SplitPlan]) -> DataFrame:
        trees = sorted({plan.tree for plan in plans_by_id.values()})
        route_to_plans = partial(
            histograms.deal_to_drafts, crown, params, plans_by_id, trees
        )
        return (
            sampler(trees)
            .withColumns(derived_cols)
            .mapInArrow(route_to_plans, histograms.DRAFT_SCHEMA)
        )

    batch_dfs = map(
        build_shuffle_input, map(dict, batched(enumerate(plans), batch_size))
    )
    evaluate_plan = partial(histograms.settle_draft, params, plans)
    return deliver(
        batch_dfs, min(batch_size, len(plans)), evaluate_plan, histograms.CHAIN_SCHEMA
    )


def with_children(chains: DataFrame) -> DataFrame:
    """Add ``children``: the high child id of each split in a chain, then the final low child id."""
    exit_indices = F.sequence(F.lit(0), F.size("split_terms"))
    return chains.withColumn("children", F.transform(exit_indices, _child_id))


def traverse_trunks(df: DataFrame, chains: DataFrame, n_tiers: int) -> DataFrame:
    """Advance each row's ``node`` to a branch, or set ``votes`` where a trunk ends in a leaf."""
    can_broadcast = fits_broadcast(chains)
    df = df.withColumn("votes", F.lit(None).cast("array<bigint>"))
    columns = df.columns
    for tier in range(n_tiers):
        tier_chains = chains.where(F.col("tier") == tier).withColumnRenamed(
            "votes", "leaf_votes"
        )
        if can_broadcast:
            df = df.join(F.broadcast(tier_chains), NODE_KEY, "left")
        else:
            df = lookup_join(df, tier_chains, NODE_KEY, "left")
        df = df.withColumns(
            {
                "node": F.when(F.col("tier").isNull(), F.col("node")).otherwise(
                    _child_id(_exit_index())
                ),
                "votes": F.coalesce("votes", "leaf_votes"),
            }
        ).select(*columns)
        if not can_broadcast or (n_tiers - 1 - tier) % PASSES_PER_STAGE == 0:
            df = materialize(df)
    return df


def _exit_index() -> Column:
    """Return the index of the first split whose threshold the row exceeds, or the chain length."""

    def index_of(array_col: str, term: Column) -> Column:
        return (F.array_position(array_col, term) - 1).cast("int")

    above_threshold = F.filter(
        F.array_intersect("split_terms", "terms"),
        lambda term: F.get("levels", index_of("terms", term))
        > F.get("thresholds", index_of("split_terms", term)),
    )
    return F.coalesce(
        index_of("split_terms", F.get(above_threshold, 0)), F.size("split_terms")
    )


def _child_id(exit_index: Column) -> Column:
    return F.xxhash64("node", exit_index)

"""Forest training settings and helpers for assigning subtrees to tasks."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tocsin.functions.arrays import nested_literal

# The key columns of a node, and the node ID of every tree's root.
NODE_KEY = ["tree", "node"]
ROOT = 0


@dataclass(frozen=True)
class ForestSettings:
    """Random forest training settings.

    Attributes:
        trees: the number of trees, shared by all labels.
        min_splits: the minimum split sizes supported at scoring time. The forest is trained once,
            using the smallest.
        sample_rate: the size of each tree's bootstrap sample, as a fraction of the training set.
        seed: the random seed for bootstrap sampling and feature subsampling.
        task_load: the approximate maximum number of stored weights per task, at about 100 bytes
            each. It affects only how the work is distributed, never the resulting trees.
    """

    trees: int = 50
    min_splits: tuple[int, ...] = (2,)
    sample_rate: float = 1.0
    seed: int = 0
    task_load: int = 10_000_000

    def __post_init__(self) -> None:
        if self.trees < 1 or min(self.min_splits) < 2:
            raise ValueError("a forest needs a tree, and a split needs two examples")
        if not 0.01 <= self.sample_rate <= 1:
            raise ValueError(
                f"sample_rate must be from 0.01 to 1, not {self.sample_rate}"
            )


def row_load(n_labels: int) -> Column:
    """Estimate a row's task load: its stored weights plus its share of the node arrays."""
    return (F.size("terms") + 4 + n_labels // 8).cast("long")


def bundle_for_node(tree: Column, node: Column, n_bundles: int) -> Column:
    """Return the ID of the bundle containing the subtree rooted at ``node``."""
    return F.pmod(node.bitwiseXOR(tree), F.lit(n_bundles)).cast("int")


def root_groups(n_trees: int, n_bundles: int) -> Column:
    """Explode to one row per bundle, listing the trees whose roots are in that bundle."""
    groups = [list(range(bundle, n_trees, n_bundles)) for bundle in range(n_bundles)]
    return F.explode(nested_literal(groups, "array<array<int>>"))

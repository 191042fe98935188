"""Flat array representation of trained subtrees.

A *branch* is a subtree whose training examples fit in a single task. Multiple branches are stored
in the same arrays so that NumPy operations are vectorized across many nodes.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Fixed-point scale for leaf votes, so sums over trees are exact in any order. It is the least
# common multiple of 1 to 22, which also makes the label fractions of small leaves exact.
VOTE_SCALE = 232_792_560


def flatten_list_column(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a list column into parallel arrays of row indices and values."""
    column = column.chunk(0) if column.num_chunks == 1 else column.combine_chunks()
    lengths = column.value_lengths().to_numpy()
    return np.repeat(np.arange(len(column)), lengths), column.flatten().to_numpy()


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` into one array."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - np.cumsum(lengths) + lengths, lengths
    )


class Branches(NamedTuple):
    """Subtrees as flat arrays. Node ``n`` is the root of branch ``n``; child nodes follow."""

    trees: np.ndarray  # per branch: the tree it belongs to
    tops: np.ndarray  # per branch: id of its root node within that tree
    terms: np.ndarray  # distinct terms used in splits, in ascending order
    gains: np.ndarray  # per term: total impurity decrease from its splits
    feature: np.ndarray  # per node: index into ``terms``
    threshold: np.ndarray  # per node: levels above it go to the high child, ``low + 1``
    low: np.ndarray  # per node: index of its low child; a leaf points to itself
    ballots: np.ndarray  # per leaf and minimum split size: row index into ``votes``
    votes: (
        np.ndarray
    )  # distinct rows, flattened: ``VOTE_SCALE``, then each scaled label fraction
    draws: np.ndarray | None = (
        None  # per leaf: bootstrap sample count, only used for explanations
    )

    def is_leaf(self) -> np.ndarray:
        """Return a boolean mask of the leaf nodes."""
        return self.low == np.arange(len(self.low))

    def breadth_first(self) -> np.ndarray:
        """Return the node indices in breadth-first order, starting with all branch roots."""
        is_split = ~self.is_leaf()
        nodes_by_depth = [np.arange(len(self.trees))]
        while (splits := nodes_by_depth[-1][is_split[nodes_by_depth[-1]]]).size:
            nodes_by_depth.append((self.low[splits, None] + [0, 1]).ravel())
        return np.concatenate(nodes_by_depth)

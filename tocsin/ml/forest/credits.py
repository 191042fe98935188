"""Task-local computation of per-term feature contributions along a forest's decision paths.

A node's *value* is the fraction of its bootstrap samples that have a given label. The forest stores
votes and sample counts only for leaves, so internal node values are aggregated from those. Values
are fixed-point integers, which makes contributions independent of tree order.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tocsin.ml.forest.branches import VOTE_SCALE, Branches, spans, flatten_list_column
from tocsin.ml.forest.routing import PendingRows, Router, Vectors
from tocsin.ml.forest.tasks import (
    BLOCK_BYTES,
    Crown,
    ship_modules,
    read_branches,
    row_blocks,
)

ship_modules(__name__)


def credit_in_place(
    crown: Crown,
    bundles: Callable[[], Iterable[pa.Table]],
    min_split: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Replace each row's vector with a base score and term contributions for each of its ``labels``.

    A bounded block of rows and its accumulated contributions stay in memory while the bundles are
    streamed. Trunks are processed last because their totals are aggregated from their branches.
    """
    trunk_leaves = np.flatnonzero(crown.splits.is_leaf())
    exits = PendingRows(trunk_leaves, crown.exits[trunk_leaves])

    def estimate_bytes(rows: pa.Table) -> int:
        n_labels, n_terms = (
            pc.list_value_length(rows[c]).to_numpy() for c in ("labels", "terms")
        )
        return 8 * (
            6 * len(crown.splits.trees) * len(rows)
            + n_labels.astype(np.int64) @ n_terms
        )

    for rows in row_blocks(batches, estimate_bytes, BLOCK_BYTES):
        accumulator = _ContributionAccumulator(rows)
        row, tree, leaf = crown.descend(accumulator.vectors)
        pending_rows = PendingRows(row, crown.exits[leaf])
        trunk_totals = _leaf_totals(crown.splits, crown.votes[trunk_leaves])
        for branches in (
            branches for table in bundles() for branches in read_branches(table)
        ):
            vote_idx = branches.ballots.reshape(len(branches.low), -1)[
                branches.is_leaf(), min_split
            ]
            votes = branches.votes.reshape(-1, crown.votes.shape[1])[vote_idx]
            totals = _aggregate_subtree_totals(branches, _leaf_totals(branches, votes))
            trunk_leaf, branch_root = exits.at(branches)
            trunk_totals[trunk_leaf] = totals[branch_root]
            accumulator.credit(branches, totals, *pending_rows.at(branches))
        _aggregate_subtree_totals(crown.splits, trunk_totals)
        root_totals = trunk_totals[crown.splits.trees]
        root_votes = _node_value(root_totals, root_totals[:, :1]).sum(axis=0)
        if crown.has_trunks():
            accumulator.credit(crown.splits, trunk_totals, row, tree)
        yield from accumulator.settle(root_votes).to_batches()


class _ContributionAccumulator:
    """Accumulates contributions for a block of rows, with one cell per (row, label) pair and term."""

    def __init__(self, rows: pa.Table):
        self.rows, self.vectors = rows, Vectors.of(rows)
        pair_row, self.label = flatten_list_column(rows["labels"])
        self.first_account = _offsets(np.bincount(pair_row, minlength=len(rows)))
        self.first_cell = _offsets(self.vectors.size[pair_row])
        self.cells = np.zeros(self.first_cell[-1], np.int64)

    def credit(
        self, nodes: Branches, totals: np.ndarray, row: np.ndarray, root: np.ndarray
    ) -> None:
        """Route each ``row`` from its ``root``, adding contributions for the terms it contains."""
        for steps in Router(nodes).steps_on_held_terms(self.vectors, row, root):
            self._book(totals, *steps)

    def _book(
        self,
        totals: np.ndarray,
        row: np.ndarray,
        place: np.ndarray,
        node: np.ndarray,
        child: np.ndarray,
    ) -> None:
        n_labels = self.first_account[row + 1] - self.first_account[row]
        step = np.repeat(np.arange(len(row)), n_labels)
        pair_idx = spans(self.first_account[row], n_labels)
        column = 1 + self.label[pair_idx]
        before, after = (
            _node_value(totals[n, column], totals[n, 0])
            for n in (node[step], child[step])
        )
        np.add.at(self.cells, self.first_cell[pair_idx] + place[step], after - before)

    def settle(self, root_votes: np.ndarray) -> pa.Table:
        """Return the rows with ``bases`` and ``credits`` averaged over the trees that vote."""
        total = max(root_votes[0], 1)
        bases = pa.ListArray.from_arrays(
            self.first_account, root_votes[1 + self.label] / total
        )
        contributions = pa.ListArray.from_arrays(self.first_cell, self.cells / total)
        return (
            self.rows.drop_columns(["terms", "levels"])
            .append_column("bases", bases)
            .append_column(
                "credits", pa.ListArray.from_arrays(self.first_account, contributions)
            )
        )


def _leaf_totals(nodes: Branches, votes: np.ndarray) -> np.ndarray:
    """Return each node's sample count followed by its per-label counts; zero for internal nodes."""
    totals = np.zeros((len(nodes.low), votes.shape[1]), np.int64)
    # Votes were rounded down, so ceiling division recovers the original counts.
    totals[nodes.is_leaf()] = -(
        -votes.astype(np.int64) * nodes.draws[:, None] // VOTE_SCALE
    )
    return totals


def _aggregate_subtree_totals(nodes: Branches, totals: np.ndarray) -> np.ndarray:
    """Compute the totals of the internal nodes bottom-up, in place."""
    is_internal = ~nodes.is_leaf()
    nodes_by_depth = []
    frontier = np.arange(len(nodes.trees))
    while (frontier := frontier[is_internal[frontier]]).size:
        nodes_by_depth.append(frontier)
        frontier = np.concatenate([nodes.low[frontier], nodes.low[frontier] + 1])
    for frontier in reversed(nodes_by_depth):
        totals[frontier] = totals[nodes.low[frontier]] + totals[nodes.low[frontier] + 1]
    return totals


def _node_value(label_counts: np.ndarray, draws: np.ndarray) -> np.ndarray:
    return label_counts * VOTE_SCALE // np.maximum(draws, 1)


def _offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes)])

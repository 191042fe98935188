"""Task-side traversal of deep trees for sparse rows.

A *chain* is the path from a node to a leaf through successive left (``low``) children. A row can
exit a chain only at a split on a term it contains. Traversal therefore looks up the row's few terms
in the chain and jumps to the first split that sends it right, skipping all splits in between.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tocsin.ml.forest.branches import Branches, spans

# Rows are routed in batches of about this many weights to bound the size of intermediate arrays.
_ROUTING_BATCH_SIZE = 1 << 17
_SLOTS_PER_SPLIT = 16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Vectors(NamedTuple):
    """Sparse rows, each with ``size`` entries of ``terms`` and ``levels`` at offset ``first``."""

    first: np.ndarray
    size: np.ndarray
    terms: np.ndarray
    levels: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> "Vectors":
        """Build vectors from a table's ``terms`` and ``levels`` columns."""
        terms, levels = (rows[name].combine_chunks() for name in ("terms", "levels"))
        size = terms.value_lengths().to_numpy().astype(np.int64)
        return cls(
            np.cumsum(size) - size,
            size,
            *(c.flatten().to_numpy() for c in (terms, levels)),
        )


class PendingRows:
    """Rows awaiting traversal, sorted by the key of their target subtree."""

    def __init__(self, row_idx: np.ndarray, subtree_keys: np.ndarray):
        order = np.argsort(subtree_keys)
        self.row = row_idx[order]
        self.wanted = subtree_keys[order]

    def at(self, subtrees: Branches) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows that target ``subtrees`` and their root nodes, ordered by tree."""
        roots = np.argsort(subtrees.trees, kind="stable")
        subtree_keys = (subtrees.tops ^ subtrees.trees)[roots]
        starts = self.wanted.searchsorted(subtree_keys)
        counts = self.wanted.searchsorted(subtree_keys, side="right") - starts
        return self.row[spans(starts, counts)], np.repeat(roots, counts)


class Router:
    """An index of subtree splits by chain and term. A chain is identified by its final leaf."""

    def __init__(self, nodes: Branches):
        self.nodes = nodes
        self.chain = nodes.low.astype(np.int64)
        active = splits = np.flatnonzero(~nodes.is_leaf())
        while active.size:
            targets = self.chain[active]
            self.chain[active] = next_targets = self.chain[targets]
            active = active[next_targets != targets]

        keys = self.chain[splits] << 32 | nodes.terms[nodes.feature[splits]]
        order = np.argsort(keys)
        self.keys = np.append(keys[order], np.iinfo(np.int64).max)
        self.splits = splits[order]
        # Most of a row's terms are not in the chain; a hash filter avoids searching for them.
        self.bits = (_SLOTS_PER_SPLIT * len(keys) + 1).bit_length()
        self.is_taken = np.zeros(1 << self.bits, bool)
        self.is_taken[self._slot(keys)] = True

    def leaves(
        self, vectors: Vectors, row_idx: np.ndarray, roots: np.ndarray
    ) -> np.ndarray:
        """Return the leaf that each row in ``row_idx`` reaches from its node in ``roots``."""
        node_idx = roots.astype(np.int64)
        for _ in self._walk(vectors, row_idx, node_idx):
            pass
        return node_idx

    def steps_on_held_terms(
        self, vectors: Vectors, row_idx: np.ndarray, roots: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Traverse like :meth:`leaves`, yielding batches of the steps on terms present in the row.

        Each step consists of the row index, the term's position in that row, the node and the child.
        """
        for path_idx, entries, splits, goes_right, exits in self._walk(
            vectors, row_idx, roots.astype(np.int64)
        ):
            is_visited = splits <= exits
            step_rows = row_idx[path_idx[is_visited]]
            splits = splits[is_visited]
            children = self.nodes.low[splits] + goes_right[is_visited]
            yield step_rows, entries[is_visited] - vectors.first[
                step_rows
            ], splits, children

    def _walk(
        self, vectors: Vectors, row_idx: np.ndarray, node_idx: np.ndarray
    ) -> Iterator[tuple]:
        """Advance ``node_idx`` to the leaves in place, one chain at a time.

        Each iteration yields the splits on the active rows' terms and each row's chain exit node.
        """
        for start, end in split_by_load(vectors.size[row_idx] + 1, _ROUTING_BATCH_SIZE):
            active = np.arange(start, end)
            while (
                active := active[self.chain[node_idx[active]] != node_idx[active]]
            ).size:
                chain = self.chain[node_idx[active]]
                size = vectors.size[row_idx[active]]
                entries = spans(vectors.first[row_idx[active]], size)
                key_idx, splits = self._find(
                    np.repeat(chain << 32, size) | vectors.terms.take(entries)
                )
                active_idx = np.repeat(np.arange(len(size)), size)[key_idx]
                entries = entries[key_idx]
                goes_right = vectors.levels[entries] > self.nodes.threshold[splits]
                exits = chain.copy()
                np.minimum.at(exits, active_idx[goes_right], splits[goes_right])
                node_idx[active] = self.nodes.low[exits] + (exits != chain)
                yield active[active_idx], entries, splits, goes_right, exits[active_idx]

    def _find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all matches as parallel arrays of indices into ``keys`` and their splits."""
        key_idx = np.flatnonzero(self.is_taken.take(self._slot(keys)))
        positions = self.keys.searchsorted(keys[key_idx])
        matches = [np.empty((2, 0), np.int64)]
        while (is_match := self.keys[positions] == keys[key_idx]).any():
            key_idx = key_idx[is_match]
            positions = positions[is_match]
            matches.append(np.stack([key_idx, self.splits[positions]]))
            positions += 1
        return tuple(np.hstack(matches))

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (
            keys.view(np.uint64) * _HASH_MULTIPLIER >> np.uint64(64 - self.bits)
        ).view(np.int64)


def split_by_load(loads: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return consecutive ``(start, end)`` ranges whose ``loads`` each sum to about ``limit``."""
    batch_ids = np.cumsum(loads) // limit
    return pairwise([0, *(np.flatnonzero(np.diff(batch_ids)) + 1), len(loads)])

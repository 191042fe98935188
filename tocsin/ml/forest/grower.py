"""Task-local training of branches (subtrees) to full depth.

A *sample* is one training example in one branch. Its *counts* are its bootstrap count followed by
one entry per label: the same count if the label is positive, otherwise 0. A split sends samples
whose term weight exceeds the threshold to the *high* child and all others to the *low* child.
"""

from collections.abc import Iterator

import numpy as np

from tocsin.ml.forest.branches import VOTE_SCALE, Branches, spans
from tocsin.ml.forest.routing import Vectors, split_by_load
from tocsin.ml.forest.schedule import Schedule

MAX_LEVEL = np.iinfo(np.int16).max

# Sort weights into blocks in batches of this size to keep the working set in the CPU cache.
_SORT_BATCH_SIZE = 1 << 17
# For the same reason, score candidate splits in batches of roughly this many counts.
_RATED_COUNTS = 1 << 15


class BranchGrower:
    """Grows many branches at once, splitting all open nodes one schedule step at a time."""

    def __init__(self, branch: np.ndarray, counts: np.ndarray, min_split: int):
        """Create one root node per branch from each sample's ``branch`` and ``counts``."""
        self.branch, self.min_split = branch, min_split
        self.n_nodes = n_branches = branch.max() + 1
        self.n_counts = counts.shape[1]
        dtype = (
            np.uint16
            if np.bincount(branch, counts[:, 0]).max() < 1 << 16
            else np.uint32
        )
        self.counts = np.pad(
            counts.astype(np.uint16), ((0, 0), (0, -self.n_counts % 4))
        )
        self.most_draws = int(counts[:, 0].max())

        capacity = 2 * len(branch)
        self.low = np.arange(capacity)
        self.parent = np.arange(capacity)
        self.term = np.full(capacity, -1)
        self.gain = np.zeros(capacity)
        self.threshold = np.full(capacity, MAX_LEVEL)
        self.size = np.zeros(capacity, np.int64)
        self.is_open = np.zeros(capacity, bool)
        self.totals = np.zeros((capacity, self.counts.shape[1]), dtype)
        # ``filed`` maps each sample to the last high child it entered, and ``tip`` maps that node
        # to the end of its chain of low children. A split then only has to update the few samples
        # that move to the high child.
        self.filed = branch.copy()
        self.tip = np.arange(capacity)

        totals = np.column_stack(
            [np.bincount(branch, column) for column in self.counts.T]
        )
        self._describe(np.arange(n_branches), np.bincount(branch), totals)

    def grow(
        self,
        vectors: Vectors,
        row: np.ndarray,
        trees: np.ndarray,
        start_steps: np.ndarray,
        schedule: Schedule,
    ) -> None:
        """Split nodes until no valid split remains.

        ``row`` has one entry per sample; ``trees`` and ``start_steps`` have one per branch.
        """
        cycles, first_block = np.divmod(start_steps, schedule.steps)
        active = np.flatnonzero(self.is_open[self.branch])
        while active.size:
            permutations = np.zeros((3, len(trees)), np.int64)
            for i in np.unique(self.branch[active]):
                permutations[:, i] = (
                    *schedule.shuffle(trees[i], cycles[i]),
                    first_block[i],
                )

            # A node that is still unsplit after a full cycle contains only identical vectors.
            min_active_node = 0 if first_block.any() else self.n_nodes
            sample_perms = permutations[:, self.branch[active]]
            for block in _weights_by_block(
                vectors, active, row[active], sample_perms, schedule
            ):
                self._split(*block)
            node = self._node_of(active)
            active = active[self.is_open[node] & (node >= min_active_node)]
            cycles = cycles + 1
            first_block = np.zeros_like(first_block)

    def finish(
        self, trees: np.ndarray, root_ids: np.ndarray, min_splits: list[int]
    ) -> Branches:
        """Return the trained branches, with each leaf's vote for every minimum split size."""
        nodes = np.arange(self.n_nodes)
        is_leaf = self.low[nodes] == nodes
        vote_idx = np.zeros((self.n_nodes, len(min_splits)), np.int64)
        vote_idx[is_leaf], votes = self._votes(nodes[is_leaf], min_splits)

        splits = nodes[~is_leaf]
        feature = np.zeros(self.n_nodes, np.int64)
        terms, feature[splits] = np.unique(self.term[splits], return_inverse=True)
        return Branches(
            trees=trees,
            tops=root_ids,
            terms=terms,
            gains=np.bincount(feature[splits], self.gain[splits].clip(min=0)),
            feature=feature,
            threshold=self.threshold[nodes],
            low=self.low[nodes],
            ballots=vote_idx.ravel(),
            votes=votes.ravel(),
            draws=self.totals[nodes[is_leaf], 0],
        )

    def _node_of(self, sample: np.ndarray) -> np.ndarray:
        return self.tip.take(self.filed.take(sample))

    def _describe(
        self, nodes: np.ndarray, size: np.ndarray, totals: np.ndarray
    ) -> None:
        self.size[nodes], self.totals[nodes] = size, totals
        is_impure = ((totals > 0) & (totals < totals[:, :1])).any(axis=1)
        self.is_open[nodes] = is_impure & (size >= self.min_split)

    def _split(self, sample: np.ndarray, term: np.ndarray, rank: np.ndarray) -> None:
        """Split each open node on the candidate in this block that minimizes Gini impurity.

        ``rank`` orders weights by term, then by descending level in its low 16 bits. Sorting gives
        one contiguous run per node and term. A candidate split sends the entries from the start of
        a run (``first``) through ``last`` to the high child.
        """
        node = self._node_of(sample)
        order = np.flatnonzero(self.is_open.take(node))
        if not order.size:
            return
        key = node << 32 | rank
        order = order.take(np.argsort(key.take(order)))
        key, sample = key.take(order), sample.take(order)
        run_start = np.repeat(*_run_starts_and_lengths(key >> 16))
        last = np.append(_run_starts(key)[1:], len(key)) - 1
        has_low_samples = last - run_start[last] + 1 < self.size[key[last] >> 32]
        last = last[has_low_samples]
        if not last.size:
            return

        node, first = key[last] >> 32, run_start[last]
        high_counts = self._sum_counts(sample, first, last)
        purities = self._rate(node, high_counts)
        best = _argmax_per_group(purities, node)
        node, first, last = node[best], first[best], last[best]

        next_idx = np.minimum(last + 1, len(key) - 1)
        level, next_level = (
            MAX_LEVEL - (key[idx] & MAX_LEVEL) for idx in (last, next_idx)
        )
        next_level[(next_idx == last) | (run_start[next_idx] != first)] = 0
        self.term[node], self.threshold[node] = (
            term[order[last]],
            (level + next_level) // 2,
        )
        self.gain[node] = purities[best] - purity(self.totals[node])
        n_high = last - first + 1
        high_idx = np.arange(n_high.sum()) + np.repeat(
            last + 1 - np.cumsum(n_high), n_high
        )
        self._add_children(node, high_counts[best], n_high, sample[high_idx])

    def _rate(self, node: np.ndarray, high_counts: np.ndarray) -> np.ndarray:
        """Score each candidate split by the summed purity of its two children."""
        purities = np.empty(len(node))
        batch_size = _RATED_COUNTS // high_counts.shape[1] + 1
        for start in range(0, len(node), batch_size):
            batch = slice(start, start + batch_size)
            low_counts = self.totals.take(node[batch], axis=0) - high_counts[batch]
            purities[batch] = purity(high_counts[batch]) + purity(low_counts)
        return purities

    def _sum_counts(
        self, sample: np.ndarray, first: np.ndarray, last: np.ndarray
    ) -> np.ndarray:
        """Sum the counts over each inclusive range ``[first, last]`` of ``sample``."""
        # Several counts are packed into each 64-bit word, so one prefix sum covers them all.
        # Carries between lanes cancel in the subtraction because every range sum fits its lane.
        counts = self.counts.take(sample, axis=0)
        if ((last - first).max() + 1) * self.most_draws >= 1 << 16:
            counts = counts.astype(self.totals.dtype, copy=False)
        packed = counts.view(np.uint64)
        prefix_sums = np.zeros((len(sample) + 1, packed.shape[1]), np.uint64)
        np.cumsum(packed, axis=0, out=prefix_sums[1:])
        sums = prefix_sums.take(last + 1, axis=0) - prefix_sums.take(first, axis=0)
        return sums.view(counts.dtype)

    def _add_children(
        self,
        node: np.ndarray,
        high_counts: np.ndarray,
        n_high: np.ndarray,
        high_samples: np.ndarray,
    ) -> None:
        """Add two children to each node. ``high_samples`` must be grouped in ``node`` order."""
        low = self.n_nodes + 2 * np.arange(len(node))
        self.n_nodes += 2 * len(node)
        self.low[node], self.parent[low], self.parent[low + 1] = low, node, node
        self._describe(low, self.size[node] - n_high, self.totals[node] - high_counts)
        self._describe(low + 1, n_high, high_counts)
        self.tip[self.filed[high_samples[np.cumsum(n_high) - 1]]] = low
        self.filed[high_samples] = np.repeat(low + 1, n_high)

    def _votes(
        self, leaves: np.ndarray, min_splits: list[int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the vote index for each leaf and minimum split size, and the deduplicated votes.

        A larger minimum yields the same tree with its smallest nodes left unsplit, so a leaf then
        uses the vote of its highest ancestor that is too small to split.
        """
        nodes = np.repeat(leaves[:, None], len(min_splits), axis=1)
        for _ in range(max(min_splits) - self.min_split + 1):
            parents = self.parent[nodes]
            nodes = np.where(self.size[parents] < min_splits, parents, nodes)
        # Most leaf totals are duplicates; deduplicate by random projection to avoid sorting rows.
        totals = self.totals[: self.n_nodes, : self.n_counts]
        coeffs = np.random.default_rng(0).integers(
            1 << 64, size=self.n_counts, dtype=np.uint64
        )
        _, first, inverse = np.unique(
            (totals @ coeffs)[nodes], return_index=True, return_inverse=True
        )
        distinct = totals[nodes.ravel()[first]].astype(np.int64)
        return inverse.reshape(nodes.shape), distinct * VOTE_SCALE // distinct[:, :1]


def _weights_by_block(
    vectors: Vectors,
    sample: np.ndarray,
    row: np.ndarray,
    permutations: np.ndarray,
    schedule: Schedule,
) -> Iterator[np.ndarray]:
    """Yield the sample, term and rank arrays for the weights in each block.

    ``permutations`` holds the scale, shift and first block of each sample's term permutation.
    """
    batches = []
    sizes = vectors.size[row]
    n_blocks = schedule.steps
    for start, end in split_by_load(sizes, _SORT_BATCH_SIZE):
        size = sizes[start:end]
        entry_idx = spans(vectors.first[row[start:end]], size)
        scale, shift, first_block = (
            np.repeat(param, size) for param in permutations[:, start:end]
        )
        term = vectors.terms.take(entry_idx)
        block, position = schedule.locate(term, scale, shift)
        block = np.where(block < first_block, n_blocks, block).astype(
            np.min_scalar_type(n_blocks)
        )
        rank = position << 16 | MAX_LEVEL - vectors.levels.take(entry_idx)
        weights = np.empty((len(entry_idx), 3), np.uint32)
        weights[:, 0], weights[:, 1], weights[:, 2] = (
            np.repeat(sample[start:end], size),
            term,
            rank,
        )
        bounds = np.append(
            0, np.cumsum(np.bincount(block, minlength=n_blocks)[:n_blocks])
        )
        batches.append((weights.take(np.argsort(block, kind="stable"), axis=0), bounds))
    for i in np.flatnonzero(np.diff(sum(bounds for _, bounds in batches))):
        merged = np.concatenate(
            [weights[bounds[i] : bounds[i + 1]] for weights, bounds in batches]
        )
        yield merged.T.astype(np.int64, order="C")


def group_indices(group: np.ndarray, n_groups: int) -> list[np.ndarray]:
    """Return the indices at which each id in ``range(n_groups)`` occurs in ``group``."""
    order = np.argsort(group.astype(np.min_scalar_type(n_groups)), kind="stable")
    return np.split(order, np.cumsum(np.bincount(group, minlength=n_groups)))[:n_groups]


def _run_starts(sorted_values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(
        np.concatenate(([True], sorted_values[1:] != sorted_values[:-1]))
    )


def _run_starts_and_lengths(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    starts = _run_starts(sorted_values)
    return starts, np.append(starts[1:], len(sorted_values)) - starts


def _argmax_per_group(values: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Return the index of the maximum value in each run of ``group``, taking the first on ties."""
    starts, lengths = _run_starts_and_lengths(group)
    max_idx = np.flatnonzero(
        values == np.repeat(np.maximum.reduceat(values, starts), lengths)
    )
    return max_idx[_run_starts(group[max_idx])]


def purity(counts: np.ndarray) -> np.ndarray:
    """Return each row's sum of squared counts divided by its total sample weight.

    A higher sum over both children of a split means lower Gini impurity.
    """
    counts = counts.astype(np.float64)
    return np.einsum("ij,ij->i", counts, counts) / counts[:, 0]

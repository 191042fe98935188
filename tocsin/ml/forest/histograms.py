"""Task-side split finding for large nodes, using label histograms of the candidate terms.

A node's next steps can only split on the terms in their blocks, as given by its ``SplitPlan``, so a
task needs only those weights. Samples with none of these terms go to the left child and contribute
only to the node's ``totals``: sample count, load, bootstrap draws and draws per label.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql.pandas.types import from_arrow_schema

from tocsin.ml.forest.branches import VOTE_SCALE, flatten_list_column
from tocsin.ml.forest.grower import MAX_LEVEL, group_indices, purity
from tocsin.ml.forest.packing import TableCodec
from tocsin.ml.forest.parcels import assign_samples_to_leaves
from tocsin.ml.forest.schedule import Schedule
from tocsin.ml.forest.tasks import Crown, ship_modules

ship_modules(__name__)

_SIZE, _LOAD, _DRAWS = range(3)
_HISTOGRAM_INPUT_SCHEMA = pa.schema(
    {"task": pa.int32(), "parcel": pa.binary()}
    | dict.fromkeys(["totals", "vector_hashes"], pa.list_(pa.int64()))
)
_CHAIN_ARROW_SCHEMA = pa.schema(
    {
        "tree": pa.int32(),
        "node": pa.int64(),
        "split_terms": pa.list_(pa.int32()),
        "thresholds": pa.list_(pa.int32()),
        "gains": pa.list_(pa.float64()),
        "votes": pa.list_(pa.int64()),
        "draws": pa.int64(),
        "child_steps": pa.list_(pa.int64()),
        "child_loads": pa.list_(pa.int64()),
    }
)
DRAFT_SCHEMA, CHAIN_SCHEMA = map(
    from_arrow_schema, (_HISTOGRAM_INPUT_SCHEMA, _CHAIN_ARROW_SCHEMA)
)


class SplitPlan(NamedTuple):
    """A large node and the ``length`` steps, starting at ``step``, that one pass may evaluate."""

    tree: int
    node: int
    step: int
    length: int

    def locate(
        self, terms: np.ndarray, schedule: Schedule
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each term's block, relative to the plan's first block, and its offset in it."""
        cycle, first_block = divmod(self.step, schedule.steps)
        block, offset = schedule.locate(
            terms.astype(np.int64), *schedule.shuffle(self.tree, cycle)
        )
        return block - first_block, offset


class TreeParams(NamedTuple):
    """The forest settings that tasks need."""

    n_labels: int
    schedule: Schedule
    min_splits: tuple[int, ...]
    task_load: int
    packer: TableCodec

    def is_large(self, totals: np.ndarray) -> bool:
        """Return whether a node is too large for a single task."""
        # Only a subtree grown within a task can vote differently for each minimum split size.
        depends_on_min_split = (
            min(self.min_splits) <= totals[_SIZE] < max(self.min_splits)
        )
        return totals[_LOAD] > self.task_load and not depends_on_min_split

    def is_open(self, totals: np.ndarray) -> bool:
        """Return whether a node is impure and has enough samples to be split."""
        counts = totals[_DRAWS:]
        return (
            totals[_SIZE] >= min(self.min_splits)
            and ((counts > 0) & (counts < counts[0])).any()
        )


def deal_to_drafts(
    crown: Crown,
    rules: TreeParams,
    drafts: dict[int, SplitPlan],
    trees: list[int],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield partial node totals and candidate term weights for each split plan, keyed by task."""
    task_by_key = {plan.node ^ plan.tree: task for task, plan in drafts.items()}
    task_by_leaf = np.array([task_by_key.get(key, -1) for key in crown.exits.tolist()])
    for rows, row_idx, _, draws, leaves in assign_samples_to_leaves(
        crown, trees, batches
    ):
        records, tasks = [], task_by_leaf[leaves]
        for task in np.unique(tasks[tasks >= 0]).tolist():
            sample_idx = np.flatnonzero(tasks == task)
            samples = rows.drop_columns("draws").take(row_idx[sample_idx])
            samples = samples.append_column("draws", pa.array(draws[sample_idx]))
            hashes = samples["vector_hash"].to_numpy()
            records.append(
                {
                    "task": task,
                    "parcel": rules.packer.pack(
                        _filter_to_candidate_terms(
                            samples, drafts[task], rules.schedule
                        )
                    ),
                    "totals": _totals_by_cell(
                        samples, np.zeros(len(sample_idx), np.int64), rules.n_labels
                    )[0],
                    "vector_hashes": [hashes.min(), hashes.max()],
                }
            )
        yield pa.RecordBatch.from_pylist(records, _HISTOGRAM_INPUT_SCHEMA)


def settle_draft(
    rules: TreeParams, drafts: list[SplitPlan], parcels: pa.Table
) -> pa.Table:
    """Split a node and its successive left children until one is small or the plan is exhausted.

    Returns the chain of splits. ``child_loads`` is null for children that fit in a single task.
    """
    plan = drafts[parcels["task"][0].as_py()]
    samples = rules.packer.open(parcels)
    totals = (
        flatten_list_column(parcels["totals"])[1].reshape(len(parcels), -1).sum(axis=0)
    )
    chain = {"tree": plan.tree, "node": plan.node, "draws": totals[_DRAWS]}
    chain |= {"split_terms": [], "thresholds": [], "gains": []}
    has_distinct_vectors = (
        len(np.unique(flatten_list_column(parcels["vector_hashes"])[1])) > 1
    )
    if not (has_distinct_vectors and rules.is_open(totals)):
        counts = totals[_DRAWS:].tolist()
        chain["votes"] = [count * VOTE_SCALE // counts[0] for count in counts]
        return pa.Table.from_pylist([chain], _CHAIN_ARROW_SCHEMA)

    (sample_idx, terms), levels = (
        flatten_list_column(samples["terms"]),
        flatten_list_column(samples["levels"])[1],
    )
    block, offset = plan.locate(terms, rules.schedule)
    samples, is_left = samples.drop_columns(["terms", "levels"]), np.ones(
        len(samples), bool
    )
    step, children = plan.step, []
    for candidates in group_indices(block, plan.length):
        if not (rules.is_large(totals) and rules.is_open(totals)):
            break
        step, candidates = step + 1, candidates[is_left[sample_idx[candidates]]]
        sort_keys = offset[candidates] << 16 | MAX_LEVEL - levels[candidates]
        if best_split := _find_best_split(
            samples.take(sample_idx[candidates]), sort_keys, totals
        ):
            candidate_idx, threshold, gain, right_totals = best_split
            split_term = terms[candidates[candidate_idx]]
            goes_right = (terms[candidates] == split_term) & (
                levels[candidates] > threshold
            )
            is_left[sample_idx[candidates[goes_right]]], totals = (
                False,
                totals - right_totals,
            )
            chain["split_terms"].append(split_term)
            chain["thresholds"].append(threshold)
            chain["gains"].append(gain)
            children.append((step, right_totals))
    children.append((step, totals))
    chain["child_steps"] = [step for step, _ in children]
    chain["child_loads"] = [
        sums[_LOAD] if rules.is_large(sums) else None for _, sums in children
    ]
    return pa.Table.from_pylist([chain], _CHAIN_ARROW_SCHEMA)


def _filter_to_candidate_terms(
    samples: pa.Table, plan: SplitPlan, schedule: Schedule
) -> pa.Table:
    """Keep only the plan's candidate terms, dropping samples that have none."""
    (sample_idx, terms), levels = (
        flatten_list_column(samples["terms"]),
        flatten_list_column(samples["levels"])[1],
    )
    block = plan.locate(terms, schedule)[0]
    candidates = np.flatnonzero((block >= 0) & (block < plan.length))
    sizes = np.bincount(sample_idx[candidates])
    nonempty_idx = np.flatnonzero(sizes)
    offsets = np.append(0, np.cumsum(sizes[nonempty_idx]))
    return (
        samples.select(["labels", "load", "draws"])
        .take(nonempty_idx)
        .append_column("terms", pa.ListArray.from_arrays(offsets, terms[candidates]))
        .append_column("levels", pa.ListArray.from_arrays(offsets, levels[candidates]))
    )


def _totals_by_cell(
    samples: pa.Table, bin_idx: np.ndarray, n_labels: int
) -> np.ndarray:
    """Aggregate sample totals by histogram bin."""
    draws, (sample_idx, labels) = samples["draws"].to_numpy(), flatten_list_column(
        samples["labels"]
    )
    sums = [
        np.bincount(bin_idx, weights)
        for weights in (None, samples["load"].to_numpy(), draws)
    ]
    n_bins = len(sums[_SIZE])
    label_counts = np.bincount(
        bin_idx[sample_idx] * n_labels + labels, draws[sample_idx], n_bins * n_labels
    )
    return np.column_stack([*sums, label_counts.reshape(n_bins, n_labels)]).astype(
        np.int64
    )


def _find_best_split(
    samples: pa.Table, sort_keys: np.ndarray, totals: np.ndarray
) -> tuple | None:
    """Return the block's split with the lowest Gini impurity, or ``None`` if none is valid.

    ``sort_keys`` orders the weights by term and descending level. The result holds the index of a
    weight of the split term, the threshold, the gain and the totals of the right child.
    """
    if not sort_keys.size:
        return None
    bins, bin_idx = np.unique(sort_keys, return_inverse=True)
    histogram = _totals_by_cell(samples, bin_idx, len(totals) - _DRAWS - 1)
    cumulative = np.cumsum(histogram, axis=0)
    term_start = bins.searchsorted(bins >> 16 << 16)
    right_totals = cumulative - (cumulative - histogram)[term_start]
    splits = np.flatnonzero(right_totals[:, _SIZE] < totals[_SIZE])
    if not splits.size:
        return None
    purities = purity(right_totals[splits, _DRAWS:]) + purity(
        totals[_DRAWS:] - right_totals[splits, _DRAWS:]
    )
    best = splits[purities.argmax()]
    levels = np.append(
        MAX_LEVEL - (bins[best:][term_start[best:] == term_start[best]] & MAX_LEVEL), 0
    )
    gain = max(purities.max() - purity(totals[None, _DRAWS:])[0], 0.0)
    return (
        np.argmax(bin_idx == best),
        (levels[0] + levels[1]) // 2,
        gain,
        right_totals[best].copy(),
    )

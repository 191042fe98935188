"""Arrow batch functions that run on Spark executors, and the bundle storage format."""

import sys
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql.pandas.types import from_arrow_schema

from tocsin.ml.forest.branches import Branches, flatten_list_column
from tocsin.ml.forest.grower import MAX_LEVEL, BranchGrower
from tocsin.ml.forest.routing import PendingRows, Router, Vectors, split_by_load
from tocsin.ml.forest.schedule import Schedule
from tocsin.ml.forest.settings import ROOT


def ship_modules(*modules: str) -> None:
    """Register modules for pickling by value, so executors don't need the package installed."""
    for module in modules:
        cloudpickle.register_pickle_by_value(sys.modules[module])


ship_modules(
    __name__, *(cls.__module__ for cls in (Branches, BranchGrower, Router, Schedule))
)

# Per-node arrays are opaque to Spark, which transfers them much faster as binary than as lists.
_PACKED_DTYPES = {
    "is_split": "?",
    "feature": "<i4",
    "threshold": "<i2",
    "ballots": "<i4",
    "votes": "<i4",
    "draws": "<i4",
}
_LIST_ELEMENT_TYPES = {
    "trees": pa.int32(),
    "tops": pa.int64(),
    "terms": pa.int32(),
    "gains": pa.float64(),
}
_BUNDLE_ARROW_SCHEMA = pa.schema(
    {"bundle": pa.int32(), "n_bytes": pa.int64()}
    | {
        name: pa.list_(element_type)
        for name, element_type in _LIST_ELEMENT_TYPES.items()
    }
    | dict.fromkeys(_PACKED_DTYPES, pa.binary())
)
BUNDLE_SCHEMA = from_arrow_schema(_BUNDLE_ARROW_SCHEMA)

# Branches are grown in groups of about this many (row, tree) pairs to bound working memory.
GROUP_MEMBERS = 100_000
# Each schedule step has a fixed cost per group, so group size scales up once per this many steps.
_GROUP_STEPS = 128

# Approximate number of weights per slice, and the fixed overhead added to each row's count.
_SLICE_LOAD = 65_536
_SLICE_ROW_LOAD = 16
# Approximate memory limit for the rows buffered while the bundles are streamed.
BLOCK_BYTES = 256 << 20

# (number of leading trees to use, index of the minimum split size)
VariantSpec = tuple[int, int]


def grow_bundle(
    n_labels: int, schedule: Schedule, min_splits: list[int], rows: pa.Table
) -> pa.Table:
    """Grow branches from the examples in ``rows`` and return one row per group of branches."""
    rows = rows.combine_chunks()
    row, tree = flatten_list_column(rows["trees"])
    draws = flatten_list_column(rows["draws"])[1]
    row = row[draws > 0]
    tree = tree[draws > 0]
    draws = draws[draws > 0]
    node = rows["node"].to_numpy()[row]
    step = rows["step"].to_numpy()[row]
    indicators = np.zeros((len(rows), 1 + n_labels), np.int8)
    labelled_row, label = flatten_list_column(rows["labels"])
    indicators[:, 0] = indicators[labelled_row, 1 + label] = 1

    _, branch, sizes = np.unique(node ^ tree, return_inverse=True, return_counts=True)
    group_size = GROUP_MEMBERS * max(schedule.steps // _GROUP_STEPS, 1)
    group = ((np.cumsum(sizes) - sizes) // group_size)[branch]
    vectors, records = Vectors.of(rows), []
    for group_id in np.unique(group):
        members = np.flatnonzero(group == group_id)
        _, first, local_branch = np.unique(
            branch[members], return_index=True, return_inverse=True
        )
        root_idx = members[first]
        grower = BranchGrower(
            local_branch,
            indicators[row[members]] * draws[members, None],
            min(min_splits),
        )
        grower.grow(vectors, row[members], tree[root_idx], step[root_idx], schedule)
        branches = grower.finish(tree[root_idx], node[root_idx], min_splits)
        records.append(
            _serialize_branches(branches) | {"bundle": rows["bundle"][0].as_py()}
        )
    return pa.Table.from_pylist(records, _BUNDLE_ARROW_SCHEMA)


def _serialize_branches(branches: Branches) -> dict:
    """Serialize branches to a table row; ``n_bytes`` is their deserialized size in memory.

    Nodes are stored in breadth-first order, so no child pointers are needed. Split nodes store only
    their feature and threshold, leaves store only their votes, and each array is compressed.
    """
    order = branches.breadth_first()
    is_leaf = branches.is_leaf()
    is_split = ~is_leaf[order]
    splits, leaves = order[is_split], order[~is_split]
    arrays = {
        "is_split": is_split,
        "feature": branches.feature[splits],
        "threshold": branches.threshold[splits],
        "ballots": branches.ballots.reshape(len(order), -1)[leaves],
        "votes": branches.votes,
        "draws": branches.draws[np.cumsum(is_leaf)[leaves] - 1],
    }
    n_bytes = sum(
        (
            values.nbytes
            if name in _LIST_ELEMENT_TYPES
            else values.size * (2 if name == "threshold" else 4)
        )
        for name, values in branches._asdict().items()
    )
    packed = {
        name: _compress(arrays[name].astype(dtype))
        for name, dtype in _PACKED_DTYPES.items()
    }
    return (
        {"n_bytes": n_bytes}
        | {name: getattr(branches, name) for name in _LIST_ELEMENT_TYPES}
        | packed
    )


def _compress(values: np.ndarray) -> bytes:
    return pa.compress(values.tobytes(), "zstd", asbytes=True)


def _decompress(compressed: bytes) -> bytes:
    return pa.CompressedInputStream(pa.BufferReader(compressed), "zstd").read()


def read_branches(table: pa.Table) -> Iterator[Branches]:
    """Deserialize the branches in each row of a bundle table."""
    # Models saved by earlier versions store every array uncompressed, including child pointers.
    is_legacy = "low" in table.column_names
    dtypes = _PACKED_DTYPES | {"low": "<i4"}
    column_dtypes = {
        name: dtype for name, dtype in dtypes.items() if name in table.column_names
    }
    for i in range(len(table)):
        arrays = {
            name: table[name][i].values.to_numpy() for name in _LIST_ELEMENT_TYPES
        }
        for name, dtype in column_dtypes.items():
            payload = table[name][i].as_py()
            arrays[name] = np.frombuffer(
                payload if is_legacy else _decompress(payload), dtype
            )
        yield Branches(**arrays) if is_legacy else _build_branches(**arrays)


def _build_branches(is_split: np.ndarray, **arrays: np.ndarray) -> Branches:
    """Rebuild branches from split and leaf arrays stored in breadth-first order."""
    splits = np.flatnonzero(is_split)
    leaves = np.flatnonzero(~is_split)

    def scatter(nodes: np.ndarray, values: np.ndarray, fill_value: int) -> np.ndarray:
        filled = np.full((len(is_split), *values.shape[1:]), fill_value, values.dtype)
        filled[nodes] = values
        return filled.ravel()

    low = np.arange(len(is_split), dtype=np.int32)
    low[splits] = len(arrays["trees"]) + 2 * np.arange(len(splits))
    return Branches(low=low, **arrays)._replace(
        feature=scatter(splits, arrays["feature"], 0),
        threshold=scatter(splits, arrays["threshold"], MAX_LEVEL),
        ballots=scatter(leaves, arrays["ballots"].reshape(len(leaves), -1), 0),
    )


class Crown(NamedTuple):
    """The trunks of all trees, in ``splits``. Each leaf points to a branch or holds votes."""

    splits: Branches
    exits: np.ndarray
    votes: np.ndarray

    @classmethod
    def of(cls, chains: list[dict], n_trees: int, n_labels: int) -> "Crown":
        """Expand chains into individual splits; with no chains, each trunk is a single leaf."""
        chains_by_node = {(chain["tree"], chain["node"]): chain for chain in chains}
        queue = [(tree, ROOT, 0) for tree in range(n_trees)]
        nodes = []
        leaves = {}
        for node_idx, (tree, node, split_idx) in enumerate(queue):
            chain = chains_by_node.get((tree, node))
            while (
                chain and not chain["votes"] and split_idx == len(chain["split_terms"])
            ):
                node, split_idx = chain["children"][split_idx], 0
                chain = chains_by_node.get((tree, node))
            if chain and not chain["votes"]:
                split = chain["split_terms"][split_idx], chain["thresholds"][split_idx]
                nodes.append((*split, len(queue), node))
                queue += (tree, node, split_idx + 1), (
                    tree,
                    chain["children"][split_idx],
                    0,
                )
                continue
            nodes.append((-1, np.iinfo(np.int16).max, node_idx, node ^ tree))
            if chain:
                leaves[node_idx] = chain
        term, threshold, low, exits = np.array(nodes).T.copy()
        terms, feature = np.unique(term, return_inverse=True)
        votes = np.zeros((len(nodes), 1 + n_labels), np.int32)
        draws = np.zeros(len(nodes), np.int64)
        for node_idx, chain in leaves.items():
            votes[node_idx], draws[node_idx] = chain["votes"], chain.get("draws", 0)
        trees = np.arange(n_trees)
        draws = draws[low == np.arange(len(low))]
        splits = Branches(
            trees, None, terms, None, feature, threshold, low, None, None, draws
        )
        return cls(splits, exits, votes)

    def has_trunks(self) -> bool:
        """Return whether any tree has a split above its branches."""
        return len(self.exits) > len(self.splits.trees)

    def descend(self, vectors: Vectors) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Route every row through every trunk and return the row, tree and leaf indices."""
        row, tree = np.indices((len(vectors.size), len(self.splits.trees))).reshape(
            2, -1
        )
        return row, tree, Router(self.splits).leaves(vectors, row, tree)


def read_bundles(uris: list[str]) -> Iterator[pa.Table]:
    """Stream a bundle table from Parquet files, one row at a time."""
    for uri in uris:
        with pq.ParquetFile(_open_input_file(uri)) as file:
            yield from map(pa.table, file.iter_batches(batch_size=1))


def _open_input_file(uri: str) -> pa.NativeFile:
    filesystem, path = FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
    return filesystem.open_input_file(path)


def vote_in_place(
    crown: Crown,
    bundles: Callable[[], Iterable[pa.Table]],
    readings: list[VariantSpec],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Replace each row's feature vector with the votes of the whole forest.

    Rows and their vote totals are buffered in size-limited blocks while the bundles are streamed.
    """
    n_trees = len(crown.splits.trees)
    width = crown.votes.shape[1]
    row_bytes = 8 * (6 * n_trees + len(readings) * width)
    for rows in row_blocks(batches, lambda rows: row_bytes * len(rows), BLOCK_BYTES):
        vectors = Vectors.of(rows)
        votes, pending_rows = _traverse_trunks(crown, vectors, readings)
        for table in bundles():
            for branches in read_branches(table):
                _accumulate_votes(votes, branches, vectors, pending_rows, readings)
        yield from _with_votes(rows, votes).to_batches()


def vote_in_bundle(
    readings: list[VariantSpec], n_labels: int, walkers: pa.Table, bundles: pa.Table
) -> pa.Table:
    """Replace each row's vector with votes from the branches at its ``node`` in its ``trees``."""
    votes = np.zeros((len(walkers), len(readings), 1 + n_labels), np.int64)
    row, tree = flatten_list_column(walkers["trees"])
    vectors = Vectors.of(walkers)
    pending_rows = PendingRows(row, walkers["node"].to_numpy()[row] ^ tree)
    for branches in read_branches(bundles):
        _accumulate_votes(votes, branches, vectors, pending_rows, readings)
    return _with_votes(walkers, votes).drop_columns(
        ["trees", "node", "bundle", "shard"]
    )


def _traverse_trunks(
    crown: Crown, vectors: Vectors, readings: list[VariantSpec]
) -> tuple:
    """Return the votes from trunk leaves and the branch each row is routed to in each tree."""
    row, tree, leaf = crown.descend(vectors)
    votes = np.zeros((len(vectors.size), len(readings), crown.votes.shape[1]), np.int64)
    terminal = np.flatnonzero(crown.votes[leaf, 0])
    for variant, (n_trees, _) in enumerate(readings):
        selected = terminal[tree[terminal] < n_trees]
        np.add.at(votes[:, variant], row[selected], crown.votes[leaf[selected]])
    return votes, PendingRows(row, crown.exits[leaf])


def row_slices(rows: pa.Table, load: int) -> Iterator[pa.Table]:
    """Split a table of vectors into slices of about ``load`` weights."""
    sizes = rows["terms"].combine_chunks().value_lengths().to_numpy() + _SLICE_ROW_LOAD
    return (rows.slice(start, end - start) for start, end in split_by_load(sizes, load))


def row_blocks(
    batches: Iterator[pa.RecordBatch],
    estimate_working_bytes: Callable[[pa.Table], int],
    target_bytes: int,
) -> Iterator[pa.Table]:
    """Rebatch vectors into tables of about ``target_bytes``, including their working memory."""
    block, block_bytes = [], 0
    for rows in (
        rows for batch in batches for rows in row_slices(pa.table(batch), _SLICE_LOAD)
    ):
        block.append(rows)
        block_bytes += rows.nbytes + estimate_working_bytes(rows)
        if block_bytes >= target_bytes:
            yield pa.concat_tables(block)
            block, block_bytes = [], 0
    if block:
        yield pa.concat_tables(block)


def _accumulate_votes(
    votes: np.ndarray,
    branches: Branches,
    vectors: Vectors,
    pending_rows: PendingRows,
    readings: list[VariantSpec],
) -> None:
    row, root = pending_rows.at(branches)
    if not row.size:
        return
    vote_idx = branches.ballots.reshape(len(branches.low), -1)[
        Router(branches).leaves(vectors, row, root)
    ]
    vote_table = branches.votes.reshape(-1, votes.shape[2])
    trees, starts = np.unique(branches.trees[root], return_index=True)
    # Row indices are unique within a tree, so an indexed in-place add is safe.
    for tree, tree_rows, tree_vote_idx in zip(
        trees, np.split(row, starts[1:]), np.split(vote_idx, starts[1:])
    ):
        for variant, (n_trees, min_split_idx) in enumerate(readings):
            if tree < n_trees:
                votes[tree_rows, variant] += vote_table.take(
                    tree_vote_idx[:, min_split_idx], axis=0
                )


def _with_votes(rows: pa.Table, votes: np.ndarray) -> pa.Table:
    width = votes.shape[1] * votes.shape[2]
    vote_lists = pa.ListArray.from_arrays(
        np.arange(len(rows) + 1) * width, votes.ravel()
    )
    return rows.drop_columns(["terms", "levels"]).append_column("votes", vote_lists)

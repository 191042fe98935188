"""Distributed connected components using iterative graph contraction.

At each level, tasks contract bounded batches of edges into stars around a pseudo-random centre. A
node that belongs to several stars connects their centres, producing the edges of the next level.
The graph shrinks geometrically, so even long chains converge in a few levels.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tocsin.llm.batches import mix64
from tocsin.llm.frames import store
from tocsin.operators.joins import lookup_join

EDGES_PER_BATCH = 500_000


def local_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node with the smallest node in its component, given edges ``(src, dst)``."""
    parent = np.arange(num_nodes)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        is_unmerged = parent[src] != parent[dst]
        src = parent[src[is_unmerged]]
        dst = parent[dst[is_unmerged]]
    return parent


def component_minimum(
    edges: DataFrame, nodes: DataFrame, batch_links: int = EDGES_PER_BATCH
) -> DataFrame:
    """Replace the ``value`` of each ``node`` with the minimum value in its connected component.

    ``edges`` has non-null long columns ``a`` and ``b``; duplicate edges and self-loops are allowed.
    ``nodes`` is a materialized table with one row per node. Null values are ignored.
    """
    roots = _find_roots(edges, batch_links)
    connected_nodes = lookup_join(nodes.select("node", "value"), roots, ["node"])
    min_by_root = store(
        connected_nodes.groupBy("root").agg(F.min("value").alias("least"))
    ).rows
    min_by_node = store(lookup_join(roots, min_by_root, ["root"]).drop("root")).rows
    joined = lookup_join(nodes, min_by_node, ["node"], "left")
    return joined.withColumn("value", F.coalesce("least", "value")).drop("least")


def _find_roots(edges: DataFrame, batch_links: int) -> DataFrame:
    """Map each ``node`` that has an edge to the ``root`` of its component."""
    # A node has one row per batch it appears in, regardless of its degree.
    rank_window = Window.partitionBy("node").orderBy("rank")
    levels = []
    while not levels or not edges.isEmpty():
        if levels:
            edges = edges.hint("rebalance", "b").sortWithinPartitions("b")
        contract = partial(_contract, len(levels), batch_links)
        stars = store(
            edges.mapInArrow(contract, "node long, centre long, rank long").select(
                "node",
                "centre",
                F.first("centre").over(rank_window).alias("root"),
                (F.row_number().over(rank_window) == 1).alias("is_first"),
            )
        ).rows
        levels.append(stars.where("is_first").select("node", "root"))
        edges = stars.where("centre <> root").selectExpr("centre AS a", "root AS b")

    roots = levels.pop()
    for level in reversed(levels):
        joined = lookup_join(level, roots.toDF("root", "higher"), ["root"], "left")
        roots = store(
            joined.select("node", F.coalesce("higher", "root").alias("root"))
        ).rows
    return roots


def _contract(
    level: int, batch_links: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    edge_buffer = np.empty((2, 0), np.int64)
    for batch in batches:
        edge_buffer = np.hstack(
            [edge_buffer, [batch["a"].to_numpy(), batch["b"].to_numpy()]]
        )
        while edge_buffer.shape[1] >= batch_links:
            yield _build_star_edges(edge_buffer[:, :batch_links], level)
            edge_buffer = edge_buffer[:, batch_links:]
    if edge_buffer.size:
        yield _build_star_edges(edge_buffer, level)


def _build_star_edges(edges: np.ndarray, level: int) -> pa.RecordBatch:
    """Pair each node with its lowest-ranked reachable node. Ranks are rehashed at every level."""
    endpoints = edges.ravel()
    ranks = mix64(mix64(endpoints.view(np.uint64)) + np.uint64(level)).view(np.int64)
    ranks, first_indices, local_ids = np.unique(
        ranks, return_index=True, return_inverse=True
    )
    centres = local_connected_components(len(ranks), *local_ids.reshape(2, -1))
    nodes = endpoints[first_indices]
    return pa.record_batch(
        {"node": nodes, "centre": nodes[centres], "rank": ranks[centres]}
    )

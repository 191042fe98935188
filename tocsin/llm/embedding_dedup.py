"""Near-duplicate embedding detection using E8 lattice LSH, verified by cosine similarity.

Identical vectors are deduplicated first. Only cell keys are shuffled to find collisions, and
vectors are then sent only to the cells that have one. A pair may collide in several cells but is
counted only in the first, which can be derived from the two vectors' keys. This gives exact link
counts without materializing every pair.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tocsin.llm.batches import rebatch_by_key
from tocsin.llm.components import component_minimum, local_connected_components
from tocsin.llm.frames import digest, store
from tocsin.llm.lattice import CellFinder, LatticeHash
from tocsin.llm.tiles import assign_tiles, repartition_by_tile
from tocsin.operators.joins import lookup_join

VECTORS_PER_BATCH = 128


def near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.98,
    family: LatticeHash = LatticeHash(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = "label",
    slice_rows: int = 512,
) -> DataFrame:
    """Cluster near-duplicates; return each row's id, ``n_links``, ``component_id`` and ``kept``.

    Two rows are linked if they have the same label, collide in a lattice cell and have a
    double-precision cosine similarity of at least ``threshold``. Without a ``label_column``, any
    two rows may link. The default hash family has over 99.9% recall at the threshold, and higher
    recall for closer pairs. ``component_id`` is the smallest id in the row's connected component,
    and ``kept`` is true for that id.

    A row is never linked if its label is null, or if its vector is null, empty, all zeros or
    contains a null or non-finite value. Vectors of different dimensions are never linked. Duplicate
    rows link to each other. A null id is never chosen as a component's id and is not kept. Other
    columns are ignored, and empty input produces empty output. ``slice_rows`` limits the work per
    task and does not affect the result.
    """
    vector = F.col(vector_column)
    label = F.col(label_column) if label_column else F.lit(0)
    is_finite = F.forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))
    can_link = label.isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    scope = digest(F.concat_ws(":", F.size(vector), label.cast("string")))
    content_hash = F.when(
        can_link, digest(F.concat(scope, vector.cast("string").cast("binary")))
    )
    keyed_vectors = vectors.select(
        F.col(id_column).alias("id"),
        content_hash.alias("content"),
        scope.alias("scope"),
        vector.alias("vector"),
    )
    members = store(keyed_vectors).rows

    distinct_vectors = (
        members.where("content IS NOT NULL")
        .groupBy("content", "scope", "vector")
        .agg(F.count("*").alias("weight"), F.min("id").alias("value"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    find_cells = F.arrow_udf(_make_cell_finder(family, threshold), "array<long>")
    nodes = store(distinct_vectors.withColumn("cells", find_cells("vector"))).rows
    compare = partial(_compare_tiles, threshold, family.tables)
    tiles = repartition_by_tile(_assign_to_tiles(nodes, family, slice_rows))
    star_edges = store(tiles.mapInArrow(compare, "a long, b long, n_links long")).rows

    degrees = star_edges.groupBy(F.col("a").alias("node")).agg(
        F.sum("n_links").alias("n_links")
    )
    components = store(
        component_minimum(star_edges.select("a", "b"), nodes)
        .join(degrees, "node", "left")
        .selectExpr("content", "zeroifnull(n_links) + weight - 1 AS n_links", "value")
    ).rows
    component_id = F.coalesce("value", "id")
    return lookup_join(
        members.select("id", "content"), components, ["content"], "left"
    ).select(
        F.col("id").alias(id_column),
        F.zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(F.col("id") == component_id, F.lit(False)).alias("kept"),
    )


def _assign_to_tiles(
    nodes: DataFrame, family: LatticeHash, slice_rows: int
) -> DataFrame:
    """Replicate each vector to the tiles of its candidate cells.

    A candidate cell has at least two vectors and is the home cell of at least one of them.
    """
    entries = nodes.select(
        "node", "scope", F.posexplode("cells").alias("slot", "cell")
    ).select(
        "node",
        "cell",
        F.xxhash64("scope", "cell").alias("bucket"),
        (F.col("slot") % (family.probes + 1) == 0).alias("resides"),
    )
    shared_buckets = store(
        entries.groupBy("bucket")
        .agg((F.bool_or("resides") & (F.count("*") > 1)).alias("is_shared"))
        .where("is_shared")
        .select("bucket")
    ).rows
    candidates = store(
        lookup_join(entries.drop("resides"), shared_buckets, ["bucket"], "left_semi")
    ).rows
    payload = nodes.select("node", "scope", "weight", "vector", "cells")
    return assign_tiles(candidates, slice_rows).join(payload, "node")


def _make_cell_finder(family: LatticeHash, threshold: float):
    def find_cells(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        finders = {}
        for vectors in batches:
            cells = np.empty(
                (len(vectors), family.tables * (family.probes + 1)), np.int64
            )
            dimensions = pc.list_value_length(vectors).to_numpy()
            for dimension in set(dimensions.tolist()):
                if dimension not in finders:
                    finders[dimension] = CellFinder(family, dimension, threshold)
                indices = np.flatnonzero(dimensions == dimension)
                for chunk in np.split(
                    indices, range(VECTORS_PER_BATCH, len(indices), VECTORS_PER_BATCH)
                ):
                    cell_keys = finders[dimension].cells(
                        _to_normalized_matrix(vectors.take(chunk))
                    )
                    cells[chunk] = cell_keys.reshape(len(chunk), -1)
            yield pa.ListArray.from_arrays(
                range(0, cells.size + 1, cells.shape[1]), cells.ravel()
            )

    return find_cells


def _to_normalized_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert vectors to a zero-padded matrix with L2-normalized rows."""
    dimensions = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), dimensions.max()))
    matrix[np.arange(matrix.shape[1]) < dimensions[:, None]] = (
        vectors.flatten().to_numpy()
    )
    # Scale by the largest component first to avoid overflow or underflow when squaring.
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _compare_tiles(
    threshold: float, tables: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare vectors per tile, yielding each linked node with its local centre and link count."""
    for batch in rebatch_by_key(batches, "tile", VECTORS_PER_BATCH):
        columns = ("node", "weight", "tile", "side", "cell")
        node, weight, tile, side, cell = (batch[name].to_numpy() for name in columns)
        scope = batch["scope"].dictionary_encode().indices.to_numpy()
        cells = batch["cells"].flatten().to_numpy().reshape(len(batch), tables, -1)
        unit_vectors = _to_normalized_matrix(batch["vector"])

        is_candidate = (
            (tile[:, None] == tile)
            & (side[:, None] == -side)
            & (scope[:, None] == scope)
        )
        a, b = np.nonzero(
            is_candidate
            & (node[:, None] < node)
            & (unit_vectors @ unit_vectors.T >= threshold)
        )
        is_first_collision = _first_shared_cell(cells, a, b) == cell[a]
        a = a[is_first_collision]
        b = b[is_first_collision]

        n_links = np.bincount(a, weight[b], len(batch)) + np.bincount(
            b, weight[a], len(batch)
        )
        linked = np.flatnonzero(n_links)
        centres = local_connected_components(len(batch), a, b)[linked]
        yield pa.record_batch(
            {
                "a": node[linked],
                "b": node[centres],
                "n_links": n_links[linked].astype(np.int64),
            }
        )


def _first_shared_cell(cells: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return each pair's first collision: a home cell of one vector among the other's cells."""
    first_cells = np.zeros(len(a), np.int64)
    pending = np.arange(len(a))
    for table in cells.transpose(1, 0, 2):
        for home_side, probe_side in ((a, b), (b, a)):
            home_cells = table[home_side[pending], 0]
            has_collision = (table[probe_side[pending]] == home_cells[:, None]).any(
                axis=1
            )
            first_cells[pending[has_collision]] = home_cells[has_collision]
            pending = pending[~has_collision]
    return first_cells

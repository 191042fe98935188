"""Near-duplicate document detection using SimHash and bit-sliced Hamming distance.

Identical fingerprints are deduplicated first, so any number of copies becomes one graph node. The
64 bits are then assigned round-robin to more blocks than the Hamming radius. Two fingerprints
within the radius differ in at most that many blocks, so they share a bucket in at least one hash
table and no matching pair is missed.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, islice, repeat
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tocsin.llm.batches import run_starts, to_list, rebatch_by_key
from tocsin.llm.bit_planes import (
    LANES,
    unpack_bits,
    find_pairs_within_radius,
    pack_bits,
)
from tocsin.llm.components import component_minimum, local_connected_components
from tocsin.llm.frames import as_utf8_bytes, unique_column_name, map_texts, store
from tocsin.llm.tiles import assign_tiles, repartition_by_tile
from tocsin.operators.joins import lookup_join

HASH_BATCH_SIZE = 1 << 15
ROW_BATCH_SIZE = 1 << 15
# Shuffling an entry costs about as much as comparing it with this many others.
COMPARISONS_PER_SHUFFLE = 1_000


@dataclass(frozen=True)
class SimHash:
    """SimHash settings: words per shingle, maximum Hamming distance for a match, and hash seed.

    ``slice_rows`` limits the work per task and does not affect the result.
    """

    shingle_words: int = 3
    radius: int = 3
    seed: int = 42
    slice_rows: int = 4_096

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 <= self.radius < LANES:
            raise ValueError(
                "shingles need a word, and the radius must lie between 0 and 63"
            )


def with_fingerprint(
    docs: DataFrame, settings: SimHash = SimHash(), text_column: str = "text"
) -> DataFrame:
    """Add ``fingerprint``, a long holding the bitwise strict majority of the XXH64 shingle hashes.

    Text is split on ASCII whitespace, A to Z are lowercased, and every occurrence of a shingle is
    counted. A text with too few words forms a single shingle. Null or blank text has fingerprint 0.
    """
    fingerprint_fn = partial(
        _compute_fingerprints, settings.shingle_words, settings.seed
    )
    return map_texts(
        docs, as_utf8_bytes(text_column), lambda: fingerprint_fn, "fingerprint long"
    )


def near_duplicate_groups(
    docs: DataFrame,
    settings: SimHash = SimHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest non-null id in the row's connected component, or null if all
    its ids are null. Null and blank texts are matched by fingerprint like any other text. Duplicate
    rows are preserved, other columns are ignored, and empty input produces empty output.
    """
    texts = docs.select(
        F.col(id_column).alias("value"), F.col(text_column).alias("text")
    )
    fingerprints = store(
        with_fingerprint(texts, settings).selectExpr("value", "fingerprint AS node")
    )
    groups = store(
        group_fingerprints(fingerprints.rows, settings).toDF("node", "component_id")
    )
    return lookup_join(fingerprints.rows, groups.rows, ["node"]).select(
        F.col("value").alias(id_column),
        F.col("node").alias("fingerprint"),
        "component_id",
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: SimHash = SimHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate to one row per group of :func:`near_duplicate_groups`, preserving all columns.

    The row with the smallest id is kept, with nulls ordered last. Ties are broken by a hash of the
    text, and arbitrarily among rows with the same id and text.
    """
    row_id = F.col(id_column)
    key_column = unique_column_name()
    sort_key = F.struct(
        row_id.isNull().alias("unnamed"),
        row_id.alias("id"),
        F.xxhash64(text_column).alias("hash"),
    )
    texts = docs.select(sort_key.alias("value"), F.col(text_column).alias("text"))
    fingerprints = store(
        with_fingerprint(texts, settings).selectExpr("value", "fingerprint AS node")
    )
    canonical_keys = group_fingerprints(fingerprints.rows, settings).select(
        F.col("value").alias(key_column)
    )
    distinct_docs = docs.withColumn(key_column, sort_key).dropDuplicates([key_column])
    return distinct_docs.join(canonical_keys, key_column, "left_semi").drop(key_column)


def group_fingerprints(
    fingerprints: DataFrame, settings: SimHash = SimHash()
) -> DataFrame:
    """Return each distinct fingerprint ``node`` with its connected component's minimum ``value``.

    ``fingerprints`` should already be materialized.
    """
    nodes = store(fingerprints.groupBy("node").agg(F.min("value").alias("value"))).rows
    masks = table_masks(settings.radius, nodes.count())
    buckets = [
        F.xxhash64(F.lit(mask), F.col("node").bitwiseAND(mask)) for mask in masks
    ]
    entries = nodes.select("node", F.explode(F.array(*buckets)).alias("bucket"))
    tiles = repartition_by_tile(assign_tiles(entries, settings.slice_rows))
    edges = tiles.mapInArrow(
        partial(_spanning_edges, settings.radius), "a long, b long"
    )
    return component_minimum(edges, nodes)


def table_masks(radius: int, n_fingerprints: int) -> list[int]:
    """Return the key bitmask of each hash table as a signed long.

    More blocks mean more tables to shuffle but smaller buckets to compare, so the block count is
    chosen from the corpus size. It does not affect which pairs are found.
    """

    def estimate_cost(n_blocks: int) -> float:
        bucket_rows = n_fingerprints / 2 ** (LANES * (n_blocks - radius) / n_blocks)
        return comb(n_blocks, radius) * (COMPARISONS_PER_SHUFFLE + bucket_rows)

    n_blocks = min(range(radius + 1, LANES + 1), key=estimate_cost)
    bit_to_block = np.arange(LANES) % n_blocks
    masks = [
        np.isin(bit_to_block, key)
        for key in combinations(range(n_blocks), n_blocks - radius)
    ]
    return pack_bits(np.array(masks)).view(np.int64).tolist()


def _compute_fingerprints(shingle_words: int, seed: int, texts: pa.Array) -> list:
    votes = np.zeros((len(texts), LANES), np.int64)
    for text, text_votes in zip(to_list(texts), votes):
        words = text.lower().split()
        shifted = (
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
        hashes = map(
            xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(seed)
        )
        while len(
            hash_batch := np.fromiter(islice(hashes, HASH_BATCH_SIZE), np.uint64)
        ):
            bit_counts = unpack_bits(hash_batch).sum(axis=0, dtype=np.uint16)
            text_votes += 2 * bit_counts.astype(np.int64) - len(hash_batch)
    return [pack_bits(votes > 0).view(np.int64)]


def _spanning_edges(
    radius: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Find each tile's pairs within ``radius`` and yield the edges of a spanning forest."""
    for batch in rebatch_by_key(batches, "tile", ROW_BATCH_SIZE):
        nodes, tile, side = (
            batch[name].to_numpy() for name in ("node", "tile", "side")
        )
        indices = np.arange(len(batch))
        begins = np.where(side == 0, indices + 1, _run_ends(tile, side))
        roots = indices
        for a, b in find_pairs_within_radius(
            nodes.view(np.uint64), begins, _run_ends(tile), radius
        ):
            roots = local_connected_components(len(indices), roots[a], roots[b])[roots]
        is_non_root = roots != indices
        yield pa.record_batch({"a": nodes[is_non_root], "b": nodes[roots[is_non_root]]})


def _run_ends(*keys: np.ndarray) -> np.ndarray:
    """Return the exclusive end index of each row's run of equal keys."""
    starts = run_starts(*keys)
    return np.append(np.flatnonzero(starts), len(starts))[np.cumsum(starts)]

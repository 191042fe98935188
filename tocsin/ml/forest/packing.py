"""Lossless compression of training samples to reduce shuffle size.

Every tree needs its own copy of its sample, and quantized TF-IDF weights (``levels``) compress
poorly. However, a level is close to an integer multiple of its term's IDF times a per-row scale
factor (``units``). Only the multiples, scale factors and residuals are therefore serialized, and
terms are encoded by frequency rank.
"""

import pickle
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tocsin.ml.forest.grower import MAX_LEVEL
from tocsin.ml.forest.tasks import ship_modules

ship_modules(__name__)

# Largest vocabulary to broadcast, at 12 bytes per term. Above this, levels are not factorized.
BROADCAST_TERMS = 5_000_000

Arrays = dict[str, np.ndarray]


class TableCodec(NamedTuple):
    """Codec for tables of numeric and numeric list columns, including ``terms`` and ``levels``.

    The optional ``vocabulary`` holds the term-to-IDF, term-to-rank and rank-to-term lookups.
    """

    vocabulary: Broadcast | None = None

    def pack(self, table: pa.Table) -> bytes:
        """Serialize a table to a compressed payload."""
        values, sizes = {}, {}
        for name in table.column_names:
            column = table[name].combine_chunks()
            if pa.types.is_list(column.type):
                sizes[name], column = (
                    column.value_lengths().to_numpy(),
                    column.flatten(),
                )
            values[name] = column.to_numpy()
        size = sizes.pop("levels")
        if self.vocabulary:
            idf, rank_by_term, _ = self.vocabulary.value
            values |= _factorize_levels(
                values["levels"], idf.take(values["terms"]), size
            )
            values["terms"] = rank_by_term.take(values["terms"])
        return pickle.dumps([_compress_arrays(values), _compress_arrays(sizes)])

    def open(self, payloads: pa.Table) -> pa.Table:
        """Deserialize the payloads in the ``parcel`` column into a single table."""
        tables = [self._contents(payload.as_py()) for payload in payloads["parcel"]]
        return pa.concat_tables(tables).combine_chunks()

    def _contents(self, parcel: bytes) -> pa.Table:
        values, sizes = map(_decompress_arrays, pickle.loads(parcel))
        size = sizes["levels"] = sizes["terms"]
        if self.vocabulary:
            idf, _, term_by_rank = self.vocabulary.value
            values["terms"] = term_by_rank.take(values["terms"])
            weights = values.pop("multiples") * idf.take(values["terms"])
            values["levels"] += _expected_levels(values.pop("units"), weights, size)
        for name, size in sizes.items():
            values[name] = pa.ListArray.from_arrays(
                np.append(0, np.cumsum(size)), values[name]
            )
        return pa.table(values)


@contextmanager
def packer_for(vocabulary: DataFrame | None, n_terms: int) -> Iterator[TableCodec]:
    """Yield a codec with a broadcast of ``idf`` by ``term_index`` that is destroyed on exit."""
    if vocabulary is None or n_terms > BROADCAST_TERMS:
        yield TableCodec()
        return
    idf_table = vocabulary.select("term_index", F.col("idf").cast("float")).toArrow()
    idf = np.ones(n_terms, np.float32)
    idf[idf_table["term_index"].to_numpy()] = idf_table["idf"].to_numpy()
    term_by_rank = np.argsort(idf, kind="stable").astype(np.int32)
    rank_by_term = np.argsort(term_by_rank).astype(np.int32)
    broadcast = vocabulary.sparkSession.sparkContext.broadcast(
        (idf, rank_by_term, term_by_rank)
    )
    try:
        yield TableCodec(broadcast)
    finally:
        broadcast.destroy()


def _factorize_levels(levels: np.ndarray, idf: np.ndarray, size: np.ndarray) -> Arrays:
    """Decompose ``levels`` into per-row scale factors, integer IDF multiples and residuals."""
    row_starts = (np.cumsum(size) - size)[size > 0]

    def compute_max_units(weights: np.ndarray) -> np.ndarray:
        units = np.zeros(len(size), np.float32)
        units[size > 0] = np.nextafter(
            np.minimum.reduceat(levels / weights, row_starts), 0
        )
        return units

    multiples = np.rint(levels / (np.repeat(compute_max_units(idf), size) * idf))
    multiples = multiples.clip(1, 255).astype(np.uint8)
    weights = multiples * idf
    units = compute_max_units(weights)
    residuals = levels - _expected_levels(units, weights, size)
    return {"units": units, "multiples": multiples, "levels": residuals}


def _expected_levels(
    units: np.ndarray, weights: np.ndarray, size: np.ndarray
) -> np.ndarray:
    return np.minimum(np.ceil(np.repeat(units, size) * weights), MAX_LEVEL).astype(
        np.int16
    )


def _compress_arrays(arrays: Arrays) -> dict[str, tuple]:
    """Compress each byte plane separately, because the high-order bytes rarely vary."""
    packed = {}
    for name, values in arrays.items():
        planes = values.view(np.uint8).reshape(-1, values.itemsize).T
        compressed = [
            pa.compress(plane.copy(), "zstd", asbytes=True) for plane in planes
        ]
        packed[name] = values.dtype.str, len(values), compressed
    return packed


def _decompress_arrays(packed: dict[str, tuple]) -> Arrays:
    arrays = {}
    for name, (dtype, length, compressed) in packed.items():
        planes = [
            np.frombuffer(pa.decompress(buf, length, "zstd"), np.uint8)
            for buf in compressed
        ]
        arrays[name] = np.column_stack(planes).ravel().view(dtype)
    return arrays

"""Arrow batch helpers for Spark tasks: bounded slicing, raw buffer access and rebatching by key."""

import ctypes
import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_segments(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's segment index and position within that segment, given segment sizes."""
    segment_ids = np.repeat(np.arange(len(sizes)), sizes)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - sizes_to_offsets(sizes)[segment_ids],
    )


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first element and wherever any of ``keys`` changes."""
    starts = np.zeros(len(keys[0]), bool)
    starts[:1] = True
    for key in keys:
        starts[1:] |= key[1:] != key[:-1]
    return starts


def bounded_ranges(offsets: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield segment ranges totalling at most ``max_size``; an oversized segment gets its own range."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
            start + 1,
        )
        yield start, end
        start = end


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string array, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_list(texts: pa.Array) -> list:
    """Convert a string or binary array to a Python list."""
    return texts.to_numpy(zero_copy_only=False).tolist()


def slice_text_batches(
    batches: Iterable[pa.Array], max_bytes: int
) -> Iterator[pa.Array]:
    """Split text batches into slices of bounded size to limit a task's memory usage."""
    for texts in batches:
        for start, end in bounded_ranges(raw_bytes(texts)[1], max_bytes):
            yield texts[start:end]


def release_memory() -> None:
    """Release this process's freed memory to the operating system.

    Spark reuses Python workers, and their allocators retain memory that a task has freed. An
    executor would otherwise stay at its peak memory usage through all subsequent steps.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(ctypes.c_size_t(0))


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, min_rows: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key``, splitting at the first key boundary after ``min_rows`` rows."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        boundaries = np.flatnonzero(run_starts(batch[key].to_numpy()))
        start = 0
        while (index := np.searchsorted(boundaries, start + min_rows)) < len(
            boundaries
        ):
            yield batch[start : boundaries[index]]
            start = int(boundaries[index])
        pending = [batch[start:]]
    yield from filter(len, pending)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)

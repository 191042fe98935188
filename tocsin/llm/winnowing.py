"""Content-defined chunking by winnowing, so that identical byte windows get the same anchor.

A window's *anchor* (its minimizer) is the minimum hash of its ``n_kgrams`` overlapping k-grams,
with k as large as the window allows (Schleimer, Wilkerson and Aiken, 2003). It depends only on the
window's bytes. A *chunk* is a run of windows with the same anchor, ``n_kgrams / 2`` on average.
"""

from dataclasses import dataclass

import numpy as np

from tocsin.llm.batches import expand_segments, run_starts, mix64

# Windows are hashed in batches that fit in the CPU cache.
WINDOW_BATCH_SIZE = 1 << 15
MAX_CHUNK_WINDOWS = 256

# The low bits of a hash are replaced with its position, so one minimum gives both min and argmin.
_POSITION_MASK = np.uint64((1 << 17) - 1)
_HASH_MULTIPLIERS = mix64(np.arange(1, 33, dtype=np.uint64)) | np.uint64(1)


@dataclass(frozen=True)
class Chunks:
    """Per-chunk arrays: text index, offset in the text, size, anchor and whether it repeats."""

    text: np.ndarray
    offset: np.ndarray
    size: np.ndarray
    anchor: np.ndarray
    is_periodic: np.ndarray


def chunk_texts(
    data: np.ndarray, offsets: np.ndarray, window_size: int, n_kgrams: int
) -> Chunks:
    """Chunk the concatenated texts in ``data`` so that each byte window belongs to one chunk."""
    changes, positions, anchors = _anchor_changes(data, window_size, n_kgrams)
    stops = np.maximum(offsets[1:] - window_size + 1, offsets[:-1])
    bounds = np.sort(np.concatenate([changes, offsets, stops]))
    text_indices = np.searchsorted(offsets[:-1], bounds[:-1], "right") - 1
    valid = np.flatnonzero(
        (bounds[:-1] < bounds[1:]) & (bounds[:-1] < stops[text_indices])
    )
    text_indices = text_indices[valid]
    begins = bounds[valid]
    ends = bounds[valid + 1]
    change_indices = np.searchsorted(changes, begins, "right") - 1
    positions = positions[change_indices]
    anchors = anchors[change_indices]

    is_run_start = run_starts(text_indices, anchors)
    first = np.flatnonzero(is_run_start)
    last = np.flatnonzero(np.roll(is_run_start, -1))
    run_indices, parts = expand_segments(
        -((begins[first] - ends[last]) // MAX_CHUNK_WINDOWS)
    )
    first = first[run_indices]
    last = last[run_indices]
    begins = begins[first] + parts * MAX_CHUNK_WINDOWS
    return Chunks(
        text=text_indices[first],
        offset=begins - offsets[text_indices[first]],
        size=np.minimum(ends[last] - begins, MAX_CHUNK_WINDOWS) + window_size - 1,
        anchor=anchors[first].view(np.int64),
        is_periodic=positions[first] != positions[last],
    )


def _anchor_changes(
    data: np.ndarray, window_size: int, n_kgrams: int
) -> list[np.ndarray]:
    """Return the windows where the anchor may change, with each new anchor's position and hash."""
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))]
    indices = np.arange(WINDOW_BATCH_SIZE + n_kgrams, dtype=np.uint64)
    for begin in range(0, len(data) - window_size + 1, WINDOW_BATCH_SIZE):
        hashes = data[begin : begin + WINDOW_BATCH_SIZE + window_size - 1].astype(
            np.uint64
        )
        for step, multiplier in zip(
            _doubling_steps(window_size - n_kgrams + 1), _HASH_MULTIPLIERS
        ):
            hashes = hashes[:-step] * multiplier + hashes[step:]
        hashes *= _HASH_MULTIPLIERS[-1]
        minimizers = hashes & ~_POSITION_MASK | indices[: len(hashes)]
        for step in _doubling_steps(n_kgrams):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        changes = np.flatnonzero(run_starts(minimizers))
        positions = (minimizers[changes] & _POSITION_MASK).view(np.int64)
        results.append((changes + begin, positions + begin, hashes[positions]))
    return [np.concatenate(column) for column in zip(*results)]


def _doubling_steps(span: int) -> list[int]:
    """Return the shifts that build a sliding aggregate over ``span`` positions by doubling."""
    return [min(1 << n, span - (1 << n)) for n in range((span - 1).bit_length())]

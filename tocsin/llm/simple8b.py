"""Simple-8b encoding of token ids (Anh and Moffat, 2010), vectorized over blocks.

The top four bits of a 64-bit word are a selector for the count and width of the codes in the other
sixty. An id is encoded as the id plus one. Code zero is the *escape*: the id is stored in a
separate array, so that a rare large id does not increase the bit width of its neighbours. Words
never span blocks, and block offsets are stored, so any range of ids can be decoded independently.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tocsin.llm.batches import sizes_to_offsets

# Codes per word and bits per code, indexed by selector.
COUNTS = (240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1)
WIDTHS = (0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)
PAYLOAD_BITS = 60

BLOCK_IDS = 1_024
# Codes of up to this many bits are stored inline, so at least three fit in a word.
INLINE_BITS = 20


@dataclass(frozen=True)
class PackedIds:
    """Encoded ids. ``offsets`` holds each block's id, word and escape offsets, then the totals."""

    words: np.ndarray
    escapes: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return int(self.offsets[-1, 0])


def pack(
    ids: np.ndarray, inline_bits: int = INLINE_BITS, block_size: int = BLOCK_IDS
) -> PackedIds:
    """Encode unsigned 32-bit ids, greedily packing as many as fit into each word."""
    is_escaped = ids >= (1 << inline_bits) - 1
    codes = (ids + np.uint32(1)) * ~is_escaped
    bounds = np.append(np.arange(0, len(ids), block_size), len(ids))
    selectors = _densest_selectors(codes, bounds)

    # Find word boundaries in all blocks at once, advancing one word per iteration.
    counts = np.array(COUNTS)
    is_start = np.zeros(len(ids), bool)
    cursors, ends = bounds[:-1], bounds[1:]
    while len(cursors):
        is_start[cursors] = True
        cursors = cursors + counts[selectors[cursors]]
        cursors, ends = cursors[cursors < ends], ends[cursors < ends]
    starts = np.flatnonzero(is_start)

    selectors = selectors[starts]
    words = selectors.astype(np.uint64) << PAYLOAD_BITS
    for word_indices, count, width in _group_by_selector(selectors):
        code_starts = starts[word_indices]
        payload = np.zeros(len(word_indices), np.uint64)
        for slot in range(count):
            payload |= codes[slot:][code_starts].astype(np.uint64) << slot * width
        words[word_indices] |= payload
    escape_indices = np.flatnonzero(is_escaped)
    offsets = [
        bounds,
        np.searchsorted(starts, bounds),
        np.searchsorted(escape_indices, bounds),
    ]
    return PackedIds(words, ids[escape_indices], np.column_stack(offsets))


def unpack(packed: PackedIds, begin: int = 0, end: int | None = None) -> np.ndarray:
    """Return the ids in ``[begin, end)``, decoding only the blocks that contain them."""
    end = len(packed) if end is None else end
    begin_offsets = packed.offsets[
        np.searchsorted(packed.offsets[:, 0], begin, "right") - 1
    ]
    end_offsets = packed.offsets[np.searchsorted(packed.offsets[:, 0], end)]
    words = packed.words[begin_offsets[1] : end_offsets[1]]
    selectors = (words >> PAYLOAD_BITS).astype(np.uint8)
    starts = sizes_to_offsets(np.array(COUNTS)[selectors])
    codes = np.zeros(starts[-1], np.uint32)
    for word_indices, count, width in _group_by_selector(selectors):
        code_starts = starts[word_indices]
        payload = words[word_indices]
        for slot in range(count):
            codes[slot:][code_starts] = payload >> slot * width & (1 << width) - 1
    ids = codes - np.uint32(1)
    ids[codes == 0] = packed.escapes[begin_offsets[2] : end_offsets[2]]
    return ids[begin - begin_offsets[0] : end - begin_offsets[0]]


def concatenate(parts: Sequence[PackedIds]) -> PackedIds:
    """Concatenate packed id sequences without decoding them."""
    sizes = np.concatenate(
        [[(0, 0, 0)], *(np.diff(part.offsets, axis=0) for part in parts)]
    )
    return PackedIds(
        np.concatenate([part.words for part in parts]),
        np.concatenate([part.escapes for part in parts]),
        np.cumsum(sizes, axis=0),
    )


def _densest_selectors(codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each start position, return the selector that packs the most codes within the block."""
    remaining = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(codes))
    remaining = np.minimum(remaining, COUNTS[0]).astype(np.uint8)
    max_widths = np.frexp(codes)[1].astype(np.uint8)
    selectors = np.full(len(codes), len(COUNTS) - 1, np.uint8)
    for selector in reversed(range(len(COUNTS) - 1)):
        shift = COUNTS[selector] - COUNTS[selector + 1]
        max_widths[:-shift] = np.maximum(max_widths[:-shift], max_widths[shift:])
        selectors -= (max_widths <= WIDTHS[selector]) & (remaining >= COUNTS[selector])
    return selectors


def _group_by_selector(selectors: np.ndarray) -> list[tuple[np.ndarray, int, int]]:
    """Return (word indices, count, width) for each selector in use with a nonzero width."""
    used_selectors = [n for n in np.flatnonzero(np.bincount(selectors)) if WIDTHS[n]]
    return [
        (np.flatnonzero(selectors == n), COUNTS[n], WIDTHS[n]) for n in used_selectors
    ]

"""Bit-sliced Hamming distances, computed for 64 fingerprints at a time.

A block holds 64 fingerprints, one per *lane*: bit ``l`` of the block's word in bit plane ``p`` is
bit ``p`` of fingerprint ``l``. Distance counters use the same layout, one word per counter bit, so
each bitwise operation advances 64 comparisons.
"""

from collections.abc import Iterator

import numpy as np

from tocsin.llm.batches import bounded_ranges, expand_segments, sizes_to_offsets

LANES = 64
ALL_LANES = np.uint64(2**64 - 1)

# Interval, in planes, at which blocks with no lane left within the radius are pruned.
PLANES_PER_STEP = 8
# Number of fingerprint-to-block comparisons per vectorized batch.
BLOCKS_PER_BATCH = 1 << 15


def unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each word into a row of 64 bits, least significant bit first."""
    return np.unpackbits(words.view(np.uint8), bitorder="little").reshape(-1, LANES)


def pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack bits into 64-bit words; the inverse of :func:`unpack_bits`."""
    return np.packbits(bits.ravel(), bitorder="little").view(np.uint64)


def to_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into 64 bit planes with one word per block."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % LANES))
    block_bits = unpack_bits(padded).reshape(-1, LANES, LANES)
    return pack_bits(block_bits.transpose(2, 0, 1)).reshape(LANES, -1)


def find_pairs_within_radius(
    fingerprints: np.ndarray, starts: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of pairs ``(i, j)`` within ``radius``, for ``j`` in ``starts[i]:ends[i]``."""
    planes = to_planes(fingerprints)
    block_counts = np.where(starts < ends, (ends - 1) // LANES - starts // LANES + 1, 0)
    for batch_start, batch_end in bounded_ranges(
        sizes_to_offsets(block_counts), BLOCKS_PER_BATCH
    ):
        query, block_offset = expand_segments(block_counts[batch_start:batch_end])
        query += batch_start
        block = starts[query] // LANES + block_offset
        base = block * LANES
        out_of_range = _lanes_below(starts[query] - base) | ~_lanes_below(
            ends[query] - base
        )
        matches, lane_masks = _lanes_within(
            planes, block, fingerprints[query], out_of_range, radius
        )
        row, lane = np.nonzero(unpack_bits(lane_masks))
        yield query[matches[row]], base[matches[row]] + lane


def _lanes_below(count: np.ndarray) -> np.ndarray:
    shift = np.clip(count, 0, LANES - 1).astype(np.uint64)
    return np.where(count >= LANES, ALL_LANES, ~(ALL_LANES << shift))


def _lanes_within(
    planes: np.ndarray,
    block: np.ndarray,
    query: np.ndarray,
    exceeded: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each query with its block; return the indices and lane masks of those that match."""
    # Bias the counters so that they overflow as soon as the distance exceeds the radius.
    width = max(radius.bit_length(), 1)
    bias = (1 << width) - 1 - radius
    counter_bits = [
        np.full(len(block), ALL_LANES * np.uint64(bias >> n & 1)) for n in range(width)
    ]
    active = np.arange(len(block))
    for plane in range(0, LANES, 2):
        a, b = (
            planes[p][block] ^ ((query >> p & 1) * ALL_LANES)
            for p in (plane, plane + 1)
        )
        # Add two planes to the lowest counter bit with a carry-save adder, then propagate the carry.
        half_sum = a ^ b
        carry, counter_bits[0] = (
            a & b | half_sum & counter_bits[0],
            half_sum ^ counter_bits[0],
        )
        for n in range(1, width):
            carry, counter_bits[n] = carry & counter_bits[n], carry ^ counter_bits[n]
        exceeded = exceeded | carry
        if (plane + 2) % PLANES_PER_STEP == 0:
            keep = np.flatnonzero(exceeded != ALL_LANES)
            active, block, query, exceeded = (
                active[keep],
                block[keep],
                query[keep],
                exceeded[keep],
            )
            counter_bits = [bit[keep] for bit in counter_bits]
    return active, ~exceeded

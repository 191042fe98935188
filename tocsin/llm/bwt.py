"""Build and merge Burrows-Wheeler transforms (BWTs) of string collections, and find repeats.

Each string ends in a unique terminator, which sorts before all bytes and after the terminators of
earlier strings. A *row* is a suffix's index in sorted order. Merging follows Holt and McMillan
(2014), with the longest common prefix (LCP) computation and the skipping of resolved blocks from
Egidi and Manzini (2017).
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import zstandard

from tocsin.llm.batches import sizes_to_offsets, run_starts

# Terminator symbol; each byte is encoded as its value plus one.
END = 0
# Two ranks and a position must fit in one 64-bit sort key.
MAX_SHARD_SUFFIXES = (1 << 21) - 1
MAX_STRING_BYTES = (1 << 16) - 1
EXACT_FLOAT_BITS = 53


@dataclass(frozen=True)
class Transform:
    """A BWT and LCP array: each suffix's preceding symbol and its LCP length with the previous row."""

    symbols: np.ndarray
    common: np.ndarray

    def to_bytes(self) -> bytes:
        """Serialize and compress the transform for a shuffle."""
        byte_pairs = (
            np.stack([self.symbols, self.common])
            .astype("<u2")
            .view(np.uint8)
            .reshape(-1, 2)
        )
        return zstandard.compress(byte_pairs.T.copy().tobytes(), 1)

    @classmethod
    def from_bytes(cls, payload: bytes) -> "Transform":
        """Deserialize the output of :meth:`to_bytes`."""
        low, high = np.frombuffer(zstandard.decompress(payload), np.uint8).reshape(
            2, 2, -1
        )
        return cls(*(high.astype(np.uint16) << 8 | low))


def build(data: np.ndarray, offsets: np.ndarray) -> Transform:
    """Build the transform of one shard, whose strings are concatenated in ``data``."""
    text = np.insert(data.astype(np.uint16) + 1, offsets[1:], END)
    if len(text) > MAX_SHARD_SUFFIXES:
        raise ValueError(
            f"a shard holds {len(text)} suffixes; the most is {MAX_SHARD_SUFFIXES}"
        )
    prefixes = _PackedPrefixes(text, np.roll(np.arange(len(text)), -1))
    suffixes = _build_suffix_array(prefixes)
    return Transform(text[suffixes - 1], _build_lcp_array(suffixes, prefixes))


def merge(shards: Sequence[Transform]) -> Transform:
    """Merge the shards' transforms into one, without needing the original strings.

    The *interleave* maps each merged row to a shard row. It starts as a single block and is refined
    iteratively: each pass steps back from every row through its transform and stable-sorts by the
    symbols traversed, one machine word at a time. This extends the sorted prefix by that many
    symbols, and the depth at which adjacent rows diverge is their LCP. A block from a single shard
    keeps that shard's order and LCP values, and is skipped in later passes.
    """
    sizes = [len(shard.symbols) for shard in shards]
    symbols = np.concatenate([shard.symbols for shard in shards])
    shard_ids = np.repeat(np.arange(len(shards), dtype=np.uint16), sizes)
    shard_psi = [
        _build_psi_array(shard.symbols) + offset
        for shard, offset in zip(shards, sizes_to_offsets(sizes))
    ]
    psi = np.concatenate(shard_psi)
    prefixes = _PackedPrefixes(symbols[psi], psi)
    prefix_lf_mapping = _invert_permutation(prefixes.after)

    positions = rows = np.arange(len(symbols))
    interleave = rows.copy()
    boundary_lcp = np.zeros(len(rows), np.uint16)
    is_active = np.ones(len(rows), bool)
    was_start = rows == 0
    depth_keys, depth = prefixes.keys, 0
    while len(rows):
        _, order = prefixes.sort(prefixes.keys[rows], np.arange(len(rows)))
        rows, depth_keys = rows[order], depth_keys[order]
        is_start = was_start | run_starts(depth_keys) | prefixes.has_end(depth_keys)
        splits = np.flatnonzero(is_start & ~was_start)
        boundary_lcp[positions[splits]] = depth + prefixes.shared(
            depth_keys[splits - 1], depth_keys[splits]
        )

        block_ids = np.cumsum(is_start)
        is_mixed = np.zeros(block_ids[-1] + 1, bool)
        is_mixed[block_ids[np.flatnonzero(run_starts(shard_ids[rows]) & ~is_start)]] = (
            True
        )
        in_mixed_block = is_mixed[block_ids]
        resolved = np.flatnonzero(~in_mixed_block)
        unresolved = np.flatnonzero(in_mixed_block)
        interleave[positions[resolved]] = rows[resolved]
        is_active[rows[resolved]] = False
        positions = positions[unresolved]
        was_start = is_start[unresolved]

        extended_rows = prefix_lf_mapping[rows]
        active = np.flatnonzero(is_active[extended_rows])
        rows = extended_rows[active]
        depth_keys = depth_keys[active]
        depth = depth + prefixes.count

    shard_lcp = np.concatenate([shard.common for shard in shards])[interleave]
    lcp = np.where(run_starts(shard_ids[interleave]), boundary_lcp, shard_lcp)
    return Transform(symbols[interleave], lcp)


def find_repeated_windows(
    transform: Transform, weights: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the string index and offset of each repeated ``length``-byte window, in sorted order.

    ``weights`` holds each string's occurrence count. Rows with a common prefix of ``length`` bytes
    form an LCP interval, which counts as repeated if its total weight exceeds one.
    """
    string_ids, suffix_lengths, sizes = _locate(transform.symbols)
    rows = np.flatnonzero(suffix_lengths >= length)
    interval_ids = np.cumsum(transform.common[rows] < length)
    rows = rows[np.bincount(interval_ids, weights[string_ids[rows]])[interval_ids] > 1]
    string_ids = string_ids[rows]
    packed_matches = np.sort(
        string_ids * MAX_STRING_BYTES + sizes[string_ids] - suffix_lengths[rows]
    )
    return np.divmod(packed_matches, MAX_STRING_BYTES)


class _PackedPrefixes:
    """Each suffix's first ``count`` symbols packed into an integer, zero-padded from its terminator."""

    def __init__(self, first_symbols: np.ndarray, next_suffix: np.ndarray):
        codes = np.cumsum(np.bincount(first_symbols) > 0, dtype=np.uint64) - np.uint64(
            1
        )
        self.place_bits = len(next_suffix).bit_length()
        self._symbol_bits = max(int(codes[-1]).bit_length(), 1)
        self.count = min(64 - self.place_bits, EXACT_FLOAT_BITS) // self._symbol_bits
        leading_codes = codes[first_symbols] << (self.count - 1) * self._symbol_bits
        terminators = np.flatnonzero(first_symbols == END)
        self.keys, self.after = leading_codes, next_suffix
        for _ in range(1, self.count):
            self.keys = leading_codes | self.keys[next_suffix] >> self._symbol_bits
            self.keys[terminators] = 0
            self.after = self.after[next_suffix]

    def has_end(self, keys: np.ndarray) -> np.ndarray:
        """Return whether each packed prefix contains its string's terminator."""
        return keys & (1 << self._symbol_bits) - 1 == 0

    def shared(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return the LCP length, in bytes, of each pair of packed prefixes."""
        bits = np.arange(EXACT_FLOAT_BITS + 1)
        lcp_by_bit_length = (self.count + -bits // self._symbol_bits).astype(np.uint16)
        lcp = lcp_by_bit_length.take(np.frexp((a ^ b).view(np.int64))[1])
        equal = np.flatnonzero(a == b)
        lowest_bit = a[equal] & -a[equal]
        lcp[equal] = (lcp_by_bit_length[np.frexp(lowest_bit)[1]] + 1) * (lowest_bit > 0)
        return lcp

    def sort(
        self, keys: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return both arrays sorted by key, then by position."""
        packed = np.sort(keys << self.place_bits | positions.view(np.uint64))
        return packed >> self.place_bits, (packed & (1 << self.place_bits) - 1).view(
            np.int64
        )


def _build_suffix_array(prefixes: _PackedPrefixes) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only the suffixes that are still tied."""
    size = len(prefixes.keys)
    suffixes = np.empty(size, np.int64)
    rank = np.empty(size, np.uint64)
    positions = tied = np.arange(size)
    keys, depth = prefixes.keys, prefixes.count
    while len(tied):
        keys, tied = prefixes.sort(keys, tied)
        is_start = run_starts(keys)
        if depth == prefixes.count:
            is_start |= prefixes.has_end(keys)
        ranks = np.maximum.accumulate(positions * is_start).view(np.uint64)
        suffixes[positions], rank[tied] = tied, ranks
        unresolved = np.flatnonzero(~(is_start & np.append(is_start[1:], True)))
        positions = positions[unresolved]
        tied = tied[unresolved]
        keys = ranks[unresolved] << prefixes.place_bits | rank[tied + depth]
        depth *= 2
    return suffixes


def _build_lcp_array(suffixes: np.ndarray, prefixes: _PackedPrefixes) -> np.ndarray:
    """Compute each suffix's LCP length with the previous row, one packed prefix at a time."""
    previous = np.roll(suffixes, 1)
    lcp = np.zeros(len(suffixes), np.uint16)
    rows, depth = np.arange(1, len(suffixes)), 0
    while len(rows):
        a = prefixes.keys[depth:][previous[rows]]
        b = prefixes.keys[depth:][suffixes[rows]]
        rows = rows[np.flatnonzero((a == b) & ~prefixes.has_end(a))]
        depth += prefixes.count
        lcp[rows] = depth
    return lcp + prefixes.shared(
        prefixes.keys[previous + lcp], prefixes.keys[suffixes + lcp]
    )


def _build_psi_array(symbols: np.ndarray) -> np.ndarray:
    """Map each row to the row of the suffix that starts one symbol later."""
    return np.argsort(symbols, kind="stable")


def _invert_permutation(permutation: np.ndarray) -> np.ndarray:
    inverse = np.empty_like(permutation)
    inverse[permutation] = np.arange(len(permutation))
    return inverse


def _locate(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each row's string index and suffix length, and each string's size, via LF mapping."""
    lf_mapping = _invert_permutation(_build_psi_array(symbols))
    string_ids = np.empty(len(symbols), np.int64)
    suffix_lengths = np.empty(len(symbols), np.uint16)
    rows = active_ids = np.arange(np.count_nonzero(symbols == END))
    sizes = np.zeros(len(rows), np.int64)
    steps = 0
    while len(rows):
        string_ids[rows], suffix_lengths[rows], sizes[active_ids] = (
            active_ids,
            steps,
            steps,
        )
        has_previous = symbols[rows] != END
        rows = lf_mapping[rows[has_previous]]
        active_ids = active_ids[has_previous]
        steps += 1
    return string_ids, suffix_lengths, sizes

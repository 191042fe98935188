"""Word splitting and caching, so that each distinct word is tokenized once.

A tokenizer never merges across certain byte pairs. Splitting a text at those pairs gives *words*
whose concatenated tokens equal the tokens of the whole text, and most words are cache hits.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import batched, filterfalse

import numpy as np
import pyarrow as pa

from tocsin.llm.batches import sizes_to_offsets, raw_bytes, to_list

MEMO_BYTES = 96 << 20
# Estimated memory per cached word: a fixed overhead plus a cost per character.
ENTRY_BYTES, CHARACTER_BYTES = 120, 5
WORD_BATCH_SIZE = 2_048


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded texts: ``numbers`` indexes ``distinct``; ``offsets`` delimits texts."""

    distinct: list[str]
    numbers: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, split_pairs: np.ndarray) -> "Words":
        """Split texts between adjacent bytes ``a`` and ``b`` where ``split_pairs[a, b]`` is set."""
        data, offsets = raw_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = split_pairs.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        buffers = pa.py_buffer(bounds), pa.py_buffer(data)
        words = pa.LargeStringArray.from_buffers(
            len(bounds) - 1, *buffers
        ).dictionary_encode()
        starts = np.searchsorted(bounds, offsets)
        return cls(to_list(words.dictionary), words.indices.to_numpy(), starts)

    def sum(self, values: list[int]) -> np.ndarray:
        """Sum ``values`` over the words of each text, given one value per distinct word."""
        return np.diff(
            sizes_to_offsets(np.array(values, np.int64)[self.numbers])[self.offsets]
        )

    def join_ids(self, packed: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return all token ids and per-text offsets, given each distinct word's 32-bit ids."""
        data, offsets = raw_bytes(
            pa.array(packed, pa.large_binary()).take(self.numbers)
        )
        return data.view(np.uint32), offsets[self.offsets] // 4


class WordCache:
    """Memoizes a batch function per word, clearing the cache once it exceeds ``MEMO_BYTES``."""

    def __init__(self, compute: Callable[[list[str]], Iterable]):
        self._compute = compute
        self._known = {}
        self._bytes = 0

    def __call__(self, words: list[str]) -> list:
        if self._bytes > MEMO_BYTES:
            self._known, self._bytes = {}, 0
        for misses in batched(
            filterfalse(self._known.__contains__, words), WORD_BATCH_SIZE
        ):
            self._known.update(zip(misses, self._compute(list(misses)), strict=True))
            self._bytes += ENTRY_BYTES * len(misses) + CHARACTER_BYTES * sum(
                map(len, misses)
            )
        return list(map(self._known.__getitem__, words))

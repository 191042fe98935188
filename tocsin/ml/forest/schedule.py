"""Feature subsampling: selecting the candidate terms for each split.

Each tree permutes the vocabulary and divides it into blocks of ``sqrt(n_terms)`` terms. The root
uses the first block. Each subsequent *step* uses the next one, whether it descends to a child or
retries a node that no term in the block could split. After the last block, a new *cycle* starts with
a new permutation. Each split thus considers ``sqrt(n_terms)`` random terms, while a cycle reads
every stored weight only once.

The permutation is ``(scale * term + shift) % prime``. Spark and numpy both compute it without a
lookup table, so a tree is identical regardless of where its nodes are split.
"""

import hashlib
import itertools
import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Schedule:
    """A vocabulary's block layout: ``prime`` positions in ``steps`` blocks of size ``width``."""

    seed: int
    prime: int
    width: int
    steps: int

    @classmethod
    def for_vocabulary(cls, n_terms: int, seed: int) -> "Schedule":
        """Build the schedule for term indices 0 to ``n_terms - 1``."""
        prime = next(
            candidate
            for candidate in itertools.count(max(n_terms, 2))
            if all(
                candidate % divisor for divisor in range(2, math.isqrt(candidate) + 1)
            )
        )
        width = max(math.isqrt(n_terms), 1)
        return cls(seed, prime, width, math.ceil(prime / width))

    def shuffle(self, tree: int, cycle: int) -> tuple[int, int]:
        """Return the permutation's scale and shift for a tree and cycle."""
        digest = hashlib.sha256(f"{self.seed}:{tree}:{cycle}".encode()).hexdigest()
        return (
            1 + int(digest[:12], 16) % (self.prime - 1),
            int(digest[12:24], 16) % self.prime,
        )

    def locate(
        self, terms: np.ndarray, scale: np.ndarray, shift: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each term's block after permutation and its offset within that block."""
        # In numpy, division by a constant is several times faster than modulo.
        permuted = scale * terms + shift
        permuted -= permuted // self.prime * self.prime
        block = permuted // self.width
        return block, permuted - block * self.width


def shuffle_columns(
    seed: int, tree: Column, cycle: Column, prime: Column
) -> tuple[Column, Column]:
    """Return Spark expressions equivalent to :meth:`Schedule.shuffle`."""
    digest = F.sha2(F.concat_ws(":", F.lit(seed), tree, cycle), 256)
    scale, shift = (
        F.conv(F.substring(digest, pos, 12), 16, 10).cast("long") for pos in (1, 13)
    )
    return 1 + scale % (prime - 1), shift % prime

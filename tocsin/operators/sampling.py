"""Reproducible random splits of exact size.

Rows are sorted by a seeded hash of their ``id``, so the order depends only on the seed and the ids.
Holdout sets, folds and nested samples are all ranges or strides of that order.
"""

import math
from fractions import Fraction
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tocsin.operators.ranking import number_rows
from tocsin.sources.scratch import freed_shuffles

DEFAULT_SEED = 42
TEST_FRACTION = Fraction(1, 5)
FOLDS = 5


def shuffle(rows: DataFrame, seed: int = DEFAULT_SEED, passes: int = 1) -> DataFrame:
    """Add ``place``, a 0-based row number in random order. Ids must be unique.

    Each of the ``passes`` scans ``rows`` and sorts one hash range, so only that fraction of the
    data is in shuffle files at a time. The row numbers do not depend on the number of passes.
    """
    id_hash = F.xxhash64(F.lit(f"shuffle {seed}"), "id")
    boundaries = [(n << 64) // passes - (1 << 63) for n in range(passes + 1)]
    chunks, offset = [], 0
    with freed_shuffles(rows.sparkSession):
        for low, high in pairwise(boundaries):
            offset += chunks[-1].count() if chunks else 0
            chunk = rows.where(id_hash.between(low, high - 1)) if passes > 1 else rows
            chunks.append(number_rows(chunk, [id_hash, "id"], "place", offset))
    return reduce(DataFrame.union, chunks)


def with_test_flag(
    rows: DataFrame,
    seed: int = DEFAULT_SEED,
    test_fraction: Fraction = TEST_FRACTION,
    passes: int = 1,
) -> DataFrame:
    """Flag ``test_fraction`` of the rows, rounded up, as ``is_test`` and shuffle each split."""
    shuffled = shuffle(rows, seed, passes)
    position = F.col("place")
    test_size = math.ceil(shuffled.count() * test_fraction)
    is_test = position < test_size
    return shuffled.withColumns(
        {
            "is_test": is_test,
            "place": F.when(is_test, position).otherwise(position - test_size),
        }
    )


def assign_fold(n_folds: int = FOLDS) -> Column:
    """Assign shuffled rows to 0-based folds round-robin; the first folds get the remainder."""
    return F.col("place") % n_folds

"""Tests for connected components and the key-aligned batching used by pair searches."""

import random

import pyarrow as pa

from tests.llm import plain
from tests.support import assert_rows
from tocsin.llm.batches import rebatch_by_key
from tocsin.llm.components import component_minimum
from tocsin.session import create_local_df


def test_resolves_chains_stars_and_cycles_across_batches(spark, many_partitions):
    rng = random.Random(1)
    edges = [(n, n + 1) for n in range(300)] + [(400, n) for n in range(401, 600)]
    edges += [(rng.randrange(600, 900), rng.randrange(600, 900)) for _ in range(200)]
    edges += [(950, 950), (0, 1), (1, 0)]
    rng.shuffle(edges)
    values = [None if n % 7 == 0 else rng.randrange(10**6) for n in range(1_000)]
    result_df = component_minimum(
        create_local_df(spark, edges, "a long, b long").repartition(4),
        create_local_df(spark, enumerate(values), "node long, value long"),
        batch_links=40,
    )
    assert_rows(result_df, enumerate(plain.component_min_ids(values, edges)))


def test_groups_are_never_split_between_batches():
    keys = [1, 1, 1, 2, 3, 3, 4, 5, 5, 5, 5, 5, 6]
    batches = [
        pa.record_batch({"key": keys[i : i + 2]}) for i in range(0, len(keys), 2)
    ]
    rebatched = [
        batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key", 2)
    ]
    assert rebatched == [[1, 1, 1], [2, 3, 3], [4, 5, 5, 5, 5, 5], [6]]

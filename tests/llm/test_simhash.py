"""Test SimHash fingerprints, bit-sliced comparison and grouping against a brute-force reference."""

import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm import plain
from tests.support import assert_rows
from tocsin.llm import queries, simhash
from tocsin.llm.bit_planes import find_pairs_within_radius
from tocsin.session import create_local_df


def clustered_fingerprints(count: int) -> list[int]:
    """Generate distinct fingerprints, most within a small Hamming distance of another."""
    rng = random.Random(2)
    fingerprints = [0, 2**64 - 1] + [rng.getrandbits(64) for _ in range(5)]
    while len(set(fingerprints)) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    return list(set(fingerprints))


def signed(fingerprint: int) -> int:
    return fingerprint - (fingerprint >> 63 << 64)


def expected_groups(rows: list[tuple]) -> list[tuple]:
    ids = [row[0] for row in rows]
    fingerprints = [plain.simhash(row[1]) for row in rows]
    edges = plain.hamming_links(fingerprints, 3)
    return list(zip(ids, fingerprints, plain.component_min_ids(ids, edges)))


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 8, 33])
def test_bit_sliced_hamming_search_matches_brute_force(radius):
    values = clustered_fingerprints(200) + [0]
    starts = np.arange(len(values)) + 1
    ends = np.minimum(starts + 130, len(values))
    batches = find_pairs_within_radius(
        np.array(values, np.uint64), starts, ends, radius
    )
    actual = sorted(pair for a, b in batches for pair in zip(a.tolist(), b.tolist()))
    assert actual == [
        (i, j) for i, j in plain.hamming_links(values, radius) if j < ends[i]
    ]


@pytest.mark.parametrize("fingerprints", [0, 10**9, 10**13])
def test_any_three_bit_flips_leave_a_table_key_unchanged(fingerprints):
    masks = simhash.table_masks(3, fingerprints)
    for bits in combinations(range(64), 3):
        flip_mask = sum(1 << bit for bit in bits)
        assert any(mask & flip_mask == 0 for mask in masks)


def test_skewed_buckets_preserve_connected_components(spark, many_partitions):
    values = clustered_fingerprints(500)
    nodes_df = create_local_df(
        spark, zip(map(signed, values), range(500)), "node long, value long"
    )
    actual_df = simhash.group_fingerprints(nodes_df, simhash.SimHash(slice_rows=8))
    expected = plain.connected_components(500, plain.hamming_links(values, 3))
    assert_rows(actual_df, zip(map(signed, values), expected))


def test_groups_and_deduplicates_edge_case_rows(spark, either_join):
    text = plain.random_text(1, 70_000)
    rows = [
        *enumerate(plain.ODD_TEXTS),
        (50, text),
        (51, text.upper() + " more"),
        (52, "twice"),
    ]
    rows += [
        (52, "twice"),
        (None, "one"),
        (None, "nameless"),
        (52, "same id but other words"),
    ]
    docs = plain.documents(spark, rows)
    expected = expected_groups(rows)
    assert_rows(
        simhash.near_duplicate_groups(docs), [(i, signed(f), c) for i, f, c in expected]
    )

    deduped = simhash.drop_near_duplicates(docs).collect()
    plain.assert_preserves_columns(deduped)
    canonical = {
        row for row, (_, _, component) in zip(rows, expected) if row[0] == component
    }
    assert (
        len(deduped) == len(canonical)
        and {(r.doc_id, r.text) for r in deduped} == canonical
    )


def test_empty_input_returns_no_rows(spark):
    assert simhash.drop_near_duplicates(plain.documents(spark, [])).isEmpty()


def test_sample_corpus_matches_reference(spark, sample):
    expected = expected_groups(plain.table_rows(sample, "documents", "doc_id", "text"))
    actual_df = queries.simhash_groups(spark, sample)
    assert_rows(actual_df, [(i, f"{f:016x}", c) for i, f, c in expected])

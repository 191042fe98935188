"""Tests for the Burrows-Wheeler transform and substring dedup against brute-force references."""

from hashlib import sha256
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import plain
from tests.support import assert_rows
from tocsin.llm import bwt, queries, repeats, winnowing
from tocsin.llm.batches import raw_bytes
from tocsin.llm.spans import SPANS_TYPE

PARTS = st.sampled_from([b"a", b"b", b"\0", b"\xff", b"ab" * 9])
STRINGS = st.lists(PARTS, max_size=12).map(b"".join)


def raw(strings: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return raw_bytes(pa.array(strings, pa.binary()))


@settings(deadline=None, database=None)
@given(st.lists(st.lists(STRINGS, min_size=1, max_size=4), min_size=1, max_size=4))
def test_merged_bwt_matches_naive_suffix_array(shards):
    strings = [string for shard in shards for string in shard]
    suffixes = sorted(
        (s[i:], n, i) for n, s in enumerate(strings) for i in range(len(s) + 1)
    )
    transforms = [
        bwt.Transform.from_bytes(bwt.build(*raw(shard)).to_bytes()) for shard in shards
    ]
    merged = bwt.merge(transforms)
    assert merged.symbols.tolist() == [
        strings[n][i - 1] + 1 if i else 0 for _, n, i in suffixes
    ]
    pairs = zip([(b"",), *suffixes], suffixes)
    assert merged.common.tolist() == [len(commonprefix([a[0], b[0]])) for a, b in pairs]

    starts = [(suffix[:3], n, i) for suffix, n, i in suffixes if len(suffix) >= 3]
    windows = [window for window, _, _ in starts]
    actual = zip(*bwt.find_repeated_windows(merged, np.ones(len(strings)), 3))
    assert list(actual) == sorted(
        (n, i) for window, n, i in starts if windows.count(window) > 1
    )


@pytest.mark.parametrize("length, choices", [(1, 1), (20, 1), (20, 13), (200, 133)])
def test_each_window_maps_to_one_chunk_with_content_defined_anchor(length, choices):
    text = plain.random_text(1, 7_000, "abc").encode()
    strings = [b"", text, b"x" * 900, b"ab", text[5:], b""]
    chunks = winnowing.chunk_texts(*raw(strings), length, choices)
    anchors, seen = {}, []
    for n, offset, size, anchor in zip(
        chunks.text, chunks.offset, chunks.size, chunks.anchor
    ):
        for i in range(offset, offset + size - length + 1):
            assert anchors.setdefault(strings[n][i : i + length], anchor) == anchor
            seen.append((n, i))
    assert seen == [
        (n, i) for n, s in enumerate(strings) for i in range(len(s) - length + 1)
    ]


def test_spans_stay_exact_when_skewed_groups_are_split(spark, many_partitions):
    passage = plain.random_text(0, 9)
    contexts = [plain.random_text(n, 9, "ab") for n in range(150)]
    texts = [context + passage[n % 9 :] + context for n, context in enumerate(contexts)]
    settings = repeats.RepeatSettings(length=30, group_bytes=300)
    result_df = repeats.with_repeated_spans(
        plain.documents(spark, list(enumerate(texts))), settings
    )
    spans = {
        row.doc_id: list(map(tuple, row.repeated_spans)) for row in result_df.collect()
    }
    assert spans == dict(enumerate(plain.repeated_spans(texts, 30)))


def test_handles_edge_cases(spark, either_join):
    exact, short, repeated = (
        plain.random_text(n, 60)[:size] for n, size in enumerate((200, 199, 250))
    )
    split_text = plain.random_text(5, 60)
    long_text = plain.random_text(6, 50_000)
    texts = [
        f"1{exact}2",
        f"3{exact}4",
        f"1{short}2",
        f"3{short}4",
        f"{repeated}-{repeated}",
        "z" * 201,
    ]
    texts += [
        split_text[:150],
        split_text[150:],
        split_text,
        long_text,
        long_text[100_000:100_300],
        "y" * 200,
    ]
    rows = [
        *enumerate(plain.ODD_TEXTS + texts),
        *[(None, plain.random_text(7, 60))] * 2,
    ]
    results = repeats.with_repeated_spans(plain.documents(spark, rows)).collect()
    plain.assert_preserves_columns(results)
    expected = dict(zip(rows, plain.repeated_spans([text for _, text in rows], 200)))
    assert len(results) == len(rows)
    assert {
        (r.doc_id, r.text): list(map(tuple, r.repeated_spans)) for r in results
    } == expected


def test_fully_removes_partially_matched_multibyte_characters(spark):
    # In UTF-8, the characters before the match share their last byte; the emoji, their first three.
    rows = [
        (1, "<é shared words 🙂>"),
        (2, "[© shared words 🙃]"),
        (3, None),
        (4, "é clean"),
    ]
    cleaned_df = repeats.remove_repeats(
        plain.documents(spark, rows), repeats.RepeatSettings(length=12)
    )
    assert_rows(
        cleaned_df.select("doc_id", "text"),
        [(1, "<>"), (2, "[]"), (3, None), (4, "é clean")],
    )


def test_handles_empty_input(spark):
    assert repeats.remove_repeats(plain.documents(spark, [])).isEmpty()


def test_sample_corpus_matches_reference(spark, small_sample):
    rows = plain.table_rows(small_sample, "documents", "doc_id", "text")
    expected = []
    for (doc_id, text), spans in zip(
        rows, plain.repeated_spans([text for _, text in rows], 200)
    ):
        retained = bytearray(text.encode())
        size = len(text.encode())
        for begin, end in reversed(spans):
            del retained[begin:end]
        expected.append(
            (
                doc_id,
                size,
                size - len(retained),
                len(spans),
                sha256(retained).hexdigest(),
            )
        )
    assert_rows(queries.repeated_bytes(spark, small_sample), expected)


def test_retained_bytes_may_be_invalid_utf8(spark):
    df = spark.createDataFrame(
        [("é🙂é".encode(), [(1, 4)])], f"raw binary, spans {SPANS_TYPE}"
    )
    retained = df.select(repeats.bytes_outside_spans(df.raw, df.spans)).first()[0]
    assert retained == b"\xc3\x99\x82\xc3\xa9"

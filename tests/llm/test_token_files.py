"""Test Simple-8b against a reference encoder, and token files against full-text tokenization."""

import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm import plain
from tests.support import assert_rows
from tocsin.llm import queries, simple8b, token_files
from tocsin.llm.piece_model import tokenizer_file

RUNS = st.tuples(
    st.integers(0, 32), st.integers(-1, 0), st.sampled_from([1, 1, 2, 7, 61, 250])
)
IDS = st.lists(RUNS, max_size=12).map(
    lambda runs: [
        max(2**bits - 1 + delta, 0) for bits, delta, count in runs for _ in range(count)
    ]
)


def reference_simple8b_words(codes: list[int]) -> list[int]:
    words = []
    while codes:
        for selector, (count, width) in enumerate(
            zip(simple8b.COUNTS, simple8b.WIDTHS)
        ):
            if count <= len(codes) and max(codes[:count]) < 1 << width:
                break
        words.append(
            selector << 60 | sum(c << i * width for i, c in enumerate(codes[:count]))
        )
        codes = codes[count:]
    return words


def expected_stream(
    rows: list[tuple], name: str, special_as_text: bool = False
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    tokenizer.encode_special_tokens = special_as_text
    records, offset = [], 0
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0)):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        records.append(
            (doc_id, offset, len(ids), zlib.crc32(np.array(ids, "<u4")), ids)
        )
        offset += len(ids)
    return records


@settings(deadline=None, database=None)
@given(IDS, st.sampled_from([1, 15, 32]), st.sampled_from([5, 300]), st.data())
def test_packing_is_greedy_and_any_range_round_trips(
    ids, inline_bits, block_size, data
):
    packed = simple8b.pack(np.array(ids, np.uint32), inline_bits, block_size)
    codes = [token_id + 1 if token_id + 1 < 1 << inline_bits else 0 for token_id in ids]
    blocks = [codes[i : i + block_size] for i in range(0, len(codes), block_size)]
    assert packed.words.tolist() == [
        word for block in blocks for word in reference_simple8b_words(block)
    ]

    doubled = simple8b.concatenate([packed, packed])
    _, parsed = token_files.parse_shard(
        token_files.serialize_shard(np.array([0, len(doubled)]), doubled)
    )
    start, end = sorted(data.draw(st.integers(0, len(doubled))) for _ in range(2))
    assert simple8b.unpack(parsed).tolist() == ids * 2
    assert simple8b.unpack(parsed, start, end).tolist() == (ids * 2)[start:end]


def test_rejects_corrupt_shards():
    packed = simple8b.pack(np.arange(9, dtype=np.uint32))
    content = token_files.serialize_shard(np.array([0, 9]), packed)
    for corrupted in (content[:-1], b"X" + content[1:]):
        with pytest.raises(ValueError, match="token shard"):
            token_files.parse_shard(corrupted)


@pytest.mark.parametrize(
    "name, special_as_text",
    [
        (queries.BYTE_TOKENIZER, False),
        (queries.BYTE_TOKENIZER, True),
        ("word_bpe_49k.json", False),
    ],
)
def test_edge_case_rows_match_reference(
    spark, tmp_path, many_partitions, name, special_as_text
):
    rows = [(5 - i, text) for i, text in enumerate(plain.ODD_TEXTS)]
    rows += [
        (None, "nameless"),
        (70, plain.random_text(1, 30_000)),
        (60, "twice"),
        (60, "twice"),
    ]
    docs = plain.documents(spark, rows)
    path = str(tmp_path / "token files")
    token_format = token_files.TokenFormat(
        end_id=2, shard_ids=10, special_as_text=special_as_text
    )
    token_files.write_token_files(docs, path, tokenizer_file(name), token_format)
    expected = expected_stream(rows, name, special_as_text)
    assert_rows(token_files.read_token_files(spark, path), expected)


def test_writes_empty_input_and_rejects_overwrite(spark, tmp_path):
    path = str(tmp_path / "tokens")
    docs = plain.documents(spark, [])
    args = (
        docs,
        path,
        tokenizer_file(queries.BYTE_TOKENIZER),
        token_files.TokenFormat(2),
    )
    token_files.write_token_files(*args)
    assert token_files.read_token_files(spark, path).isEmpty()
    with pytest.raises(FileExistsError):
        token_files.write_token_files(*args)


def test_sample_corpus_matches_reference(spark, sample):
    rows = plain.table_rows(sample, "documents", "doc_id", "text")
    expected = [row[:-1] for row in expected_stream(rows, queries.BYTE_TOKENIZER)]
    assert_rows(queries.token_file_digests(spark, sample), expected)

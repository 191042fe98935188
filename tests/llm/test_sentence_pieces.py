"""Parity tests for the converted tokenizer against sentencepiece on full texts."""

from pathlib import Path

import pytest
import sentencepiece

from tests.llm import piece_models, plain
from tests.support import assert_rows
from tocsin.llm import queries, sentence_pieces, words
from tocsin.llm.piece_model import MARKER, parse_model, tokenizer_file
from tocsin.session import create_local_df


def assert_parity(spark, path: str, rows: list[tuple]) -> list:
    reference = sentencepiece.SentencePieceProcessor(model_file=path)
    encoded_df = sentence_pieces.encode(plain.documents(spark, rows), path, threads=2)
    actual = sentence_pieces.decode(encoded_df, path, text_column="decoded").collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert row.token_ids == reference.encode(row.text or "")
        assert row.decoded == reference.decode(row.token_ids)
        assert row.matches_sentencepiece and row.round_trips == (
            row.decoded == (row.text or "")
        )
    return actual


def test_edge_case_rows_match_sentencepiece(spark):
    rows = [*enumerate(plain.ODD_TEXTS), *[(None, plain.random_text(1, 40_000))] * 2]
    actual = assert_parity(spark, tokenizer_file(queries.PIECE_MODEL), rows)
    plain.assert_preserves_columns(actual)
    assert all(row.round_trips or MARKER in row.text for row in actual)
    assert_parity(spark, tokenizer_file(queries.PIECE_MODEL), [])


@pytest.mark.parametrize("kind", ["UNIGRAM", "BPE"])
@pytest.mark.parametrize("byte_fallback, normalizes", [(True, False), (False, True)])
def test_model_variants_match_sentencepiece(
    spark, tmp_path, kind, byte_fallback, normalizes
):
    path = piece_models.write_model(tmp_path, kind, byte_fallback, normalizes)
    assert_parity(spark, path, list(enumerate(piece_models.random_texts(1_000))))


def test_flags_tokenization_mismatch(spark, tmp_path):
    # When merge scores tie, one library picks the leftmost merge and the other the first listed.
    path = Path(
        piece_models.write_model(tmp_path, "BPE", byte_fallback=True, normalizes=False)
    )
    model = parse_model(path.read_bytes())
    for piece in ("x", "y", "z", "yz", "xy"):
        model.pieces.add(piece=piece, score=-99)
    path.write_bytes(model.SerializeToString())
    encoded_df = sentence_pieces.encode(
        plain.documents(spark, [(1, "xy"), (2, "a xyz")]), str(path)
    )
    assert_rows(
        encoded_df.select("doc_id", "matches_sentencepiece"), [(1, True), (2, False)]
    )


def test_decode_skips_null_special_and_out_of_range_ids(spark):
    path = tokenizer_file(queries.PIECE_MODEL)
    ids = sentencepiece.SentencePieceProcessor(model_file=path).encode("no water")
    df = create_local_df(
        spark, [(None,), ([1, None, *ids, -1, 10**6, 2],)], "token_ids array<long>"
    )
    assert_rows(sentence_pieces.decode(df, path).select("text"), [("",), ("no water",)])


def test_word_cache_resets_when_full(monkeypatch):
    monkeypatch.setattr(words, "MEMO_BYTES", 3 * words.ENTRY_BYTES)
    misses = []
    cache = words.WordCache(
        lambda uncached: misses.extend(uncached) or map(str.upper, uncached)
    )
    assert [cache(list(keys)) for keys in ("ab", "bc", "ca")] == [
        ["A", "B"],
        ["B", "C"],
        ["C", "A"],
    ]
    assert misses == list("abcca")


def test_sample_corpus_matches_sentencepiece(spark, small_sample):
    ids, texts = zip(*plain.table_rows(small_sample, "documents", "doc_id", "text"))
    reference = sentencepiece.SentencePieceProcessor(
        model_file=tokenizer_file(queries.PIECE_MODEL)
    )
    expected = [
        (i, len(t), t, True, True) for i, t in zip(ids, reference.encode(list(texts)))
    ]
    assert_rows(queries.sentence_piece_ids(spark, small_sample), expected)

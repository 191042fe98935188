"""Test token counts against the unigram encoders in sentencepiece and tokenizers."""

from pathlib import Path

import pytest
import sentencepiece
from tokenizers import Tokenizer, models, normalizers

from tests.llm import piece_models, plain
from tests.support import assert_rows
from tocsin.llm import queries
from tocsin.llm.piece_model import MARKER, parse_model, tokenizer_file
from tocsin.llm.token_counts import UnigramCounter, with_token_count


def unigram_lengths(texts: list[str | None]) -> list[int]:
    """Count tokens using the public vocabulary, scoring non-text pieces too low to match."""
    pieces = parse_model(Path(tokenizer_file(queries.PIECE_MODEL)).read_bytes()).pieces
    scores = [(p.piece, p.score if p.type == p.NORMAL else -1e9) for p in pieces]
    tokenizer = Tokenizer(models.Unigram(scores, 0, True))
    tokenizer.normalizer = normalizers.Sequence(
        [normalizers.Prepend(MARKER), normalizers.Replace(" ", MARKER)]
    )
    return [len(tokenizer.encode(text or "")) for text in texts]


def test_score_ties_prefer_longest_final_piece():
    scores = {"a": -1.0, "b": -1.0, "c": -5.0, "d": -1.0, "abc": -3.0, "cd": -2.0}
    assert UnigramCounter(scores, byte_fallback=False).count("abcd") == 3


@pytest.mark.parametrize("byte_fallback, normalizes", [(True, False), (False, True)])
def test_ties_and_unknown_characters(spark, tmp_path, byte_fallback, normalizes):
    path = piece_models.write_model(tmp_path, "UNIGRAM", byte_fallback, normalizes)
    texts = piece_models.random_texts(2_000)
    expected = map(
        len, sentencepiece.SentencePieceProcessor(model_file=path).encode(texts)
    )
    counts_df = with_token_count(plain.documents(spark, list(enumerate(texts))), path)
    assert_rows(counts_df.select("doc_id", "n_tokens"), enumerate(expected))


def test_edge_case_rows_match_reference(spark):
    rows = [*enumerate(plain.ODD_TEXTS), *[(None, plain.random_text(1, 40_000))] * 2]
    docs = plain.documents(spark, rows)
    path = tokenizer_file(queries.PIECE_MODEL)
    counts_df = with_token_count(docs.withColumn("n_tokens", docs.text), path)
    plain.assert_preserves_columns(counts_df.collect())
    ids, texts = zip(*rows)
    assert_rows(
        counts_df.select("doc_id", "n_tokens"), zip(ids, unigram_lengths(texts))
    )
    assert with_token_count(docs.limit(0), path).isEmpty()


def test_sample_corpus_matches_reference(spark, small_sample):
    ids, texts = zip(*plain.table_rows(small_sample, "documents", "doc_id", "text"))
    assert_rows(
        queries.unigram_token_counts(spark, small_sample),
        zip(ids, unigram_lengths(texts)),
    )

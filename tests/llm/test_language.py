"""Tests for language ID: Viterbi decoding, mixed-language spans and held-out accuracy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm import plain
from tocsin.llm import language, queries
from tocsin.llm.switching import viterbi_spans
from tocsin.session import create_local_df

# Synthetic languages; the first two share a script and some letters.
ALPHABETS = {"aa": "abcdefgh", "bb": "fghijklm", "cc": "абвгдеж"}


def reference_viterbi_path(scores: np.ndarray, penalty: float) -> list[int]:
    totals, paths = np.zeros(len(scores)), [[] for _ in scores]
    for emissions in scores.T:
        best = totals.argmax()
        backpointers = [
            k if total >= totals[best] - penalty else best
            for k, total in enumerate(totals)
        ]
        paths = [
            paths[previous] + [label] for label, previous in enumerate(backpointers)
        ]
        totals = np.maximum(totals, totals[best] - penalty) + emissions
    return paths[totals.argmax()]


@pytest.fixture(scope="module")
def model(spark) -> language.LanguageModel:
    rows = [
        (plain.random_text(n, 300, ALPHABETS[lang]), lang)
        for lang in ALPHABETS
        for n in range(9)
    ]
    rows += [(None, "aa"), ("words of no language", None), ("123", "digits")]
    return language.fit_language_model(
        create_local_df(spark, rows, "text string, lang string")
    )


@pytest.mark.parametrize("penalty", [0, 3, 40, 10_000])
def test_vectorized_viterbi_matches_sequential_reference(penalty):
    scores = np.random.default_rng(1).integers(-3, 1, (3, 1_500)).astype(np.float32)
    offsets = np.array([0, 0, 1, 64, 700, 700, 1_500])
    starts, labels = viterbi_spans(scores, offsets, penalty)
    expected = [
        k
        for part in np.split(scores, offsets, axis=1)
        for k in reference_viterbi_path(part, penalty)
    ]
    assert np.repeat(labels, np.diff(starts, append=1_500)).tolist() == expected


def test_detects_spans_in_mixed_language_text(spark, model):
    loanword_text = (
        f"{plain.random_text(49, 15, 'abcde')} klm {plain.random_text(50, 15, 'abcde')}"
    )
    parts = [loanword_text, plain.random_text(51, 9, "ijklm"), "Где", "bad cab"]
    text = "🙂 " + ". ".join(parts)
    row = model.identify(plain.documents(spark, [(1, text)])).first()
    actual = [(text[span.begin : span.end], span.lang) for span in row.lang_spans]
    assert actual == list(zip(parts, ["aa", "bb", "cc", "aa"]))
    letter_counts = [sum(map(str.isalpha, part)) for part in parts]
    assert row.lang_pred == "aa"
    assert row.score == pytest.approx(
        (letter_counts[0] + letter_counts[3]) / sum(letter_counts), abs=0.01
    )


def test_handles_edge_cases(spark, model):
    texts = [
        *plain.ODD_TEXTS,
        "́́",
        "only ไทย",
        plain.random_text(9, 150_000, ALPHABETS["bb"]),
    ]
    docs = plain.documents(spark, [*enumerate(texts), (None, "cab"), (None, "cab")])
    results = model.identify(docs.withColumn("score", F.lit("stale"))).collect()
    plain.assert_preserves_columns(results)
    assert model.languages == list(ALPHABETS) and len(results) == len(texts) + 2
    for row in results:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in ALPHABETS and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.lang_spans) == ("und", 0, [])


def test_drops_documents_outside_target_languages(spark, model):
    rows = [(1, "cab bead dace"), (2, "где беда"), (3, "ไทย ไทย"), (4, "12"), (5, None)]
    docs = plain.documents(spark, rows)
    assert model.keep(docs).columns == docs.columns
    assert {row.doc_id for row in model.keep(docs).collect()} == {1, 2}
    assert [row.doc_id for row in model.keep(docs, ["cc"]).collect()] == [2]


def test_handles_empty_input(spark, model):
    assert model.identify(plain.documents(spark, [])).isEmpty()
    untrained = language.fit_language_model(
        create_local_df(spark, [], "text string, lang string")
    )
    assert (
        untrained.identify(plain.documents(spark, [(1, "words")])).first().lang_pred
        == "und"
    )


def test_held_out_accuracy(spark, sample):
    labels = dict(plain.table_rows(sample, "documents", "doc_id", "lang"))
    results = queries.document_languages(spark, sample).collect()
    assert len(results) == len(labels)
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in results if row.held_out]
        )
        >= 0.97
    )

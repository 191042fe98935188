"""Tests for benchmark n-gram decontamination against a brute-force reference."""

from hashlib import sha256

import pytest

from tests.llm import plain
from tests.support import assert_rows, physical_plan
from tocsin.llm import decontamination, queries
from tocsin.session import create_local_df

SCHEMA = "item_id long, text string"
QUESTION = "Which river flows through the old town of Émil and into the northern sea?"
ITEMS = [
    (10, QUESTION),
    (9, QUESTION),
    (9, QUESTION),
    (2, "one two"),
    (3, None),
    (4, "?!"),
    (None, "straße"),
]


@pytest.mark.parametrize("broadcast_hashes", [1_000, 5])
def test_handles_edge_cases(spark, broadcast_hashes, either_join):
    texts = [
        *plain.ODD_TEXTS,
        QUESTION.replace(" ", " ,\n_").replace("river", "RIVER"),
        QUESTION.replace("É", "é"),
        " ".join(QUESTION.split()[:9]),
        f"{plain.random_text(1, 50_000)} {QUESTION} one two one two and {QUESTION}",
    ]
    rows = [*enumerate(texts), (None, QUESTION), (None, QUESTION)]
    results = decontamination.with_contamination(
        plain.documents(spark, rows),
        create_local_df(spark, ITEMS, SCHEMA),
        decontamination.WindowSettings(broadcast_hashes=broadcast_hashes),
    ).collect()
    plain.assert_preserves_columns(results)
    assert len(results) == len(rows)
    leaks = {
        (r.doc_id, r.text): (list(map(tuple, r.leaked_spans)), r.leaked_items)
        for r in results
    }
    assert leaks == dict(
        zip(rows, plain.find_contamination([text for _, text in rows], ITEMS, 10))
    )


def test_removes_contaminated_spans_or_documents(spark):
    rows = [(1, f"* Quiz: {QUESTION} Then One, two! End."), (2, "one, Two")]
    rows += [(3, "Clean."), (4, None)]
    docs = plain.documents(spark, rows)
    benchmark_df = create_local_df(spark, ITEMS, SCHEMA)
    cleaned_df = decontamination.remove_leaked_spans(docs, benchmark_df).select(
        "doc_id", "text"
    )
    assert_rows(cleaned_df, [(1, "* Quiz: Then End."), (2, ""), *rows[2:]])
    filtered_df = decontamination.drop_contaminated(docs, benchmark_df)
    assert filtered_df.columns == docs.columns
    assert_rows(filtered_df.select("doc_id", "text"), rows[2:])


def test_handles_empty_input(spark):
    docs = plain.documents(spark, [(1, QUESTION)])
    benchmark_df = create_local_df(spark, ITEMS, SCHEMA)
    assert decontamination.drop_contaminated(docs, benchmark_df.limit(0)).count() == 1
    assert decontamination.remove_leaked_spans(docs.limit(0), benchmark_df).isEmpty()


def test_sample_corpus_matches_reference(spark, sample):
    rows = plain.table_rows(sample, "documents", "doc_id", "text")
    items = plain.table_rows(sample, "benchmark", "item_id", "text")
    expected = []
    for (doc_id, text), (spans, ids) in zip(
        rows, plain.find_contamination([row[1] for row in rows], items, 10)
    ):
        num_matched = sum(end - begin for begin, end in spans)
        ids_digest = sha256(",".join(sorted(map(str, ids))).encode()).hexdigest()
        expected.append(
            (
                doc_id,
                len(plain.words(text)),
                num_matched,
                len(ids),
                ids_digest,
                num_matched > 0,
            )
        )
    result_df = queries.benchmark_contamination(spark, sample)
    assert any(row[-1] for row in expected) and "Python" not in physical_plan(result_df)
    assert_rows(result_df, expected)

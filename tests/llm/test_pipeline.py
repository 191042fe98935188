"""Tests that each pipeline stage removes its injected bad data and preserves clean documents."""

import sentencepiece

import corpus_pipeline
from tests.llm import plain
from tests.support import write_parquet
from tocsin.llm.frames import store
from tocsin.llm.piece_model import tokenizer_file
from tocsin.llm.queries import PIECE_MODEL, read_table

DOCUMENTS = (
    "doc_id long, text string, lang string, source string, n_chars long, score string"
)
QUESTION = plain.random_text(100, 14)


def write_data_dir(data_dir, texts: list[tuple]) -> str:
    rows = [
        (n, text, None if n == 2 else "aa", None, len(text or ""), "own")
        for n, text in texts
    ]
    write_parquet(data_dir / "documents.parquet", rows, DOCUMENTS)
    write_parquet(
        data_dir / "benchmark.parquet", [(1, QUESTION)], "item_id long, text string"
    )
    return str(data_dir)


def test_each_stage_removes_injected_bad_data(spark, tmp_path):
    clean = {n: plain.random_text(n, 100) for n in range(4)} | {
        4: plain.random_text(4, 20_000),
        None: "a b",
    }
    passage = plain.random_text(50, 60)
    prefix = plain.random_text(51, 90)
    suffix = plain.random_text(52, 90)
    bad_rows = [
        (10, None),
        (11, ""),
        (12, "12 34"),
        (20, clean[0]),
        (21, clean[4] + " too"),
    ]
    bad_rows += [
        (30, f"{prefix}({passage}"),
        (31, f"{passage}){suffix}"),
        (32, passage),
    ]
    bad_rows += [(40, f"{plain.random_text(53, 90)} {QUESTION.title()}"), (1, clean[1])]
    data_dir = write_data_dir(tmp_path, [*clean.items(), *bad_rows])

    docs, dropped_ids = read_table(spark, data_dir, "documents"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = store(stage(spark, docs, data_dir)).rows
        assert output_df.dtypes == docs.dtypes
        dropped_df = docs.select("doc_id").exceptAll(output_df.select("doc_id"))
        dropped_ids.append({row.doc_id for row in dropped_df.collect()})
        docs = output_df
    assert dropped_ids == [{10, 11, 12}, {1, 20, 21}, {32}, {40}]
    expected = clean | {30: f"{prefix}(", 31: f"){suffix}"}
    assert {row.doc_id: row.text for row in docs.collect()} == expected
    assert all(
        row.n_chars == len(row.text) and row.score == "own" for row in docs.collect()
    )

    tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=tokenizer_file(PIECE_MODEL)
    )
    encoded = corpus_pipeline.run(spark, data_dir).collect()
    assert {row.doc_id: tokenizer.decode(row.token_ids) for row in encoded} == expected


def test_handles_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_data_dir(tmp_path, [])).isEmpty()

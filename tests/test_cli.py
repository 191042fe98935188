"""End-to-end CLI tests, from CSV ingestion to message classification."""

import re

import pytest

from tocsin.cli import main
from tocsin.sources.inputs import get_stream_path


@pytest.fixture
def tocsin(spark, capsys):
    """Provide a CLI runner that asserts success and returns stdout without table padding."""

    def run(*args) -> str:
        assert main([str(arg) for arg in args]) == 0
        return re.sub(r" *\|", "|", capsys.readouterr().out)

    return run


def test_end_to_end_pipeline(tocsin, plain_delivery, awkward_rows, tmp_path):
    store, model, output = (tmp_path / name for name in ("store", "model", "output"))
    assert "|messages|messages.csv|40|0|0|0|true|" in tocsin(
        "validate", *plain_delivery
    )
    tocsin("load", *plain_delivery, store, "--strict")
    tocsin("merge", *plain_delivery, store)
    assert "|category|1|related|40|" in tocsin("dashboard", store)
    assert "|micro|1.0|1.0|1.0|16|" in tocsin("train", store, model, "--trees", 5)
    assert "|Fire|0|0.0|\n|Related|1|1.0|\n|Water|1|1.0|" in tocsin(
        "ask", model, "Need WATER here"
    )

    requests_path = get_stream_path(awkward_rows, "classify_requests")
    tocsin("classify", store, requests_path, output)
    tocsin("triage", model, requests_path, output)
    tocsin("stream-classify", model, requests_path, output, tmp_path / "checkpoint")
    for table, row_count in {
        "predictions": 18,
        "triage_queues": 18,
        "answers": 6,
    }.items():
        assert f"|{row_count}|" in tocsin(
            "sql", output, f"SELECT count(*) FROM {table}"
        )


def test_loads_export_applies_corrections_and_builds_vocabulary(
    tocsin, awkward_rows, tmp_path
):
    export_paths = [
        f"{awkward_rows}/raw_{name}.parquet" for name in ("messages", "categories")
    ]
    tocsin("load-export", *export_paths, tmp_path)
    tocsin("correct", f"{awkward_rows}/label_corrections.parquet", tmp_path)
    tocsin("vocabulary", tmp_path, "--word-lists", awkward_rows)
    assert "|77|unknown_id|" in tocsin("sql", tmp_path, "SELECT * FROM categories")
    doc_freq_query = "SELECT term, doc_freq FROM vocabulary WHERE term > 'b'"
    assert "|child|1|" in tocsin("sql", tmp_path, doc_freq_query)


def test_plan_command_prints_or_saves_result(spark, tocsin, awkward_rows, tmp_path):
    assert "|fax|0|" in tocsin("plan", "genre_counts", awkward_rows)
    tocsin("plan", "genre_counts", awkward_rows, "--save", tmp_path)
    assert "|fax|0|" in tocsin("sql", tmp_path, "SELECT * FROM genre_counts")


def test_expected_errors_print_one_line_and_exit_1(
    spark, plain_delivery, tmp_path, capsys
):
    messages_path, _ = plain_delivery
    assert main(["load", messages_path, messages_path, str(tmp_path), "--strict"]) == 1
    assert main(["dashboard", str(tmp_path)]) == 1
    assert main(["ask", str(tmp_path), "help"]) == 1
    assert capsys.readouterr().err.count("tocsin: ") == 3

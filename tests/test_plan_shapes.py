"""Tests that physical plans avoid single-partition stages and unnecessary shuffles of text."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import physical_plan
from tocsin.plans.catalog import PLANS


@pytest.fixture
def steps_of(spark, small_sample, monkeypatch):
    """Return a function that runs a plan and captures physical plans for its result and writes."""
    physical_plans = []
    original_write = DataFrameWriter.parquet

    def write_spy(writer: DataFrameWriter, path: str) -> None:
        physical_plans.append(physical_plan(writer._df))
        original_write(writer, path)

    def run_plan(name: str) -> str:
        physical_plans.append(physical_plan(PLANS[name](spark, small_sample)))
        return "\n".join(physical_plans)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    return run_plan


@pytest.mark.parametrize(
    "name",
    [
        "sql_over_tables",
        "kfold_assign",
        "feature_union",
        "label_top_terms",
        "tune_thresholds",
    ],
)
def test_plan_stays_distributed_and_inside_the_jvm(steps_of, name):
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop|EvalPython|InArrow", steps_of(name)
    )


@pytest.mark.parametrize(
    "name", ["top_categories", "genre_category_counts", "label_dictionary"]
)
def test_label_counts_do_not_shuffle_text_columns(steps_of, name):
    physical_plans = steps_of(name)
    assert "min_by(_is_blank" in physical_plans
    assert (
        "min_by(message" not in physical_plans and "source_text" not in physical_plans
    )

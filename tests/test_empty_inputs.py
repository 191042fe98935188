"""Test that empty input tables produce empty or all-zero results without raising."""

import pytest

from tests.support import assert_rows
from tocsin.plans.catalog import PLANS


@pytest.mark.parametrize(
    "name",
    [
        "dashboard_job",
        "label_set_counts",
        "triage_queue",
        "explain_predictions",
        "linear_classifier",
    ],
)
def test_plan_returns_no_rows(spark, no_rows, name):
    assert_rows(PLANS[name](spark, no_rows), [])


def test_row_counts_are_zero(spark, no_rows):
    assert_rows(PLANS["etl_row_counts"](spark, no_rows), [(0,) * 6])

"""Tests that every plan with a reference SQL query matches that query's result in DuckDB."""

from importlib import import_module

import pytest

from tests.support import assert_matches_sql


def plans_with_sql():
    for module_name in ("loading", "labels", "text", "features", "reviews", "streams"):
        statements = vars(import_module(f"tocsin.plans.{module_name}_sql"))
        for name, plan in vars(import_module(f"tocsin.plans.{module_name}")).items():
            if callable(plan) and name.upper() in statements:
                yield pytest.param(plan, statements[name.upper()], id=name)


@pytest.mark.parametrize("folder", ["sample", "awkward_rows"])
@pytest.mark.parametrize(("plan", "statement"), list(plans_with_sql()))
def test_plan_matches_sql(spark, request, plan, statement, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(plan(spark, data_dir), data_dir, statement)

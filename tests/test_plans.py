"""Tests that each plan with reference SQL returns the same result as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from shoplake.errors import MissingInputError
from shoplake.plans import get_all_plans, get_plan_sql
from shoplake.plans.inputs import open_lines
from tests.support import assert_matches_sql

PLANS_WITH_SQL = {
    name: plan for name, plan in get_all_plans().items() if get_plan_sql(plan)
}
ORDERED_PLANS = ("multi_key_sort",)


def compare(spark, tables, name):
    plan = PLANS_WITH_SQL[name]
    if name == "bronze_day" and open_lines(spark, tables).isEmpty():
        # A missing extract must not be treated as a day with zero orders.
        with pytest.raises(MissingInputError):
            plan(spark, tables)
    else:
        assert_matches_sql(
            plan(spark, tables),
            get_plan_sql(plan),
            tables,
            ordered=name in ORDERED_PLANS,
        )


@pytest.fixture(scope="module")
def comparisons(request, spark, tables):
    """Run the selected comparisons concurrently, since one small job leaves most cores idle."""
    selected = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.path == request.path
    }
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(compare, spark, tables, name)
            for name in PLANS_WITH_SQL
            if name in selected
        }


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_plan_matches_reference_sql(comparisons, name):
    comparisons[name].result()

"""Tests that every plan with an equivalent SQL query returns the same result as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparing import assert_same_table, run_sql
from tillcast.plans.catalogue import all_plans, get_equivalent_sql

PLANS = {name: plan for name, plan in all_plans().items() if get_equivalent_sql(plan)}


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir, awkward_dir):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""

    def compare(name: str, tables: str) -> None:
        input_dir = data_dir if tables == "sample" else awkward_dir
        expected = run_sql(input_dir, get_equivalent_sql(PLANS[name]))
        assert expected.num_rows > 0
        assert_same_table(PLANS[name](spark, input_dir), expected)

    selected_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        test: pool.submit(compare, **test.callspec.params) for test in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
@pytest.mark.parametrize("name", PLANS)
def test_plan_matches_sql(request, comparisons, name, tables):
    comparisons[request.node].result()

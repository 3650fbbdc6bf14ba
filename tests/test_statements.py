"""Tests that every query and job with a reference SQL statement returns the same rows as it."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from patronage.catalog import COMMANDS
from patronage.statements import SQL_FILES
from tests.comparison import assert_same_rows, get_physical_plan, run_named_sql

COMMANDS_WITH_SQL = [name for name in COMMANDS if name in SQL_FILES]
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "NestedLoopJoin",
    "BatchEvalPython",
    "collect_list",
)


@pytest.fixture(scope="module", params=["small", "awkward", "uniform", "empty"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, folder):
    """Yield a future per selected query. They run concurrently, as one alone leaves cores idle."""
    selected_tests = {item.name for item in request.session.items}
    names = [
        name
        for name in COMMANDS_WITH_SQL
        if any(test.endswith(f"-{name}]") for test in selected_tests)
    ]
    df_class = type(spark.range(0))
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(6) as pool:
        patch.setattr(
            df_class,
            "checkpoint",
            lambda df, checkpoint=df_class.checkpoint: checkpoint(
                _check_scalable_plan(df)
            ),
        )
        yield {name: pool.submit(_run, spark, name, folder) for name in names}
        pool.shutdown(cancel_futures=True)


def _check_scalable_plan(df):
    """Assert the plan has no unscalable operators. Applied to results and to every checkpoint."""
    plan = get_physical_plan(df)
    assert not any(operator in plan for operator in UNSCALABLE_OPERATORS), plan
    return df


def _run(spark, name, folder):
    return _check_scalable_plan(COMMANDS[name](spark, folder)).toArrow()


@pytest.mark.parametrize("name", COMMANDS_WITH_SQL)
def test_result_matches_reference_sql(results, folder, name):
    assert_same_rows(results[name].result(), run_named_sql(folder, name))

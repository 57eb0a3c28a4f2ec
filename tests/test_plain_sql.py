"""Tests that each named query with a reference SQL statement returns exactly the same columns and rows."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from playlake import plain_sql
from playlake.catalog import discover_queries
from playlake.session import get_broadcast_threshold
from playlake.storage import scratch
from tests.compare import assert_equals_sql, physical_plan

QUERIES = discover_queries()

# Maps each setup to its Spark session and data directory fixtures.
SETUPS = {
    "usual": ("spark", "small_dir"),
    "odd": ("spark", "odd_dir"),
    "odd-without-broadcasts": ("spark_at_scale", "odd_dir"),
    "empty": ("spark", "empty_dir"),
}


def assert_scalable_plan(df: DataFrame) -> None:
    plan = physical_plan(df)
    assert not [
        node
        for node in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
        if node in plan
    ]


@pytest.fixture(scope="module")
def guarded_writes() -> Iterator[None]:
    """Assert that intermediate writes also have scalable plans when broadcast joins are disabled."""

    def with_plan_check(write: Callable) -> Callable:
        def check_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
            if get_broadcast_threshold(writer._df.sparkSession) < 0:
                assert_scalable_plan(writer._df)
            write(writer, *args, **kwargs)

        return check_and_write

    with pytest.MonkeyPatch.context() as patch:
        for method in ("save", "parquet"):
            patch.setattr(
                DataFrameWriter,
                method,
                with_plan_check(getattr(DataFrameWriter, method)),
            )
        yield


def check(name: str, spark, data_dir: str) -> None:
    result_df = QUERIES[name](spark, data_dir)
    assert_scalable_plan(result_df)
    if name in plain_sql.names():
        assert_equals_sql(result_df, plain_sql.load_statement(name), data_dir)
    else:
        result_df.toArrow()


@pytest.fixture(scope="module")
def checks(
    request: pytest.FixtureRequest, guarded_writes: None
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected checks concurrently, since each mostly waits on small Spark jobs."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_query
    ]
    pool = ThreadPoolExecutor(8)
    yield {
        (case["name"], case["setup"]): pool.submit(
            check, case["name"], *map(request.getfixturevalue, SETUPS[case["setup"]])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("setup", SETUPS)
def test_query(checks, name, setup):
    checks[name, setup].result()


def test_detects_cross_join_in_intermediate_write(spark_at_scale, guarded_writes):
    df = spark_at_scale.range(3)
    with pytest.raises(AssertionError, match="CartesianProduct"):
        scratch.materialize(df.crossJoin(df.toDF("other")))

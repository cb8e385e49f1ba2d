"""Tests comparing each predefined query that has an exact result with its DuckDB reference SQL.

Each query is checked on both the sample and the edge-case tables. Most of the time is spent on
Spark query planning, so the comparisons run concurrently, each in its own Spark session.
"""

import importlib
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from chaintill.plans import backtests, customers, health
from chaintill.plans.catalog import discover_plans
from tests import awkward
from tests.builders import append_parquet_files
from tests.crosscheck import assert_matches_sql

# Approximations and models have no exact expected result. Their accuracy is tested separately.
APPROXIMATE_PLANS = {customers.active_buyers, health.latency_percentiles}
EXACT_PLANS = {
    name: plan
    for name, plan in discover_plans().items()
    if plan not in APPROXIMATE_PLANS and plan.__module__ != backtests.__name__
}


@pytest.fixture(scope="module")
def comparisons(
    request, spark, sample_folder, tmp_path_factory
) -> Iterator[dict[str, Future]]:
    """Submit a comparison for each selected test and yield the futures, keyed by test name."""
    dataset_dirs = {
        "sample": sample_folder,
        "awkward": append_parquet_files(
            str(tmp_path_factory.mktemp("awkward")), **awkward.TABLES
        ),
    }

    def compare_with_sql(name: str, tables: str) -> None:
        plan = EXACT_PLANS[name]
        dataset_dir = dataset_dirs[tables]
        reference_sql = getattr(
            importlib.import_module(f"{plan.__module__}_sql"), name.upper()
        )
        assert_matches_sql(
            plan(spark.newSession(), dataset_dir), dataset_dir, reference_sql
        )

    selected_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            test.name: pool.submit(compare_with_sql, **test.callspec.params)
            for test in selected_tests
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXACT_PLANS)
@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_plan_matches_reference_sql(request, comparisons, name, tables):
    comparisons[request.node.name].result()

"""Test that every plan matches its reference SQL, if it has any, and handles empty input."""

import importlib.util
import inspect
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial

import pytest

from tests.awkward_data import write_dataset
from tests.comparison import assert_same_rows, run_sql
from tilth.plans.catalog import all_plans
from tilth.sources.datasets import DATASETS
from tilth.sources.files import BATCH_BYTES_SETTING
from tilth.storage import create_workspace

PLANS = all_plans()


def _get_reference_sql(plan) -> str | None:
    if importlib.util.find_spec(f"{plan.__module__}_sql") is None:
        return None
    sql_module = importlib.import_module(f"{plan.__module__}_sql")
    return getattr(sql_module, f"{plan.__name__.upper()}_SQL", None)


REFERENCE_SQL = {
    name: sql for name, plan in PLANS.items() if (sql := _get_reference_sql(plan))
}


@contextmanager
def _start_selected_plans(request, spark, data_dir, resume=False):
    """Submit plans to a thread pool for the selected tests that use the calling fixture."""
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    pool = ThreadPoolExecutor(4)

    def run_plan(name):
        plan = partial(PLANS[name], spark, data_dir)
        if resume and "workspace" in inspect.signature(plan).parameters:
            plan = partial(plan, workspace=create_workspace(spark, name))
            plan()
        return plan().toArrow()

    try:
        plan_names = (test.callspec.params["name"] for test in tests)
        yield {name: pool.submit(run_plan, name) for name in plan_names}
    finally:
        pool.shutdown(cancel_futures=True)


class TestOnSampleData:
    """Resumable plans run twice in the same workspace to verify idempotency."""

    @pytest.fixture(scope="class")
    @staticmethod
    def sample_results(request, spark, small_dir):
        with _start_selected_plans(request, spark, small_dir, resume=True) as futures:
            yield futures

    @pytest.mark.parametrize("name", REFERENCE_SQL)
    def test_plan_matches_reference_sql(self, name, sample_results, small_dir):
        assert_same_rows(
            sample_results[name].result(), run_sql(small_dir, REFERENCE_SQL[name])
        )


class TestOnAwkwardData:
    """Test edge cases with shuffle joins, multi-block series and multi-batch streams."""

    @pytest.fixture(scope="class")
    @staticmethod
    def awkward_results(request, large_scale, awkward_dir):
        large_scale.conf.set(BATCH_BYTES_SETTING, 16_000)
        with _start_selected_plans(request, large_scale, awkward_dir) as futures:
            yield futures
        large_scale.conf.unset(BATCH_BYTES_SETTING)

    @pytest.mark.parametrize("name", REFERENCE_SQL)
    def test_plan_matches_reference_sql(self, name, awkward_results, awkward_dir):
        expected = run_sql(awkward_dir, REFERENCE_SQL[name])
        assert len(
            expected
        ), "the awkward data should give every plan something to find"
        assert_same_rows(awkward_results[name].result(), expected)


class TestOnEmptyData:
    @pytest.fixture(scope="class")
    @staticmethod
    def empty_dir(tmp_path_factory):
        directory = tmp_path_factory.mktemp("empty")
        for name in DATASETS:
            write_dataset(directory, name, [])
        return str(directory)

    @pytest.fixture(scope="class")
    @staticmethod
    def empty_results(request, spark, empty_dir):
        with _start_selected_plans(request, spark, empty_dir) as futures:
            yield futures

    @pytest.mark.parametrize("name", PLANS)
    def test_plan_handles_empty_input(self, name, empty_results, empty_dir):
        result = empty_results[name].result()
        if name in REFERENCE_SQL:
            assert_same_rows(result, run_sql(empty_dir, REFERENCE_SQL[name]))
        else:
            assert len(result) == 0

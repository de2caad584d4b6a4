"""Check every plan that has an exact expected result against its brute-force reference SQL."""

import importlib
import importlib.util
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.comparing import assert_matches_sql
from tests.conftest import with_tight_limits
from vicinage.plans import all_plans


def get_reference_sql(name: str) -> str | None:
    module_name = f"{all_plans()[name].__module__}_sql"
    return (
        getattr(importlib.import_module(module_name), name.upper(), None)
        if importlib.util.find_spec(module_name)
        else None
    )


def check(spark, folder: str, name: str) -> None:
    assert_matches_sql(
        all_plans()[name](spark, folder), folder, get_reference_sql(name)
    )


def run_checks_concurrently(
    request, test_name: str, spark, folder: str
) -> dict[str, Future]:
    """Run a test's selected cases concurrently, since each uses only one core on such small inputs."""
    plan_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.originalname == test_name
    ]
    with ThreadPoolExecutor(5) as pool:
        return {name: pool.submit(check, spark, folder, name) for name in plan_names}


@pytest.fixture(scope="module")
def odd_row_checks(request, spark, sample_dir) -> dict[str, Future]:
    return run_checks_concurrently(request, "test_on_odd_rows", spark, sample_dir)


@pytest.fixture(scope="module")
def data_set_checks(request, spark, data_dir) -> dict[str, Future]:
    return run_checks_concurrently(request, "test_on_the_data_set", spark, data_dir)


@pytest.fixture(scope="module")
def large_route_checks(request, spark, sample_dir) -> dict[str, Future]:
    with with_tight_limits(spark):
        return run_checks_concurrently(
            request, "test_on_the_routes_for_large_data", spark, sample_dir
        )


@pytest.mark.parametrize(
    "name", [name for name in all_plans() if get_reference_sql(name)]
)
def test_on_odd_rows(odd_row_checks, name):
    odd_row_checks[name].result()

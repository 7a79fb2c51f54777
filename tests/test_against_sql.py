"""Check that every job with a reference DuckDB query returns the same rows as that query."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from labourpanel.cli import discover_jobs
from tests.support import (
    assert_matches_sql,
    get_data_dir,
    run_in_duckdb,
    collect_tuples,
)

JOBS = discover_jobs()

# The leading sort columns of the reports that guarantee a row order.
SORT_COLUMNS = {
    "employment_share_trend": ["year", "area_name"],
    "wage_index": ["year", "area_name"],
    "shock_impact": ["year", "area_name"],
    "industry_composition": ["area_name", "employment_pct"],
    "wage_premium": ["year", "area_name"],
    "did_table": ["area_name"],
    "wage_growth_quartiles": ["area_name", "year"],
    "wage_growth_outliers": ["area_name", "year"],
    "unemployment_series": ["year", "area_name"],
    "value_counts": ["table_name", "column_name", "frequency", "category"],
    "preview": ["year", "area", "unemployment_rate"],
}


def get_reference_sql(job_name: str) -> str | None:
    module = f"{JOBS[job_name].__module__}_sql"
    return (
        getattr(importlib.import_module(module), job_name.upper(), None)
        if importlib.util.find_spec(module)
        else None
    )


JOBS_WITH_SQL = [name for name in JOBS if get_reference_sql(name)]


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def folder(request, odd_folder, empty_folder):
    return {
        "sample": get_data_dir("sf0.001"),
        "odd": odd_folder,
        "empty": empty_folder,
    }[request.param]


@pytest.fixture(scope="module")
def results(request, spark, folder):
    """Yield a future per selected job. Jobs run concurrently as query planning is the bottleneck on small tables."""
    selected_jobs = [
        item.callspec.params["name"]
        for item in request.session.items
        if "results" in item.fixturenames
    ]

    def run_job(name: str):
        return JOBS[name](spark, folder).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_job, name) for name in dict.fromkeys(selected_jobs)}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(results, folder, name):
    result = results[name].result()
    if name.endswith("_fact"):
        assert len(set(result["id"].drop_null().to_pylist())) == result.num_rows
        result = result.drop_columns("id")
    assert_matches_sql(result, get_reference_sql(name), folder)
    if name in SORT_COLUMNS:
        expected = run_in_duckdb(get_reference_sql(name), folder)
        assert collect_tuples(result.select(SORT_COLUMNS[name])) == collect_tuples(
            expected.select(SORT_COLUMNS[name])
        )


def test_only_estimates_and_models_lack_reference_sql():
    modules = {JOBS[name].__module__ for name in JOBS.keys() - JOBS_WITH_SQL}
    assert modules == {"labourpanel.plans.estimates", "labourpanel.plans.models"}

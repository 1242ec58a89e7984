"""Test that every job with a reference SQL query returns the same rows as DuckDB."""

from importlib import import_module

import pytest

from tests.support.data import assert_same_rows, connect_duckdb, collect_dicts
from wagemill.cli import JOBS

SQL_BY_JOB = {
    name: statement
    for name, job in JOBS.items()
    if (
        statement := getattr(import_module(f"{job.__module__}_sql"), name.upper(), None)
    )
}

# These jobs either branch on input statistics or must return rows even when the input is empty.
EMPTY_TABLE_JOBS = (
    "audit_trail",
    "check_functional_dependencies",
    "dataset_load",
    "net_to_gross",
    "payroll_change_replay",
    "payroll_run",
    "person_clusters",
    "remove_all_duplicates",
    "stream_edit_bursts",
)

MANY_SLAB_JOBS = ("income_tax_lookup", "net_to_gross", "tax_cliff_losses")

CASES = [
    *((job, "crowded") for job in MANY_SLAB_JOBS),
    *((job, data) for data in ("tangled", "sample") for job in SQL_BY_JOB),
    *((job, "empty") for job in EMPTY_TABLE_JOBS),
]


@pytest.fixture(scope="module", autouse=True)
def start_selected_jobs(request, runs):
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    runs.start((case["job"], case["data"]) for case in selected_cases)


@pytest.mark.parametrize(("job", "data"), CASES)
def test_result_matches_reference_sql(runs, job, data):
    result = runs(job, data)
    expected = collect_dicts(connect_duckdb(result.data_dir).sql(SQL_BY_JOB[job]))
    assert (
        expected or data != "tangled"
    ), "the tangled data should give every job some work"
    assert_same_rows(result.rows, expected)

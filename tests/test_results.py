"""Compare each deterministic job with its reference SQL or brute-force implementation."""

from importlib.resources import files

import pyarrow as pa
import pytest

from frota.jobs import JOBS
from tests.brute_force import files as csv_files
from tests.brute_force import matching, pages, price_service, privacy
from tests.support import assert_same_rows, run_reference_sql, submit_cases

JOBS_WITH_SQL = [
    name for name in JOBS if (files("frota.plans.sql") / f"{name}.sql").is_file()
]
BRUTE_FORCE_JOBS = {
    name: getattr(module, name)
    for module in (matching, price_service, pages, csv_files, privacy)
    for name in JOBS
    if hasattr(module, name)
}


@pytest.fixture(scope="module")
def results(request, scenarios):
    return submit_cases(
        request, lambda name, scenario: JOBS[name](*scenarios[scenario]).toArrow()
    )


def _column_types(table: pa.Table) -> list[tuple]:
    return [
        (f.name, "time" if pa.types.is_timestamp(f.type) else f.type)
        for f in table.schema
    ]


@pytest.mark.parametrize("scenario", ["usual", "odd"])
@pytest.mark.parametrize("name", BRUTE_FORCE_JOBS)
def test_job_matches_brute_force(results, scenarios, name, scenario):
    expected = list(BRUTE_FORCE_JOBS[name](scenarios[scenario].source))
    assert_same_rows(results[name, scenario].result(), expected)


@pytest.mark.parametrize("scenario", ["usual", "odd"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(results, scenarios, name, scenario):
    expected = run_reference_sql(scenarios[scenario].source, name)
    actual = results[name, scenario].result()
    assert _column_types(actual) == _column_types(expected)
    assert_same_rows(actual, expected)

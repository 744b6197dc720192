"""Cross-check every job that can be expressed in plain SQL against its reference query in DuckDB."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from starmill import crosscheck
from starmill.jobs import JOBS
from tests.support import DUCKDB_TYPES, assert_same_rows, connect

CROSSCHECKED_JOBS = [name for name in JOBS if name in crosscheck.list_statement_names()]


@pytest.fixture(scope="module")
def results(spark, source, request):
    """Run the selected jobs concurrently, since a single job leaves most cores idle."""

    def run_job(name):
        df = JOBS[name](spark, source)
        return df.dtypes, df.collect()

    selected = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(run_job, name)
            for name in CROSSCHECKED_JOBS
            if name in selected
        }


@pytest.mark.parametrize("name", CROSSCHECKED_JOBS)
def test_job_matches_reference_query(results, source, name):
    dtypes, rows = results[name].result()
    connection = connect(source)
    expected = connection.sql(crosscheck.build_statement(name))
    assert [(column, DUCKDB_TYPES[dtype]) for column, dtype in dtypes] == list(
        zip(expected.columns, map(str, expected.types), strict=True)
    )
    assert_same_rows(rows, expected.fetchall())

"""Tests that every job with a reference SQL statement exactly matches its DuckDB result."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from casecast.catalog import get_jobs
from casecast.statements import statement, load_sql_statements
from tests.support import assert_same_rows, run_named_statement

JOBS_WITH_SQL = [name for name in get_jobs() if name in load_sql_statements()]


@pytest.fixture(scope="module")
def results(spark, request):
    """Yield a future per selected test case. The jobs use few cores, so they run concurrently."""

    def run_job(name, data_dir):
        return get_jobs()[name](spark, data_dir).toArrow()

    selected_items = (
        item for item in request.session.items if "results" in item.fixturenames
    )
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in selected_items
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (name, tables): pool.submit(run_job, name, request.getfixturevalue(tables))
        for name, tables in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["awkward_dir", "small_dir", "empty_dir"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(results, request, name, tables):
    assert_same_rows(
        results[name, tables].result(),
        run_named_statement(request.getfixturevalue(tables), name),
    )


def test_every_sql_statement_is_used_by_a_job():
    combined_sql = "\n".join(map(statement, JOBS_WITH_SQL))
    assert [
        name for name in load_sql_statements() if f"{name} AS (" not in combined_sql
    ] == []

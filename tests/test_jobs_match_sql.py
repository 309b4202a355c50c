"""Compare every job that has a reference SQL query with that query's result in DuckDB."""

import pytest

from tallymill.cli import JOBS
from tests.support import assert_matches_sql, expected_sql_path

JOBS_WITH_EXPECTED_SQL = [
    name for name, job in JOBS.items() if expected_sql_path(job).exists()
]


@pytest.mark.parametrize("name", JOBS_WITH_EXPECTED_SQL)
def test_job_matches_expected_sql(spark, tables_dir, name):
    job = JOBS[name]
    n_rows = assert_matches_sql(
        job(spark, tables_dir),
        tables_dir,
        expected_sql_path(job).read_text(encoding="utf-8"),
    )
    assert n_rows > 0

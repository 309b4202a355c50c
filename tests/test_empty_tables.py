"""Check that every job that reads a directory of tables handles empty input."""

import inspect
import re

import pytest

from tallymill.cli import JOBS
from tests.support import assert_matches_sql, expected_sql_path, get_physical_plan


def needs_only_tables(job):
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ] == ["spark", "data_dir"]


@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if needs_only_tables(job)]
)
def test_job_handles_empty_tables(spark, empty_dir, name):
    result_df = JOBS[name](spark, empty_dir)
    sql_path = expected_sql_path(JOBS[name])
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython",
        get_physical_plan(result_df),
    )
    if sql_path.exists():
        assert_matches_sql(result_df, empty_dir, sql_path.read_text(encoding="utf-8"))
    else:
        assert result_df.toArrow().column_names == result_df.columns

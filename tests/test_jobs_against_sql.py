"""Tests that each job with a reference SQL statement returns the same columns and rows as that statement."""

import re

import pytest

from galley.sql import load_statement
from tests.comparing import assert_matches_sql, physical_plan, jobs_with_sql

JOBS = jobs_with_sql()
SQL_JOB_NAMES = sorted(JOBS)


@pytest.mark.parametrize("name", SQL_JOB_NAMES)
def test_job_matches_sql_on_sample_data(spark, data_dir, name):
    result = JOBS[name](spark, data_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", physical_plan(result)
    )
    assert_matches_sql(result, load_statement(name), data_dir)

"""Tests that every job runs on empty tables, as in a new deployment."""

import pytest

from galley.jobs import all_jobs
from tests.building import deliver

JOBS = all_jobs()

# Expected row counts for jobs that report table-level metrics and so return rows even for empty input.
FIXED_ROW_COUNTS = {
    "ingest_source_tables": 5,
    "expectation_report": 17,
    "orphan_keys": 7,
    "profile_orders": 1,
    "profile_reviews": 1,
}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory) -> str:
    return deliver(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("name", sorted(JOBS))
def test_every_job_handles_empty_input(spark, empty_dir, name):
    assert len(JOBS[name](spark, empty_dir).collect()) == FIXED_ROW_COUNTS.get(name, 0)

"""Check that each job with a DuckDB reference query returns exactly the same rows as that query."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from rosterlens.plans.registry import JOBS
from tests.support import assert_matches_sql

SQL_BY_JOB = {
    name: sql
    for name, job in JOBS.items()
    if find_spec(module := f"{job.__module__}_sql")
    and (sql := getattr(import_module(module), name.upper(), None))
}

# Together, these jobs cover every rule, scope, reader and stored table type.
END_TO_END_JOBS = [
    "all_findings",
    "audit_by_programme",
    "audit_from_responses",
    "full_audit_csv",
    "merge_course_responses",
    "room_clashes",
    "run_audit_requests",
    "shared_staff_groups",
    "stream_timetable_upsert",
    "workplace_tree_findings",
]


@pytest.mark.parametrize("name", SQL_BY_JOB)
def test_job_matches_sql_on_messy_tables(spark, messy_dir, name):
    assert_matches_sql(JOBS[name](spark, messy_dir), SQL_BY_JOB[name], messy_dir)


@pytest.mark.parametrize("name", END_TO_END_JOBS)
def test_job_matches_sql_on_realistic_tables(spark, small_dir, name):
    assert_matches_sql(JOBS[name](spark, small_dir), SQL_BY_JOB[name], small_dir)


@pytest.mark.parametrize(
    "name", [*END_TO_END_JOBS, "null_profile", "stream_pull_health"]
)
def test_job_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_matches_sql(JOBS[name](spark, empty_dir), SQL_BY_JOB[name], empty_dir)

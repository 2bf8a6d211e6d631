"""Every job runs end to end on the smallest sample folder and keeps a stable schema."""

from __future__ import annotations

import pytest

from stormlens.__main__ import available_jobs
from stormlens.plans.reference_sql import reference_sql_names

JOBS = sorted(available_jobs())
WITHOUT_SQL = sorted(set(JOBS) - set(reference_sql_names()))


@pytest.mark.parametrize("name", JOBS)
def test_job_runs(spark, sf0001, name):
    df = available_jobs()[name](spark, sf0001)
    rows = df.collect()
    assert all(len(r) == len(df.columns) for r in rows)
    assert len(set(df.columns)) == len(df.columns)


@pytest.mark.parametrize("name", WITHOUT_SQL)
def test_job_runs_on_odd_rows(spark, odd, name):
    df = available_jobs()[name](spark, odd)
    assert all(len(r) == len(df.columns) for r in df.collect())

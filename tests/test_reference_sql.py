"""Every analysis with reference SQL returns exactly the SQL's rows."""

from __future__ import annotations

import pytest

from stormlens import jobs
from stormlens.plans.reference_sql import reference_sql, reference_sql_names
from tests.compare import as_multiset, diff, duckdb_rows, same_rows

NAMES = reference_sql_names()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    job = getattr(jobs, name)
    got = as_multiset(job(spark, data_dir).collect())
    want = as_multiset(duckdb_rows(data_dir, reference_sql(name)))
    assert same_rows(got, want), diff(got, want)

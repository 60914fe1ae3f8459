"""Every job that has reference SQL returns the same rows as that SQL on DuckDB."""

from __future__ import annotations

import pytest

import oracle
from conftest import data_dir

JOBS = oracle.jobs_with_sql()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request):
    d = data_dir(request.param)
    return d, oracle.duck(d)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, tables, name):
    d, con = tables
    fn, sql = JOBS[name]
    assert oracle.compare(fn(spark, d), con, sql) is None


@pytest.mark.parametrize("name", ["person_tamper_repair",
                                  "person_history_violations", "audit_sessions",
                                  "person_change_apply"])
def test_matches_reference_sql_larger(spark, name):
    d = data_dir("sf0.01")
    fn, sql = JOBS[name]
    assert oracle.compare(fn(spark, d), oracle.duck(d), sql) is None

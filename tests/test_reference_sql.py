"""Every job that has reference SQL returns the same rows as DuckDB running
that SQL over the same tables: the regular small tables and the odd copy
with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from deskpulse.plans import jobs
from tests import sqlcheck

FOLDERS = ("sf0.001", "odd")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sqlcheck.sql_names())
def test_job_matches_reference_sql(spark, data_dir, folder, name):
    tables = os.path.join(data_dir, folder)
    if not os.path.isdir(tables):
        pytest.skip(f"no {folder} tables")
    sql_cols, sql_rows = sqlcheck.run_duckdb(sqlcheck.reference_sql(name), tables)
    df = getattr(jobs, name)(spark, tables)
    problem = sqlcheck.diff(df.columns, [tuple(r) for r in df.collect()], sql_cols, sql_rows)
    assert problem is None, problem

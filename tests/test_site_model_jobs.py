"""Every site_models job equals its DuckDB statement, on clean and odd tables."""

from __future__ import annotations

import pytest

from tests.compare import duckdb_rows, rows_of, same_rows
from treeshred import jobs
from treeshred.plans import sql as oracle

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", oracle.names())
def test_job_matches_oracle(spark, scale, name):
    from tests.conftest import data_dir

    folder = data_dir(scale)
    got = rows_of(getattr(jobs, name)(spark, folder))
    want = duckdb_rows(oracle.load(name), folder)
    problem = same_rows(got, want)
    assert problem is None, f"{name} at {scale}: {problem}"

"""Every job with an exact SQL statement returns the same rows as DuckDB, on clean and on odd feeds."""

from __future__ import annotations

import pytest

from roadlake import jobs
from roadlake.oracle import compose, oracle_queries
from tests.compare import assert_same_rows, duck, rows_of_spark

NAMES = sorted(oracle_queries())


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("which", ["small_folder", "odd_folder"])
def test_job_matches_sql(spark, request, name, which):
    folder = request.getfixturevalue(which)
    df = getattr(jobs, name)(spark, folder)
    expected = duck(folder).execute(compose(name)).fetchall()
    cols = [d[0] for d in duck(folder).execute(compose(name)).description]
    assert df.columns == cols
    assert_same_rows(rows_of_spark(df), expected)

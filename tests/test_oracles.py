"""Every job against a DuckDB statement of its result, on the smallest feeds
and on the odd copy (nulls, repeated rows, repeated keys)."""

import os

import pytest

from eventide.compare import diff, duckdb_rows, spark_rows

from oracle_cases import CASES


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_oracle(spark, job, sql, scale):
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    result = spark_rows(job(spark, base))
    expected = duckdb_rows(base, sql)
    assert diff(result, expected) == ""

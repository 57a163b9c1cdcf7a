"""Every job with a reference SQL statement returns the same rows as DuckDB."""

import pytest

from ledgerspark import jobs
from ledgerspark.oracle import reference_sql
from tests.compare import compare, data_dir, duck

SQL = reference_sql()
CASES = {name: (getattr(jobs, name), sql) for name, sql in SQL.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, scale):
    job, sql = CASES[name]
    folder = data_dir(scale)
    problems = compare(job(spark, folder), duck(folder), sql, rel=1e-9, abs_=1e-6)
    assert not problems, "\n".join(problems)

"""Each analysis with reference SQL gives the same rows as the SQL run by DuckDB,
on the regular tables and on the small tables with nulls, repeated rows and keys."""

from __future__ import annotations

import os

import pytest

from marginwatch import jobs
from marginwatch.plans import sql as reference
from tests.compare import duckdb_result, mismatches
from tests.conftest import data_root

NAMES = reference.names()
# The data holds unparseable dates, on which a refresh fails by default.
LENIENT = {"refresh_tables": jobs.refresh_tables_lenient}


@pytest.mark.parametrize("data_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, name, data_set):
    data_dir = os.path.join(data_root(), data_set)
    result = LENIENT.get(name, getattr(jobs, name))(spark, data_dir)
    expected = duckdb_result(data_dir, reference.reference_sql(name))
    assert list(expected.columns) == result.columns
    got = [tuple(r) for r in result.collect()]
    want = [tuple(r) for r in expected.itertuples(index=False, name=None)]
    problems = mismatches(got, want)
    assert not problems, "\n".join(problems)

"""Each batch query equals its reference SQL run by DuckDB over the same tables."""

import pytest

from compare import assert_same
from stocklake.jobs import JOBS
from stocklake.plans import reference_sql

QUERIES = {name: JOBS[name] for name in reference_sql.names()}


def test_every_reference_has_a_job():
    assert set(reference_sql.names()) <= set(JOBS)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_reference_sql(spark, data_root, folder, name):
    path = str(data_root / folder)
    assert_same(QUERIES[name](spark, path), path, reference_sql.sql(name))

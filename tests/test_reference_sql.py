"""Each query that has reference SQL returns the same rows as that SQL at sf0.01."""

from __future__ import annotations

import pytest

from parcelspark import jobs, sql
from tests.conftest import assert_same, data_dir


@pytest.mark.parametrize("name", sql.available())
def test_query_matches_reference_sql(spark, duck, name):
    df = getattr(jobs, name)(spark, data_dir())
    assert_same(df, duck, sql.load(name))

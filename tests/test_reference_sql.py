"""Every analysis with reference SQL returns exactly the rows the SQL returns.

Run over the sf0.01 tables and over the small copy with odd rows (NULLs,
repeated rows, repeated keys).
"""

from __future__ import annotations

import pytest

from tests.helpers import assert_same_rows, duck_rows, spark_rows
from tillroll import jobs
from tillroll.plans import sql as reference_sql

NAMES = reference_sql.names()


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    assert_same_rows(spark_rows(df), duck_rows(sf001, reference_sql.text(name)))


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    df = getattr(jobs, name)(spark, odd)
    assert_same_rows(spark_rows(df), duck_rows(odd, reference_sql.text(name)))

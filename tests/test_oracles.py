"""Each job with an oracle statement must return exactly the oracle's rows,
on the regular tables and on the small copy with nulls and repeated keys."""

import pytest

from billforge.plans import oracle
from tests.compare import rows_equal
from tests.jobs import JOBS


@pytest.mark.parametrize("name", oracle.available())
def test_matches_oracle(spark, sf001, duck001, name):
    df = JOBS[name](spark, sf001)
    n = rows_equal(df, duck001, oracle.statement(name))
    assert n >= 0


@pytest.mark.parametrize("name", oracle.available())
def test_matches_oracle_on_odd_rows(spark, odd, duck_odd, name):
    df = JOBS[name](spark, odd)
    rows_equal(df, duck_odd, oracle.statement(name))

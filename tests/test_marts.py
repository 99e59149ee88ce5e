"""The marts agree with their SQL statements on the sf0.01 tables."""

from __future__ import annotations

import pytest

from ledgerlake.plans import reports
from ledgerlake.plans.sql import query_sql
from tests.compare import assert_same

MARTS = [
    "account_turnover",
    "opening_balance",
    "opening_balance_max_rate",
    "daily_balance",
    "trial_balance",
]


@pytest.mark.parametrize("name", MARTS)
def test_mart_matches_sql(spark, sf001, name):
    df = getattr(reports, name)(spark, sf001)
    assert_same(df, query_sql(name), sf001)

"""Physical plans stay on the JVM and never pair rows wholesale.

No Python UDF, no cartesian product or nested-loop join, and no window or
exchange that gathers all rows into a single partition.
"""

from __future__ import annotations

import pytest

from ledgerlake.plans import analytics, audit, dimensions, quality, reports
from ledgerlake.plans.ledger import Ledger
from ledgerlake.plans.marts import posting_legs
from ledgerlake.plans.statements import posting_days

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "SinglePartition")

VIEWS = [
    reports.account_turnover,
    reports.daily_balance,
    reports.daily_balance_reference_mode,
    reports.trial_balance,
    reports.trial_balance_all_months,
    reports.trial_balance_all_versions,
    analytics.ledger_daily_turnover,
    analytics.ledger_flow_matrix,
    analytics.account_activity_summary,
    analytics.top_accounts_by_turnover,
    analytics.previous_day_balance,
    analytics.approx_distinct_counterparties,
    analytics.posting_amount_quantiles,
    analytics.revaluation_difference,
    quality.posting_quarantine,
    quality.duplicate_postings,
    dimensions.posting_account_types,
    dimensions.rate_overlaps,
    dimensions.account_version_overlaps,
    audit.latest_log_entries,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("view", VIEWS, ids=lambda v: v.__name__)
def test_plan_has_no_forbidden_operator(spark, sf001, view):
    plan = _plan(view(spark, sf001))
    for op in FORBIDDEN:
        assert op not in plan, op


def test_turnover_aggregates_before_its_shuffle(spark, sf001):
    plan = reports.account_turnover(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    first_exchange = plan.rfind("Exchange hashpartitioning(on_date")
    assert first_exchange > 0
    assert "partial_sum" in plan[first_exchange:]


def test_balances_are_rolled_with_one_sort_after_their_shuffle(spark, sf001):
    plan = _plan(Ledger(spark, sf001).balance_spans)
    after_shuffle = plan[: plan.index("REPARTITION_BY_COL")]
    assert after_shuffle.count("Sort [") == 1
    assert "Aggregate" not in after_shuffle


def test_report_prunes_columns_and_days_at_the_scan(spark, sf001):
    plan = _plan(reports.trial_balance(spark, sf001))
    assert "ReadSchema: struct<oper_date:date,credit_account_rk:bigint,debet_account_rk:bigint" in plan
    assert "GreaterThanOrEqual(oper_date,2024-01-01), LessThanOrEqual(oper_date,2024-0" in plan
    assert "source_file" not in plan and "loaded_at" not in plan


def test_ranked_views_limit_rows_before_the_shuffle(spark, sf001):
    plan = _plan(analytics.top_accounts_by_turnover(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_ageing_sums_each_account_in_one_pass(spark, sf001):
    # A frame from a later row to the account's end is summed anew for every day.
    plan = _plan(analytics.balance_ageing(spark, sf001))
    assert "specifiedwindowframe(RowFrame, " in plan and "RowFrame, 1, unboundedfollowing" not in plan


@pytest.mark.parametrize("view", [reports.daily_balance, reports.daily_balance_reference_mode], ids=lambda v: v.__name__)
def test_balances_expand_to_days_after_the_last_sort(spark, sf001, view):
    assert _topmost(_plan(view(spark, sf001))) == "Generate"


def _topmost(plan: str) -> str:
    """The first of the operators that expand, sort or window rows, from the top."""
    return next(op for line in plan.splitlines() for op in ("Generate", "Sort", "Window") if f"{op} " in line)


def test_previous_balances_are_found_before_days_are_expanded(spark, sf001):
    assert _topmost(_plan(analytics.previous_day_balance(spark, sf001))) == "Generate"


@pytest.mark.parametrize("view", [analytics.ledger_daily_turnover, analytics.account_activity_summary], ids=lambda v: v.__name__)
def test_sums_are_not_kept_for_every_distinct_value(spark, sf001, view):
    assert "distinct " not in _plan(view(spark, sf001))


def test_statements_look_up_only_days_with_postings(spark, sf001):
    ledger = Ledger(spark, sf001)
    days, legs = posting_days(ledger), posting_legs(ledger.tables.postings)
    posted = legs.select("account_rk", "on_date").distinct().count()
    changes = ledger.tables.accounts.count() * 2  # a span may also start where a version does
    assert 0 < days.count() <= posted + changes < ledger.daily_balances.count()

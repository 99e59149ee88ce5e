"""Months closed one after another, and the changes that late postings make to published reports."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from ledgerlake.plans import closing, reports
from ledgerlake.plans.ledger import Ledger
from ledgerlake.sources import schemas
from ledgerlake.sources.tables import LedgerTables
from ledgerlake.sources.warehouse import Warehouse
from tests.small_ledger import OPEN_END, random_ledger, write_ledger

JAN, FEB, MAR = (dt.date(2024, m, 1) for m in (1, 2, 3))
AMOUNTS = ("balance_in_total", "turn_deb_total", "turn_cre_total", "balance_out_total")


def _posting(day: dt.date, credit: int, debit: int, amount: float, arrived: dt.datetime) -> tuple:
    return (day, credit, debit, amount, amount, "day.csv", arrived)


#: Worked out by hand: account 1 starts with 100, account 2 with 40.
WORKED = {
    "accounts": [
        (dt.date(2020, 1, 1), OPEN_END, 1, "11111643000000000001", "А", 1, "643"),
        (dt.date(2020, 1, 1), OPEN_END, 2, "22222643000000000002", "П", 1, "643"),
    ],
    "balances": [("31.12.2023", 1, 1, 100.0), ("31.12.2023", 2, 1, 40.0)],
    "rates": [(JAN, JAN, 2, 50.0, "840")],
    "ledger": [("А", "Chapter", 1, "Section", "Part", k // 100, "Group", k, f"Ledger {k}", "А", dt.date(2020, 1, 1), None) for k in (11111, 22222)],
    "postings": [
        _posting(dt.date(2024, 1, 10), 2, 1, 10.0, dt.datetime(2024, 1, 11)),
        _posting(dt.date(2024, 1, 20), 2, 1, 5.0, dt.datetime(2024, 2, 4, 23, 59, 59)),
        # Known one moment too late for January's close, and in February's.
        _posting(dt.date(2024, 1, 31), 2, 1, 1.0, dt.datetime(2024, 2, 5)),
        _posting(dt.date(2024, 2, 3), 1, 2, 7.0, dt.datetime(2024, 2, 4)),
    ],
}


@pytest.fixture(scope="module")
def worked(spark, tmp_path_factory):
    return write_ledger(spark, str(tmp_path_factory.mktemp("closing")), WORKED)


def _published(warehouse) -> list[tuple]:
    rows = warehouse.read(schemas.REPORT).select("from_date", "ledger_account", *AMOUNTS)
    return sorted((r[0], r[1], *map(int, r[2:])) for r in rows.collect())


def test_each_close_knows_what_had_arrived_and_changes_no_published_report(spark, worked):
    warehouse, tables = Warehouse.fresh(spark, "test-closing"), LedgerTables(spark, worked)
    closing.close_month(warehouse, tables, FEB)
    january = [(JAN, "11111", 100, 15, 0, 115), (JAN, "22222", 40, 0, 15, 55)]
    assert _published(warehouse) == january
    for _ in range(2):
        closing.close_month(warehouse, tables, MAR)
        closing.close_month(warehouse, tables, FEB)
        # February opens with the late posting of January.
        assert _published(warehouse) == january + [(FEB, "11111", 116, 0, 7, 109), (FEB, "22222", 56, 7, 0, 49)]
    endings = warehouse.read_log().where("log_message like 'close of % finished'")
    assert [r.log_level for r in endings.collect()] == ["SUCCESS"] * 2
    assert warehouse.read(schemas.POSTINGS).count() == 4


def test_restatements_of_the_worked_example(spark, worked):
    found = closing.report_restatements(spark, worked).collect()
    assert sorted((r[0], r[1], *map(int, r[2:])) for r in found) == [(JAN, "11111", 0, 1, 0, 1), (JAN, "22222", 0, 0, 1, 1)]


def test_postings_that_arrive_in_several_later_months_restate_the_last_report_once(spark, tmp_path):
    day = dt.date(2024, 12, 10)
    arrivals = (dt.datetime(2024, 12, 11), dt.datetime(2025, 1, 10), dt.datetime(2025, 2, 10), dt.datetime(2025, 4, 10))
    postings = [_posting(day, 2, 1, 10.0 ** k, arrived) for k, arrived in enumerate(arrivals)]
    folder = write_ledger(spark, str(tmp_path), WORKED | {"postings": postings})
    found = closing.report_restatements(spark, folder).collect()
    december = dt.date(2024, 12, 1)
    assert sorted((r[0], r[1], *map(int, r[2:])) for r in found) == [(december, "11111", 0, 1110, 0, 1110), (december, "22222", 0, 0, 1110, 1110)]


def test_restatements_are_the_current_reports_less_the_published_ones(spark, tmp_path):
    data, draw = random_ledger(21, days=130, n_accounts=8), random.Random(3)
    # Made up for the test: one posting in four arrives up to 100 days late.
    data["postings"] = [
        (*p[:6], p[6] + dt.timedelta(days=draw.choice([0, 0, 0, draw.randrange(100)]))) for p in data["postings"]
    ]
    folder = write_ledger(spark, str(tmp_path), data)
    now = {(r.from_date, r.ledger_account): r for r in reports.trial_balance_all_months(spark, folder).collect()}
    want = {}
    for report_date in Ledger(spark, folder).params.month_report_dates():
        known = Ledger(spark, folder)
        postings = known.tables.postings.where(F.col("loaded_at") < F.lit(f"{report_date.replace(day=5)}").cast("timestamp_ntz"))
        for r in _report_of(known, postings, report_date):
            change = tuple(now[r.from_date, r.ledger_account][c] - r[c] for c in AMOUNTS)
            if any(change):
                want[r.from_date, r.ledger_account] = change
    got = {(r[0], r[1]): tuple(r[2:]) for r in closing.report_restatements(spark, folder).collect()}
    assert got == want and len({month for month, _ in got}) > 3


def _report_of(ledger: Ledger, postings, report_date: dt.date) -> list:
    """The report as if ``postings`` were all there are, built from nothing."""
    from ledgerlake.plans import marts

    t, p = ledger.tables, ledger.params
    turnover = marts.turnover_mart(postings, t.balances, t.rates)
    opening = marts.opening_balances(t.balances, t.rates, p.opening_date)
    daily = marts.roll_daily_balances(turnover, opening, t.accounts, p.period_start, report_date - dt.timedelta(days=1))
    return marts.build_trial_balance(daily, turnover, t.accounts, t.ledger, [report_date]).collect()

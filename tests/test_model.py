"""The marts agree with a day-by-day Decimal model on small made-up ledgers."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlake.plans import marts
from ledgerlake.plans.params import LedgerParams
from ledgerlake.plans.ledger import Ledger
from tests import ledger_model
from tests.small_ledger import random_ledger, write_ledger


@pytest.fixture(scope="module", params=[1, 2, 3])
def ledger(request, spark, tmp_path_factory):
    data = random_ledger(request.param)
    folder = write_ledger(spark, str(tmp_path_factory.mktemp(f"ledger{request.param}")), data)
    params = LedgerParams(
        opening_date=data["opening_day"], period_start=data["lo"], period_end=data["hi"], report_date=data["hi"]
    )
    return data, Ledger(spark, folder, params)


def test_turnover_matches_model(ledger):
    data, led = ledger
    expected = ledger_model.turnover(data["postings"], data["balances"], data["rates"])
    got = {(r.on_date, r.account_rk): (r.credit_amount, r.credit_amount_rub, r.debet_amount, r.debet_amount_rub)
           for r in led.turnover.collect()}
    assert got == expected


def test_opening_matches_model(ledger):
    data, led = ledger
    expected = ledger_model.opening(data["balances"], data["rates"], data["opening_day"])
    got = {r.account_rk: (r.balance_out, r.balance_out_rub) for r in led.opening.collect()}
    assert got == expected


def test_daily_balances_match_model(ledger):
    data, led = ledger
    expected = ledger_model.daily_balances(
        data["postings"], data["balances"], data["accounts"], data["rates"], data["opening_day"], data["lo"], data["hi"]
    )
    rows = led.daily_balances.collect()
    got = {(r.on_date, r.account_rk): (r.balance_out, r.balance_out_rub) for r in rows}
    assert len(rows) == len(got)
    assert got == expected


def test_two_halves_equal_one_roll(ledger):
    data, led = ledger
    mid = data["lo"] + (data["hi"] - data["lo"]) / 2
    first = marts.roll_daily_balances(led.turnover, led.opening, led.tables.accounts, data["lo"], mid)
    start = first.groupBy("account_rk").agg(
        F.max_by(F.struct("on_date", "balance_out", "balance_out_rub"), "on_date").alias("r")
    ).select("r.on_date", "account_rk", "r.balance_out", "r.balance_out_rub")
    second = marts.roll_daily_balances(
        led.turnover, start, led.tables.accounts, mid + dt.timedelta(days=1), data["hi"]
    ).where(F.col("on_date") > F.lit(mid))
    combined = first.unionByName(second)
    assert sorted(map(tuple, combined.collect())) == sorted(map(tuple, led.daily_balances.collect()))


def test_unknown_type_fails(spark, tmp_path):
    data = random_ledger(7)
    data["accounts"] = [(*a[:4], "A" if i == 0 else a[4], *a[5:]) for i, a in enumerate(data["accounts"])]
    folder = write_ledger(spark, str(tmp_path), data)
    params = LedgerParams(
        opening_date=data["opening_day"], period_start=data["lo"], period_end=data["hi"], report_date=data["hi"]
    )
    with pytest.raises(Exception, match="unknown account type"):
        Ledger(spark, folder, params).daily_balances.collect()

"""Every mart on a small made-up ledger whose results were worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlake.plans import analytics, reports
from tests.small_ledger import OPEN_END, write_ledger

OPENING, JAN_9, JAN_20, JAN_31 = dt.date(2023, 12, 31), dt.date(2024, 1, 9), dt.date(2024, 1, 20), dt.date(2024, 1, 31)
START = dt.date(2020, 1, 1)


def _chart(*ledgers: int) -> list[tuple]:
    return [("А", "Chapter", 1, "Section", "Part", k // 100, "Group", k, f"Ledger {k}", "А", START, None) for k in ledgers]


LEDGER = {
    "accounts": [
        (START, OPEN_END, 1, "11111643000000000001", "А", 1, "643"),
        (START, OPEN_END, 2, "22222840000000000002", "П", 2, "840"),
        (START, OPEN_END, 3, "22222810000000000003", "П", 1, "810"),
    ],
    "balances": [("31.12.2023", 1, 1, 1000.0), ("31.12.2023", 2, 2, 10.0), ("2023-12-31", 3, 1, 70.0)],
    "rates": [
        (OPENING, dt.date(2024, 1, 8), 2, 50.0, "840"),
        (JAN_9, dt.date(2024, 1, 15), 2, 60.0, "840"),
        (dt.date(2024, 1, 16), JAN_31, 2, 65.0, "840"),
    ],
    "postings": [
        (day, credit, debit, credited, debited, "day.csv", dt.datetime(2024, 2, 1))
        for day, credit, debit, credited, debited in (
            (JAN_9, 2, 1, 2.0, 120.0),
            (JAN_9, 2, 1, 1.0, 60.0),
            (JAN_20, 1, 2, 65.0, 1.0),
        )
    ],
    "ledger": _chart(11111, 22222, 33333),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_ledger(spark, str(tmp_path_factory.mktemp("worked")), LEDGER)


def _rows(df) -> list[tuple]:
    return sorted(tuple(int(v) if isinstance(v, Decimal) and v == int(v) else v for v in r) for r in df.collect())


def test_turnover(spark, folder):
    turnover = reports.account_turnover(spark, folder).select(
        "on_date", "account_rk", "credit_amount", "credit_amount_rub", "debet_amount", "debet_amount_rub"
    )
    assert _rows(turnover) == [
        (JAN_9, 1, 0, 0, 180, 180),
        (JAN_9, 2, 3, 180, 0, 0),
        (JAN_20, 1, 65, 65, 0, 0),
        (JAN_20, 2, 0, 0, 1, 65),
    ]


def _on(balances, *days):
    return _rows(balances.where(F.col("on_date").isin(*days)).select("account_rk", "on_date", "balance_out", "balance_out_rub"))


def test_daily_balances(spark, folder):
    assert _on(reports.daily_balance(spark, folder), OPENING, JAN_9, JAN_31) == [
        (1, OPENING, 1000, 1000),
        (1, JAN_9, 1180, 1180),
        (1, JAN_31, 1115, 1115),
        (2, OPENING, 10, 500),
        (2, JAN_9, 13, 680),
        (2, JAN_31, 12, 615),
        (3, OPENING, 70, 70),
        (3, JAN_9, 70, 70),
        (3, JAN_31, 70, 70),
    ]


def test_legacy_rules(spark, folder):
    legacy = _on(reports.daily_balance_reference_mode(spark, folder), JAN_31)
    assert legacy == [(1, JAN_31, 6580, 6580), (2, JAN_31, 103, 6080), (3, JAN_31, 0, 0)]
    highest = reports.opening_balance_max_rate(spark, folder).select("account_rk", "balance_out_rub")
    assert _rows(highest) == [(1, 1000), (2, 650), (3, 70)]


def test_trial_balance(spark, folder):
    amounts = [f"{m}_{s}" for m in ("balance_in", "turn_deb", "turn_cre", "balance_out") for s in ("rub", "val", "total")]
    expected = [
        ("11111", "А", 1000, 0, 1000, 180, 0, 180, 65, 0, 65, 1115, 0, 1115),
        ("22222", "П", 70, 500, 570, 0, 65, 65, 0, 180, 180, 70, 615, 685),
        ("33333", "N", *[0] * 12),
    ]
    columns = ["ledger_account", "characteristic", *amounts]
    assert _rows(reports.trial_balance(spark, folder).select(columns)) == expected
    months = reports.trial_balance_all_months(spark, folder)
    assert _rows(months.where(F.col("to_date") == F.lit(JAN_31)).select(columns)) == expected
    february = months.where(F.month("to_date") == 2).select("ledger_account", "balance_in_total", "balance_out_total")
    assert _rows(february) == [("11111", 1115, 1115), ("22222", 685, 685), ("33333", 0, 0)]


def test_reconciliation_shows_ledgers_the_chart_lacks(spark, tmp_path):
    folder = write_ledger(spark, str(tmp_path), LEDGER | {"ledger": _chart(22222, 33333)})
    found = analytics.balance_ledger_reconciliation(spark, folder)
    rows = sorted(map(tuple, found.where(F.col("on_date") == F.lit(JAN_31)).drop("on_date").collect()))
    assert rows == [
        ("11111", 1, 1115, None, 1115, False),
        ("22222", 2, 685, 685, 0, True),
        ("33333", 0, 0, 0, 0, True),
    ]


def test_two_counterparties_that_a_sketch_confuses_count_as_two(spark, tmp_path):
    sketches = spark.range(40_000).groupBy("id").agg(F.hll_sketch_agg("id", 14).alias("sketch"))
    alike = sketches.groupBy("sketch").agg(F.sort_array(F.collect_list("id")).alias("ids")).where(F.size("ids") > 1).first()
    postings = [(JAN_9, k, 1, 5.0, 5.0, "f", None) for k in alike.ids]
    folder = write_ledger(spark, str(tmp_path), LEDGER | {"postings": postings})
    found = analytics.approx_distinct_counterparties(spark, folder).collect()
    assert [tuple(r) for r in found] == [(1, float(len(alike.ids)), len(alike.ids))]

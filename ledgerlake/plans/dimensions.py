"""Dimension views: rates by day, account versions as of a date, the chart.

Every function takes ``(spark, root)``, where ``root`` is a folder holding one
``<table>.parquet`` per raw table, and returns a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import accounts as acct
from ledgerlake.operators import ledger as chart
from ledgerlake.operators import rates
from ledgerlake.plans.params import DEFAULT_PARAMS
from ledgerlake.sources.tables import LedgerTables

# Date on which the account dimension is shown as of.
ACCOUNTS_AS_OF = dt.date(2024, 6, 30)
# Date on which the chart of accounts is shown as of.
CHART_AS_OF = dt.date(2024, 12, 31)


def daily_rate_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Every currency of the rate extract on every day of the year, with its rate or 1."""
    p = DEFAULT_PARAMS
    return rates.daily_rate_grid(LedgerTables(spark, root).rates, p.period_start, p.period_end)


def snapshot_currency_rates(spark: SparkSession, root: str) -> DataFrame:
    """Distinct rate rows of the currencies some balance snapshot row records."""
    t = LedgerTables(spark, root)
    used = t.balances.where(F.col("currency_rk").isNotNull()).select("currency_rk").distinct()
    return (
        t.rates.select("data_actual_date", "data_actual_end_date", "currency_rk", "reduced_cource", "code_iso_num")
        .distinct()
        .join(used, "currency_rk", "left_semi")
        .select("data_actual_date", "data_actual_end_date", "currency_rk", "reduced_cource", "code_iso_num")
    )


def accounts_valid_on(spark: SparkSession, root: str) -> DataFrame:
    """The version of each account valid on the as-of date."""
    return acct.versions_valid_on(LedgerTables(spark, root).accounts, ACCOUNTS_AS_OF)


def account_day_spine(spark: SparkSession, root: str) -> DataFrame:
    """Every account-day of the year covered by a version, with that day's type and currency code."""
    p = DEFAULT_PARAMS
    return acct.account_day_spine(
        LedgerTables(spark, root).accounts, p.period_start, p.period_end, columns=("char_type", "currency_code")
    )


def latest_account_version(spark: SparkSession, root: str) -> DataFrame:
    """The newest version of every account."""
    return acct.latest_version(LedgerTables(spark, root).accounts)


def posting_account_types(spark: SparkSession, root: str) -> DataFrame:
    """Each posting with the type of its debit and credit accounts valid on the posting date."""
    t = LedgerTables(spark, root)
    postings = t.postings.select("oper_date", "debet_account_rk", "credit_account_rk")
    typed = acct.with_day_attributes(
        postings, t.accounts, ("char_type",), {"debet_account_rk": "debet_", "credit_account_rk": "credit_"}
    )
    return typed.select("oper_date", "debet_account_rk", "credit_account_rk", "debet_char_type", "credit_char_type")


def account_ledger_map(spark: SparkSession, root: str) -> DataFrame:
    """Every account version with its ledger account, chapter and ledger name."""
    t = LedgerTables(spark, root)
    return chart.account_ledger_map(t.accounts, t.ledger)


def ledger_characteristic(spark: SparkSession, root: str) -> DataFrame:
    """Each ledger account's shared account type, or N when mixed or absent."""
    t = LedgerTables(spark, root)
    return chart.ledger_characteristic(t.accounts, t.ledger)


def ledger_chart_as_of(spark: SparkSession, root: str) -> DataFrame:
    """The chart of accounts valid on the as-of date, one version per ledger account."""
    return chart.chart_as_of(LedgerTables(spark, root).ledger, CHART_AS_OF)


def rate_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of overlapping rate intervals of one currency."""
    return rates.rate_interval_overlaps(LedgerTables(spark, root).rates)


def account_version_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of overlapping versions of one account."""
    return acct.version_overlaps(LedgerTables(spark, root).accounts)

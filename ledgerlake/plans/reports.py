"""Ledger marts and reports as functions of ``(spark, tables_root)``.

``tables_root`` is a folder holding one ``<table>.parquet`` per raw table.
Each function returns a lazy DataFrame over the whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.plans.ledger import Ledger


def account_turnover(spark: SparkSession, root: str) -> DataFrame:
    """Daily debit and credit turnover per account, in account currency and roubles."""
    return Ledger(spark, root).turnover


def opening_balance(spark: SparkSession, root: str) -> DataFrame:
    """The opening snapshot converted to roubles at the rate of the opening date."""
    return Ledger(spark, root).opening


def opening_balance_max_rate(spark: SparkSession, root: str) -> DataFrame:
    """Opening balances at the highest rate ever recorded for the account's currencies."""
    return Ledger(spark, root).opening_max_rate


def daily_balance(spark: SparkSession, root: str) -> DataFrame:
    """Closing balance of every valid account on every day of the year, with the opening rows."""
    return Ledger(spark, root).daily_balances


def daily_balance_reference_mode(spark: SparkSession, root: str) -> DataFrame:
    """Daily balances under the legacy rule of one turnover row applied every day."""
    return Ledger(spark, root).legacy_balances


def trial_balance(spark: SparkSession, root: str) -> DataFrame:
    """The monthly trial balance of the report month."""
    return Ledger(spark, root).trial_balance()


def trial_balance_all_months(spark: SparkSession, root: str) -> DataFrame:
    """The trial balance of every month of the year, in one plan."""
    ledger = Ledger(spark, root)
    return ledger.trial_balance(ledger.params.month_report_dates())


def trial_balance_all_versions(spark: SparkSession, root: str) -> DataFrame:
    """The legacy trial balance that counts every account and ledger version."""
    return Ledger(spark, root).trial_balance(all_versions=True)

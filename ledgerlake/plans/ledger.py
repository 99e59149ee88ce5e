"""One object that composes the marts over a folder of ledger tables."""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.functions.dates import reporting_period
from ledgerlake.plans import marts
from ledgerlake.plans.params import DEFAULT_PARAMS, LedgerParams
from ledgerlake.sources.tables import LedgerTables


class Ledger:
    """Lazily built marts of one set of ledger tables.

    Every property is a lazy DataFrame; nothing runs until an action.  The
    properties build on each other, so a report that needs turnover and
    balances plans the turnover once and Spark reuses the exchange.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        params: LedgerParams = DEFAULT_PARAMS,
        tables=None,
    ):
        """Marts over the raw tables of folder ``root``, or over ``tables``.

        ``tables`` is any object with ``postings``, ``balances``,
        ``accounts``, ``rates`` and ``ledger`` DataFrames, such as the detail
        layer of a warehouse.
        """
        self.spark = spark
        self.params = params
        self.tables = tables if tables is not None else LedgerTables(spark, root)

    @cached_property
    def turnover(self) -> DataFrame:
        t = self.tables
        return marts.turnover_mart(t.postings, t.balances, t.rates)

    @cached_property
    def opening(self) -> DataFrame:
        t = self.tables
        return marts.opening_balances(t.balances, t.rates, self.params.opening_date)

    @cached_property
    def opening_max_rate(self) -> DataFrame:
        t = self.tables
        return marts.opening_balances_max_rate(t.balances, t.rates, self.params.opening_date)

    @cached_property
    def balance_spans(self) -> DataFrame:
        p = self.params
        return marts.balance_spans(self.turnover, self.opening, self.tables.accounts, p.period_start, p.period_end)

    @cached_property
    def daily_balances(self) -> DataFrame:
        p = self.params
        return marts.roll_daily_balances(
            self.turnover, self.opening, self.tables.accounts, p.period_start, p.period_end
        )

    @cached_property
    def legacy_balances(self) -> DataFrame:
        p = self.params
        return marts.roll_legacy_balances(
            self.turnover, self.opening, self.tables.accounts, p.period_start, p.period_end
        )

    def balances_through(self, last_day: dt.date) -> DataFrame:
        """Daily balances from the period start up to ``last_day`` only.

        A balance depends only on earlier days, so a report of an early month
        need not roll the rest of the year.
        """
        p = self.params
        if last_day >= p.period_end:
            return self.daily_balances
        return marts.roll_daily_balances(
            self.turnover, self.opening, self.tables.accounts, p.period_start, max(last_day, p.period_start)
        )

    def trial_balance(self, report_dates: list[dt.date] | None = None, all_versions: bool = False) -> DataFrame:
        dates = report_dates or [self.params.report_date]
        last_day = max(reporting_period(d)[1] for d in dates)
        return marts.build_trial_balance(
            self.balances_through(last_day), self.turnover, self.tables.accounts, self.tables.ledger, dates, all_versions
        )

"""Reporting parameters of a ledger year."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from ledgerlake.functions.dates import reporting_period


@dataclass(frozen=True)
class LedgerParams:
    """Dates that drive the marts.

    ``opening_date`` is the snapshot the balances roll forward from; it must
    be the day before ``period_start``.  ``report_date`` is any day of the
    month after the reported month.
    """

    opening_date: dt.date = dt.date(2023, 12, 31)
    period_start: dt.date = dt.date(2024, 1, 1)
    period_end: dt.date = dt.date(2024, 12, 31)
    report_date: dt.date = dt.date(2024, 2, 1)

    def __post_init__(self):
        if self.opening_date >= self.period_start:
            raise ValueError("opening_date must precede period_start")
        if self.period_start > self.period_end:
            raise ValueError("period_start must not be after period_end")

    @property
    def report_period(self) -> tuple[dt.date, dt.date]:
        return reporting_period(self.report_date)

    def month_report_dates(self) -> list[dt.date]:
        """Report dates of every month of the period: the first of the next month."""
        out = []
        y, m = self.period_start.year, self.period_start.month
        while dt.date(y, m, 1) <= self.period_end:
            y, m = (y + 1, 1) if m == 12 else (y, m + 1)
            out.append(dt.date(y, m, 1))
        return out


DEFAULT_PARAMS = LedgerParams()

"""Date parsing and calendar arithmetic."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text formats accepted for snapshot dates: day-first with dots, and ISO with
# or without zero padding.
SNAPSHOT_DATE_FORMATS = ("dd.MM.yyyy", "yyyy-M-d")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date_text(c: Column | str, formats=SNAPSHOT_DATE_FORMATS) -> Column:
    """Parse text in the first matching format; NULL when none matches.

    ``to_date`` with a dotted pattern must see the whole value, so a trimmed
    copy of the text is tried against each format in turn.
    """
    text = F.trim(_col(c).cast("string"))
    return F.coalesce(*[F.try_to_date(text, fmt) for fmt in formats])


def month_start(c: Column | str) -> Column:
    return F.trunc(_col(c), "month")


def reporting_period(report_date: dt.date) -> tuple[dt.date, dt.date]:
    """First and last day of the month before ``report_date``."""
    first_of_this = report_date.replace(day=1)
    to_date = first_of_this - dt.timedelta(days=1)
    return to_date.replace(day=1), to_date


def days_between(later: Column | str, earlier: Column | str) -> Column:
    return F.datediff(_col(later), _col(earlier))


def clipped_days(start: Column | str, end: Column | str, lo: dt.date, hi: dt.date) -> Column:
    """Array of the days of ``[start, end]`` that fall inside ``[lo, hi]``.

    Rows whose interval misses the window, or has a NULL bound, get an empty
    array, so ``explode`` drops them (``sequence`` would count backwards).
    """
    s = F.greatest(_col(start), F.lit(lo))
    e = F.least(_col(end), F.lit(hi))
    return F.when(s <= e, F.sequence(s, e)).otherwise(F.array().cast("array<date>"))

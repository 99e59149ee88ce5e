"""Closing months one after another, and what late postings do to closed months.

A month is closed on the fifth of the next one with the postings that have
arrived by then.  A close continues from the stored marts: postings that
arrived since the last close are added, turnover is summed again from the
earliest day they touch, and balances roll on from the day before it.  A
report is never changed once it is published; ``restatements`` tells which
published reports later postings have made wrong.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions import MONEY, convert, reporting_period, signed_movement, zero
from ledgerlake.operators.accounts import with_day_attributes
from ledgerlake.operators.ledger import ledger_text
from ledgerlake.operators.rates import account_currencies, rate_calendar
from ledgerlake.plans import jobs, marts
from ledgerlake.plans.params import DEFAULT_PARAMS, LedgerParams
from ledgerlake.sources import schemas
from ledgerlake.sources.tables import LedgerTables
from ledgerlake.sources.warehouse import Warehouse

#: Day of the next month, at midnight, on which a month is closed.
CLOSING_DAY = 5
PUBLISHED_COLUMNS = (
    "from_date",
    "to_date",
    "chapter",
    "ledger_account",
    "characteristic",
    "balance_in_total",
    "turn_deb_total",
    "turn_cre_total",
    "balance_out_total",
)


def _moment(report_date: dt.date) -> Column:
    """When the month before ``report_date`` is closed."""
    return F.lit(f"{report_date.replace(day=CLOSING_DAY)} 00:00:00").cast("timestamp_ntz")


def _next_month(day: dt.date) -> dt.date:
    return (day.replace(day=1) + dt.timedelta(days=32)).replace(day=1)


def close_month(warehouse: Warehouse, tables, report_date: dt.date, params: LedgerParams = DEFAULT_PARAMS) -> DataFrame:
    """Close the month before ``report_date`` and return its published report.

    ``tables`` holds everything delivered so far; only postings that arrived
    before the month's closing moment count.  Published reports mark how far
    earlier closes got, so a close that failed halfway is simply repeated, and
    repeating a finished one changes nothing.  All published periods are
    exported to one file, and the last log row holds the close's status.
    """
    first, last = reporting_period(report_date)
    published = warehouse.read(schemas.REPORT, first, first)
    if not published.isEmpty():
        return published
    with warehouse.run(jobs.MARTS_LAYER, f"close of {first:%Y-%m}"):
        arrived = F.col("loaded_at") < _moment(report_date)
        earlier = warehouse.read(schemas.REPORT).agg(F.max("from_date")).first()[0]
        if earlier is not None:
            arrived &= F.col("loaded_at") >= _moment(_next_month(earlier))
        new = tables.postings.where(arrived)
        start, end = new.agg(F.min("oper_date"), F.max("oper_date")).first()
        if start is not None:
            _add_postings(warehouse, new)
            turnover = marts.turnover_mart(warehouse.read(schemas.POSTINGS, start, end), tables.balances, tables.rates, start, end)
            warehouse.replace_range(schemas.TURNOVER_MART, turnover, start, end)
        unrolled = warehouse.read(schemas.BALANCE_MART).where(F.col("on_date") >= F.lit(params.period_start)).isEmpty()
        lo = params.period_start if unrolled else max(params.period_start, min(first, start or first))
        jobs.backfill_balance(warehouse, tables, warehouse.read(schemas.TURNOVER_MART, lo, last), lo, last)
        day_before = first - dt.timedelta(days=1)
        report = marts.build_trial_balance(
            warehouse.read(schemas.BALANCE_MART, day_before, last),
            warehouse.read(schemas.TURNOVER_MART, first, last),
            tables.accounts,
            tables.ledger,
            [report_date],
        )
        jobs.store_report(warehouse, report, [(first, last)])
        jobs.export_report(warehouse, warehouse.scratch_path(f"reports_{report_date}_{uuid.uuid4().hex[:8]}.csv"))
    return warehouse.read(schemas.REPORT, first, first)


def _add_postings(warehouse: Warehouse, new: DataFrame) -> None:
    """Store the postings that a close which failed later has not stored already."""
    known = warehouse.read(schemas.POSTINGS).agg(F.max("loaded_at").cast("string")).first()[0]
    if known is not None:
        new = new.where(F.col("loaded_at") > F.lit(known).cast("timestamp_ntz"))
    warehouse.append(schemas.POSTINGS, new)


def month_close_cycle(spark: SparkSession, root: str, params: LedgerParams = DEFAULT_PARAMS) -> DataFrame:
    """Every report of the year as it was published at its month's close."""
    warehouse = Warehouse.fresh(spark, "month-closes")
    tables = LedgerTables(spark, root)
    for report_date in params.month_report_dates():
        close_month(warehouse, tables, report_date, params)
    return warehouse.read(schemas.REPORT).select(*PUBLISHED_COLUMNS)


# --------------------------------------------------------------------------- restatements


def _late_changes(tables, params: LedgerParams) -> DataFrame:
    """By how much late postings change an account-day's turnover since each close that missed them.

    Columns: account_rk, on_date, close (first day of the month closed) and
    the changes ``debit`` and ``credit`` in roubles.  Only account-days with
    late postings are left after the first aggregate.
    """
    month = F.to_date(F.trunc("on_date", "month"))
    known_from = F.to_date(F.trunc(F.to_date(F.col("loaded_at") - F.expr(f"INTERVAL {CLOSING_DAY - 1} DAYS")), "month"))
    postings = tables.postings.where(F.col("oper_date").between(F.lit(params.period_start), F.lit(params.period_end)))
    # A posting is known from the first close after it arrived, and no earlier than its own month's.
    legs = marts.posting_legs(postings, keep=("loaded_at",)).withColumn("known", F.greatest(known_from, month))
    sums = legs.groupBy("on_date", "account_rk", "known").agg(
        F.sum("credit").cast(MONEY).alias("credit"), F.sum("debit").cast(MONEY).alias("debit")
    )
    account_day = Window.partitionBy("on_date", "account_rk")
    so_far = account_day.orderBy("known").rowsBetween(Window.unboundedPreceding, -1)
    before = account_day.orderBy("known")

    def total(side: str, window) -> Column:
        return F.coalesce(F.sum(side).over(window), zero()).cast(MONEY)

    steps = sums.select(
        "on_date",
        "account_rk",
        "known",
        F.coalesce(F.lag("known").over(before), month).alias("since"),
        *[total(side, so_far).alias(f"{side}_then") for side in ("credit", "debit")],
        *[total(side, account_day).alias(f"{side}_now") for side in ("credit", "debit")],
    ).where("known > since")
    # Closes from ``since`` until the one before ``known`` saw the sums without this step and later ones; none
    # did if ``since`` comes after the last month.
    last_month = F.lit(params.period_end.replace(day=1))
    closes = F.sequence("since", F.least(F.add_months("known", -1), last_month), F.expr("INTERVAL 1 MONTH"))
    missed = F.explode(F.when(F.col("since") <= last_month, closes))
    currencies, by_day = account_currencies(tables.balances, rate_calendar(tables.rates, params.period_start, params.period_end))
    priced = steps.join(currencies, "account_rk", "left").join(by_day, ["currencies", "on_date"], "left")

    def change(side: str) -> Column:
        def booked(state: str) -> Column:
            positive = (F.col(f"credit_{state}") > 0) | (F.col(f"debit_{state}") > 0)
            return F.when(positive, convert(f"{side}_{state}", "rate")).otherwise(zero())

        return (booked("now") - booked("then")).cast(MONEY).alias(side)

    return priced.select("account_rk", "on_date", change("debit"), change("credit"), missed.alias("close"))


def restatements(tables, params: LedgerParams = DEFAULT_PARAMS) -> DataFrame:
    """How much each published report row would change if its month were closed again with all postings.

    Only the differences that late postings make are rolled forward: those
    before a month change its opening balance, those up to its end its closing
    balance, where the account has a balance on that day.
    """
    changes = _late_changes(tables, params)
    typed = with_day_attributes(changes, tables.accounts, ("char_type",), {"account_rk": ""}, date_col="on_date")
    moved = F.when(F.col("char_type").isNull(), zero()).otherwise(signed_movement("char_type", "debit", "credit"))
    own_month = F.to_date(F.trunc("on_date", "month")) == F.col("close")

    def total(value: Column, name: str) -> Column:
        return F.coalesce(F.sum(value), zero()).cast(MONEY).alias(name)

    per_account = typed.groupBy("account_rk", F.col("close").alias("from_date")).agg(
        total(F.when(~own_month, moved), "balance_in"),
        total(F.when(own_month, F.col("debit")), "turn_deb"),
        total(F.when(own_month, F.col("credit")), "turn_cre"),
        total(moved, "balance_out"),
    )
    for balance, day in (("balance_in", F.date_sub("from_date", 1)), ("balance_out", F.last_day("from_date"))):
        dated = with_day_attributes(
            per_account.withColumn("_day", day), tables.accounts, ("char_type",), {"account_rk": "_"}, date_col="_day"
        )
        present = F.when(F.col("_char_type").isNotNull(), F.col(balance)).otherwise(zero())
        per_account = dated.withColumn(balance, present).drop("_day", "_char_type")
    periods = [reporting_period(d) for d in params.month_report_dates()]
    placed = per_account.join(marts.account_placement(tables.accounts, periods, False), ["account_rk", "from_date"])
    chart = tables.ledger.select(ledger_text().alias("ledger_account"))
    measures = ("balance_in", "turn_deb", "turn_cre", "balance_out")
    changed = placed.join(chart, "ledger_account", "left_semi").groupBy("from_date", "ledger_account").agg(
        *[F.sum(m).cast(MONEY).alias(f"{m}_change") for m in measures]
    )
    return changed.where(reduce(Column.__or__, [F.col(f"{m}_change") != 0 for m in measures]))


def report_restatements(spark: SparkSession, root: str) -> DataFrame:
    """The published reports of the year that late postings have made wrong, by month and ledger account."""
    return restatements(LedgerTables(spark, root))

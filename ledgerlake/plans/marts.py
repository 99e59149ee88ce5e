"""The ledger marts as pure DataFrame functions.

* turnover: daily debit and credit sums per account, converted to roubles;
* opening balances: the snapshot converted to roubles;
* daily balances: every valid account on every day, rolled forward;
* trial balance: per ledger account and month, split local/foreign/total.

Each mart handles a whole date range in one plan; there is no loop over days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ledgerlake.functions import (
    MONEY,
    zero,
    convert,
    in_thousands,
    is_local_currency,
    ledger_of,
    money,
    parse_date_text,
    reporting_period,
    signed_movement,
    sum_money,
)
from ledgerlake.operators.accounts import valid_periods
from ledgerlake.operators.ledger import latest_chart_version, ledger_characteristic, ledger_text
from ledgerlake.operators.rates import (
    max_rate_ever,
    rate_calendar,
    rate_on,
    snapshot_currency_pairs,
    with_account_rate,
)
from ledgerlake.sources.schemas import REPORT

TURNOVER_COLUMNS = (
    "on_date",
    "account_rk",
    "credit_amount",
    "credit_amount_rub",
    "debet_amount",
    "debet_amount_rub",
)
BALANCE_COLUMNS = ("on_date", "account_rk", "balance_out", "balance_out_rub")
REPORT_COLUMNS = tuple(REPORT.column_names)


# --------------------------------------------------------------------------- turnover


def posting_legs(postings: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Unpivot each posting into its credit leg and its debit leg.

    ``(on_date, account_rk, credit, debit)``: each leg carries its own amount,
    rounded to 8 places, and NULL on the other side.  A self-posting yields
    two legs on the same account, so it counts on both sides.  Columns in
    ``keep`` are carried along.
    """
    none = F.lit(None).cast(MONEY)
    return postings.select(
        F.col("oper_date").alias("on_date"),
        *keep,
        F.inline(
            F.array(
                F.struct(
                    F.col("credit_account_rk").alias("account_rk"),
                    money("credit_amount").alias("credit"),
                    none.alias("debit"),
                ),
                F.struct(
                    F.col("debet_account_rk").alias("account_rk"),
                    none.alias("credit"),
                    money("debet_amount").alias("debit"),
                ),
            )
        ),
    )


def turnover_sums(postings: DataFrame, lo: dt.date | None = None, hi: dt.date | None = None) -> DataFrame:
    """Per account and day: credit and debit sums, keeping days with a positive side.

    The aggregate is computed partially in every map task before the shuffle,
    so a hot account (one tenth of all legs) reaches the reducers as one row
    per task and day.
    """
    if lo is not None:
        postings = postings.where(F.col("oper_date") >= F.lit(lo))
    if hi is not None:
        postings = postings.where(F.col("oper_date") <= F.lit(hi))
    return keep_positive(sum_legs(posting_legs(postings)))


def sum_legs(legs: DataFrame) -> DataFrame:
    """Credit and debit sums per account and day, 0 for a side without legs."""
    return legs.groupBy("on_date", "account_rk").agg(
        sum_money("credit").alias("credit_amount"), sum_money("debit").alias("debet_amount")
    )


def keep_positive(sums: DataFrame) -> DataFrame:
    """Account-days on which at least one side sums above zero."""
    return sums.where((F.col("credit_amount") > 0) | (F.col("debet_amount") > 0))


def turnover_mart(
    postings: DataFrame,
    balances: DataFrame,
    rates: DataFrame,
    lo: dt.date | None = None,
    hi: dt.date | None = None,
) -> DataFrame:
    """Daily turnover per account in account currency and in roubles.

    Sums come first and are converted once: ``sum × rate(account, day)``,
    where the rate is the highest valid on the day over the currencies the
    balance snapshot records for the account, or 1.
    """
    return price_turnover(turnover_sums(postings, lo, hi), balances, rates, lo, hi)


def price_turnover(
    sums: DataFrame, balances: DataFrame, rates: DataFrame, lo: dt.date | None = None, hi: dt.date | None = None
) -> DataFrame:
    """Convert kept per-account daily sums to roubles at the account's rate of the day."""
    priced = with_account_rate(sums, balances, rate_calendar(rates, lo, hi))
    return priced.select(
        "on_date",
        "account_rk",
        F.col("credit_amount").cast(MONEY).alias("credit_amount"),
        convert("credit_amount", "rate").alias("credit_amount_rub"),
        F.col("debet_amount").cast(MONEY).alias("debet_amount"),
        convert("debet_amount", "rate").alias("debet_amount_rub"),
    )


# --------------------------------------------------------------------------- opening balances


def snapshot_rows(balances: DataFrame) -> DataFrame:
    """The balance snapshot with its text dates parsed and exact repeats removed."""
    return balances.select(
        parse_date_text("on_date").alias("on_date"), "account_rk", "currency_rk", "balance_out"
    ).distinct()


def opening_balances(balances: DataFrame, rates: DataFrame, opening_date: dt.date) -> DataFrame:
    """Snapshot rows of ``opening_date`` converted at their own currency's rate that day."""
    snap = snapshot_rows(balances).where(F.col("on_date") == F.lit(opening_date))
    day_rate = rate_on(rate_calendar(rates, opening_date, opening_date), opening_date)
    return snap.join(day_rate, "currency_rk", "left").select(
        "on_date",
        "account_rk",
        money("balance_out").alias("balance_out"),
        convert("balance_out", "rate").alias("balance_out_rub"),
    )


def opening_balances_max_rate(balances: DataFrame, rates: DataFrame, opening_date: dt.date) -> DataFrame:
    """Opening balances converted at the highest rate ever recorded for the account's snapshot currencies."""
    snap = snapshot_rows(balances).where(F.col("on_date") == F.lit(opening_date))
    per_account = (
        snapshot_currency_pairs(balances)
        .join(max_rate_ever(rates), "currency_rk")
        .groupBy("account_rk")
        .agg(F.max("rate").alias("rate"))
    )
    return snap.join(per_account, "account_rk", "left").select(
        "on_date",
        "account_rk",
        money("balance_out").alias("balance_out"),
        convert("balance_out", "rate").alias("balance_out_rub"),
    )


# --------------------------------------------------------------------------- daily balances

_AMOUNTS = ("debet_amount", "credit_amount", "debet_amount_rub", "credit_amount_rub")
_BALANCES = ("balance_out", "balance_out_rub")
#: The turnover columns that move each balance: debit, credit.
MOVED_BY = {"balance_out": ("debet_amount", "credit_amount"), "balance_out_rub": ("debet_amount_rub", "credit_amount_rub")}
# Sums of daily movements on their way to a balance.
_SUM = DecimalType(30, 8)


def balance_spans(
    turnover: DataFrame,
    opening: DataFrame,
    accounts: DataFrame,
    lo: dt.date,
    hi: dt.date,
    moved_by: dict[str, tuple[str, str]] = MOVED_BY,
) -> DataFrame:
    """The daily balances of ``[lo, hi]`` as spans of days on which an account's balance does not change.

    ``(account_rk, first_day, last_day, balance_out, balance_out_rub)``: every
    valid day lies in exactly one span, and each opening row is a span of its
    own day.  A span starts where the account's turnover or its valid version
    changes, so the windows sort rows in proportion to the turnover, not to
    accounts times days.  Spans stay partitioned by account and sorted by day.
    ``moved_by`` names the balances to roll, columns of ``opening``, and the
    debit and credit columns of ``turnover`` that move each.
    """

    def shaped(rows: DataFrame, day: str, period: Column | None = None, is_opening: bool = False, **amounts: Column) -> DataFrame:
        return rows.select(
            "account_rk",
            F.col(day).alias("first_day"),
            (F.lit(None) if period is None else period).cast("struct<last_day: date, char_type: string>").alias("period"),
            F.lit(period is None).alias("in_period"),
            F.lit(is_opening).alias("is_opening"),
            *[amounts.get(c, F.lit(None)).cast(MONEY).alias(c) for c in moved_by],
        )

    def net(debit: str, credit: str) -> Column:
        return F.coalesce(debit, zero()) - F.coalesce(credit, zero())

    moves = {c: net(*sides) for c, sides in moved_by.items()}
    events = (
        shaped(valid_periods(accounts, lo, hi), "first_day", period=F.struct("last_day", "char_type"))
        .unionByName(shaped(turnover.where(F.col("on_date").between(F.lit(lo), F.lit(hi))), "on_date", **moves))
        .unionByName(shaped(opening.where(F.col("on_date") < F.lit(lo)), "on_date", is_opening=True, **{c: F.col(c) for c in moved_by}))
        .repartition("account_rk")
    )
    # On a day with both, the period comes before the turnover and so gets no span of its own.
    by_day = Window.partitionBy("account_rk").orderBy("first_day", "in_period")
    upto = by_day.rowsBetween(Window.unboundedPreceding, 0)
    events = events.withColumns(
        {
            "current": F.last("period", ignorenulls=True).over(upto),
            "next_day": F.lead("first_day").over(by_day),
            "all_openings": F.count_if("is_opening").over(upto),
        }
    )
    is_opening = F.col("is_opening")
    is_valid = F.col("current.last_day") >= F.col("first_day")

    def balance(given: str) -> Column:
        amount = F.coalesce(given, zero())
        change = F.when(is_opening, amount).when(is_valid, signed_movement("current.char_type", amount, zero())).otherwise(zero())
        return F.when(is_opening, F.col(given)).otherwise(F.sum(change).over(upto).cast(MONEY)).alias(given)

    conflict = F.concat(F.lit("different opening balances for account "), "account_rk", F.lit(" on "), "first_day")
    last_day = F.when(is_opening, F.col("first_day")).when(is_valid, F.least("current.last_day", F.date_sub("next_day", 1)))
    return events.select(
        "account_rk",
        "first_day",
        F.when(F.col("all_openings") > 1, F.raise_error(conflict)).otherwise(last_day).alias("last_day"),
        *map(balance, moved_by),
    ).where(F.col("last_day") >= F.col("first_day"))


def roll_daily_balances(
    turnover: DataFrame, opening: DataFrame, accounts: DataFrame, lo: dt.date, hi: dt.date
) -> DataFrame:
    """Closing balance of every valid account on every day of ``[lo, hi]``, plus the opening rows.

    ``balance(d) = balance(previous row) + signed movement(d)``, starting from
    the opening balance (NULL counts as 0).  The recursion is a running sum
    over a window partitioned by account; the window has at most one row per
    day, so a hot account costs no more than any other.  The rouble balance
    accumulates rouble turnover and is never revalued.  An account with two
    different openings fails the query with its number and date.

    Spans of equal balances are expanded to days last, so days are neither
    shuffled nor sorted here.
    """
    return days_of(balance_spans(turnover, opening, accounts, lo, hi))


def days_of(spans: DataFrame) -> DataFrame:
    """A balance row for every day of every span."""
    return spans.select(F.explode(F.sequence("first_day", "last_day")).alias("on_date"), "account_rk", *_BALANCES)


def roll_legacy_balances(
    turnover: DataFrame, opening: DataFrame, accounts: DataFrame, lo: dt.date, hi: dt.date
) -> DataFrame:
    """Daily balances under the legacy rule: one turnover row applied on every day.

    δ is the signed movement of the account's earliest turnover row in the
    period, signed by the type valid on each day.  On the k-th day of a run
    of consecutive valid days the balance is ``p + δ1 + … + δk`` when the day
    before the run is the opening row with balance p, else ``δ2 + … + δk``;
    accounts with no turnover in the period stay at 0.

    δ is the same on all days of a valid period, so sums run over periods and
    days are counted out last.
    """
    first = (
        turnover.where(F.col("on_date").between(F.lit(lo), F.lit(hi)))
        .groupBy("account_rk")
        .agg(F.min_by(F.struct(*_AMOUNTS), "on_date").alias("_t"))
    )
    start = (
        opening.where(F.col("on_date") < F.lit(lo))
        .groupBy("account_rk")
        .agg(F.max("on_date").alias("_open_date"), *[F.max(F.coalesce(c, zero())).alias(f"_p_{c}") for c in _BALANCES])
    )
    periods = valid_periods(accounts, lo, hi).join(first, "account_rk", "left").join(start, "account_rk", "left")
    by_day = Window.partitionBy("account_rk").orderBy("first_day")
    upto = by_day.rowsBetween(Window.unboundedPreceding, 0)
    before = by_day.rowsBetween(Window.unboundedPreceding, -1)
    length = (F.datediff("last_day", "first_day") + 1).cast("decimal(5,0)")
    sides = {"balance_out": ("_t.debet_amount", "_t.credit_amount"), "balance_out_rub": ("_t.debet_amount_rub", "_t.credit_amount_rub")}
    periods = periods.withColumns(
        {f"_d_{c}": F.when(F.col("_t").isNotNull(), signed_movement("char_type", *legs)).otherwise(zero()) for c, legs in sides.items()}
    ).withColumn("_follows", F.coalesce(F.lag("last_day").over(by_day) == F.date_sub("first_day", 1), F.lit(False)))
    # The sum of all days before each period.
    periods = periods.withColumns({f"_s_{c}": F.coalesce(F.sum(F.col(f"_d_{c}") * length).over(before), zero()).cast(_SUM) for c in sides})
    at_start = F.struct("first_day", *[f"_{k}_{c}" for k in "ds" for c in sides])
    periods = periods.withColumn("_run", F.last(F.when(~F.col("_follows"), at_start), ignorenulls=True).over(upto))
    days = periods.select("*", F.explode(F.sequence("first_day", "last_day")).alias("on_date"))
    day_number = (F.datediff("on_date", "first_day") + 1).cast("decimal(5,0)")
    has_opening = F.coalesce(F.date_sub("_run.first_day", 1) == F.col("_open_date"), F.lit(False))

    def balance(c: str) -> Column:
        earlier = (F.col(f"_s_{c}") - F.col(f"_run._s_{c}")).cast(_SUM)
        in_run = (earlier + F.col(f"_d_{c}") * day_number).cast(_SUM)
        from_start = F.when(has_opening, F.col(f"_p_{c}")).otherwise(-F.col(f"_run._d_{c}"))
        return F.when(F.col("_t").isNull(), zero()).otherwise((in_run + from_start).cast(MONEY)).alias(c)

    return opening.select(*BALANCE_COLUMNS).unionByName(days.select("on_date", "account_rk", *map(balance, sides)))


# --------------------------------------------------------------------------- trial balance

_MEASURES = ("balance_in", "turn_deb", "turn_cre", "balance_out")


def _periods(report_dates: list[dt.date]) -> list[tuple[dt.date, dt.date]]:
    return sorted({reporting_period(d) for d in report_dates})


def _account_measures(daily_balances: DataFrame, turnover: DataFrame, periods) -> DataFrame:
    """Per account and period: opening and closing rouble balance, debit and credit turnover.

    The balance rows of a period's last day close it and open the next one, so
    one pass over the balances, and one run of their windows, gives both.
    """
    froms = [f for f, _ in periods]
    boundaries = {f - dt.timedelta(days=1) for f in froms} | {t for _, t in periods}
    none = F.lit(None).cast(MONEY)
    balance = F.col("balance_out_rub").cast(MONEY)
    opens = F.struct(F.date_add("on_date", 1).alias("from_date"), balance.alias("balance_in"), none.alias("balance_out"))
    closes = F.struct(F.trunc("on_date", "month").alias("from_date"), none.alias("balance_in"), balance.alias("balance_out"))
    balances = daily_balances.where(F.col("on_date").isin(sorted(boundaries))).select(
        "account_rk", F.inline(F.array(opens, closes)), none.alias("turn_deb"), none.alias("turn_cre")
    )
    turns = turnover.where(F.col("on_date").between(F.lit(min(froms)), F.lit(max(t for _, t in periods)))).select(
        "account_rk",
        F.trunc("on_date", "month").alias("from_date"),
        none.alias("balance_in"),
        none.alias("balance_out"),
        F.col("debet_amount_rub").alias("turn_deb"),
        F.col("credit_amount_rub").alias("turn_cre"),
    )
    return (
        balances.unionByName(turns)
        .where(F.col("from_date").isin(froms))
        .groupBy("account_rk", "from_date")
        .agg(*[F.sum(m).cast(MONEY).alias(m) for m in _MEASURES])
    )


def account_placement(accounts: DataFrame, periods, all_versions: bool) -> DataFrame:
    """``(account_rk, from_date, ledger_account, is_local)`` for each period.

    By default an account counts once, by its version with the latest start
    on or before the period's last day.  With ``all_versions`` every version
    of every date counts, as the legacy report did.
    """
    months = F.array(*[F.struct(F.lit(f).alias("from_date"), F.lit(t).alias("to_date")) for f, t in periods])
    versions = accounts.select(
        "account_rk",
        "data_actual_date",
        ledger_of("account_number").alias("ledger_account"),
        is_local_currency("currency_code").alias("is_local"),
        F.inline(months),
    )
    if all_versions:
        return versions.select("account_rk", "from_date", "ledger_account", "is_local")
    started = versions.where(F.col("data_actual_date") <= F.col("to_date"))
    return started.groupBy("account_rk", "from_date").agg(
        F.max_by(F.struct("ledger_account", "is_local"), "data_actual_date").alias("_v")
    ).select("account_rk", "from_date", "_v.ledger_account", "_v.is_local")


def build_trial_balance(
    daily_balances: DataFrame,
    turnover: DataFrame,
    accounts: DataFrame,
    ledger: DataFrame,
    report_dates: list[dt.date],
    all_versions: bool = False,
) -> DataFrame:
    """Form-101 style trial balance, one row per ledger account and month.

    Measures are reduced per account and month first, then placed on their
    ledger account and summed with conditional aggregates (local, foreign,
    total) in a single pass.  Every ledger account of the chart is reported,
    with zeros where it has no data; accounts absent from the account table
    are left out.
    """
    periods = _periods(report_dates)
    measures = _account_measures(daily_balances, turnover, periods)
    placement = account_placement(accounts, periods, all_versions)
    placed = measures.join(placement, ["account_rk", "from_date"])
    sums = []
    for m in _MEASURES:
        sums += [
            F.sum(F.when(F.col("is_local"), F.col(m))).alias(f"{m}_rub"),
            F.sum(F.when(~F.col("is_local"), F.col(m))).alias(f"{m}_val"),
            F.sum(m).alias(f"{m}_total"),
        ]
    per_ledger = placed.groupBy("from_date", "ledger_account").agg(*sums)

    months = F.array(*[F.struct(F.lit(f).alias("from_date"), F.lit(t).alias("to_date")) for f, t in periods])
    if all_versions:
        rows = ledger.select(ledger_text().alias("ledger_account"), "chapter")
    else:
        rows = latest_chart_version(ledger, columns=("chapter",))
    rows = rows.select("ledger_account", "chapter", F.inline(months))
    chars = ledger_characteristic(accounts, ledger).select("ledger_account", "characteristic")
    report = rows.join(per_ledger, ["from_date", "ledger_account"], "left").join(chars, "ledger_account", "left")

    amounts = []
    for m in _MEASURES:
        for s in ("rub", "val", "total"):
            v = F.coalesce(F.col(f"{m}_{s}"), zero()).cast(MONEY)
            amounts += [v.alias(f"{m}_{s}"), in_thousands(v).alias(f"r_{m}_{s}")]
    return report.select(
        "from_date", "to_date", "chapter", "ledger_account", "characteristic", *amounts
    ).select(*REPORT_COLUMNS)

"""Analytical views over the marts and the postings.

Every function takes ``(spark, root)`` and returns a lazy DataFrame over the
whole tables.  Views over postings aggregate before they join, so a hot
account reaches a join as one row per day; views over the balance mart stay
partitioned by account.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ledgerlake.functions import ACTIVE, MONEY, PASSIVE, is_local_currency, ledger1_of, ledger_of, money, one_rate, zero
from ledgerlake.functions.accounts import signed_movement
from ledgerlake.functions.money import convert
from ledgerlake.operators.accounts import version_as_of, with_day_attributes
from ledgerlake.operators.rates import account_currencies, rate_calendar, snapshot_currency_pairs, with_account_rate
from ledgerlake.plans.ledger import Ledger
from ledgerlake.plans.params import DEFAULT_PARAMS
from ledgerlake.sources.tables import LedgerTables

# Number of accounts kept per month by the turnover ranking.
TOP_ACCOUNTS = 10
# Length of the inactivity window of the dormant-account report, in days, and its last day.
DORMANT_DAYS = 180
DORMANT_AS_OF = dt.date(2024, 12, 31)
# Day of the later balance snapshot that the computed balances are reconciled with.
RECONCILE_DATE = dt.date(2024, 6, 30)
# Day of the year-end revaluation.
REVALUATION_DATE = dt.date(2024, 12, 31)
# Quantiles of the debit-amount monitor, and the rank accuracy of the sketch (1 / accuracy).
AMOUNT_QUANTILES = (0.5, 0.9, 0.99)
QUANTILE_ACCURACY = 10_000
# log2 of the register count of the counterparty sketch: 2^14 registers give a
# relative standard error of about 0.8%.
COUNTERPARTY_SKETCH_LG_K = 14
# Accounts with an estimate up to this are counted exactly, which covers every
# true count of 100 or less.
COUNTED_COUNTERPARTIES = 110


def _in_year(c: str):
    p = DEFAULT_PARAMS
    return F.col(c).between(F.lit(p.period_start), F.lit(p.period_end))


def _month(c: str):
    return F.trunc(F.col(c), "month")


def _turnover_2024(ledger: Ledger) -> DataFrame:
    return ledger.turnover.where(_in_year("on_date"))


def _balances_2024(ledger: Ledger) -> DataFrame:
    return ledger.daily_balances.where(_in_year("on_date"))


# --------------------------------------------------------------------------- turnover views


def ledger_daily_turnover(spark: SparkSession, root: str) -> DataFrame:
    """Rouble turnover per day and ledger account, placed by the version started by that day."""
    ledger = Ledger(spark, root)
    placed = with_day_attributes(
        _turnover_2024(ledger), ledger.tables.accounts, ("account_number",), {"account_rk": ""}, "on_date", require_valid=False
    )
    return (
        placed.where(F.col("account_number").isNotNull())
        .groupBy("on_date", ledger_of("account_number").alias("ledger_account"))
        .agg(
            F.sum("debet_amount_rub").cast(MONEY).alias("debet_rub"),
            F.sum("credit_amount_rub").cast(MONEY).alias("credit_rub"),
            # Turnover has one row for an account and day.
            F.count("account_rk").alias("accounts"),
        )
    )


def monthly_turnover_by_currency(spark: SparkSession, root: str) -> DataFrame:
    """Monthly turnover per account currency, in currency units and roubles."""
    ledger = Ledger(spark, root)
    placed = version_as_of(_turnover_2024(ledger), ledger.tables.accounts, ("currency_rk",))
    return placed.groupBy(_month("on_date").alias("month"), "currency_rk").agg(
        F.sum("debet_amount").cast(MONEY).alias("debet"),
        F.sum("debet_amount_rub").cast(MONEY).alias("debet_rub"),
        F.sum("credit_amount").cast(MONEY).alias("credit"),
        F.sum("credit_amount_rub").cast(MONEY).alias("credit_rub"),
    )


def top_accounts_by_turnover(spark: SparkSession, root: str) -> DataFrame:
    """The accounts with the largest rouble turnover of each month, ranked.

    The filter on ``row_number`` lets Spark keep only the top rows of each
    month inside every map task before the shuffle, so no task ever holds a
    whole month of accounts.
    """
    per_month = _turnover_2024(Ledger(spark, root)).groupBy(_month("on_date").alias("month"), "account_rk").agg(
        F.sum(F.col("debet_amount_rub") + F.col("credit_amount_rub")).cast(MONEY).alias("turnover_rub")
    )
    order = Window.partitionBy("month").orderBy(F.desc("turnover_rub"), F.asc("account_rk"))
    return (
        per_month.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= TOP_ACCOUNTS)
        .select("month", F.col("rank").cast("int").alias("rank"), "account_rk", "turnover_rub")
    )


def signed_movements(spark: SparkSession, root: str) -> DataFrame:
    """One signed movement per account-day of turnover, by the type valid that day."""
    ledger = Ledger(spark, root)
    typed = version_as_of(_turnover_2024(ledger), ledger.tables.accounts, ("char_type",), require_valid=True)
    return typed.where(F.col("char_type").isNotNull()).select(
        "on_date",
        "account_rk",
        "char_type",
        signed_movement("char_type", "debet_amount", "credit_amount").alias("movement"),
        signed_movement("char_type", "debet_amount_rub", "credit_amount_rub").alias("movement_rub"),
    )


# --------------------------------------------------------------------------- posting views


def _legs(postings: DataFrame) -> DataFrame:
    """One row per posting side: ``(account_rk, other_rk, side, amount, oper_date)``."""
    return postings.select(
        "oper_date",
        F.inline(
            F.array(
                F.struct(
                    F.col("debet_account_rk").alias("account_rk"),
                    F.col("credit_account_rk").alias("other_rk"),
                    F.lit("debit").alias("side"),
                    money("debet_amount").alias("amount"),
                ),
                F.struct(
                    F.col("credit_account_rk").alias("account_rk"),
                    F.col("debet_account_rk").alias("other_rk"),
                    F.lit("credit").alias("side"),
                    money("credit_amount").alias("amount"),
                ),
            )
        ),
    )


def active_accounts_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Distinct accounts touched on each posting day, on either side."""
    return _legs(LedgerTables(spark, root).postings).select("oper_date", "account_rk").distinct()


def account_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per-account counts, date span, leg totals and distinct counterparties.

    A self-posting yields two legs on one account; only its debit leg counts
    as a posting.  Pairs of accounts are nearly as many as postings, so they
    are counted apart and carry no sums.
    """
    legs = _legs(LedgerTables(spark, root).postings)
    is_self = F.col("account_rk") == F.col("other_rk")
    pairs = legs.where(~is_self).select("account_rk", "other_rk").distinct()
    partners = pairs.groupBy("account_rk").agg(F.count("other_rk").alias("counterparties"))
    totals = legs.groupBy("account_rk").agg(
        F.count(F.when(~(is_self & (F.col("side") == "credit")), 1)).alias("postings"),
        F.min("oper_date").alias("first_oper_date"),
        F.max("oper_date").alias("last_oper_date"),
        F.coalesce(F.sum(F.when(F.col("side") == "debit", F.col("amount"))), zero()).cast(MONEY).alias("debit_total"),
        F.coalesce(F.sum(F.when(F.col("side") == "credit", F.col("amount"))), zero()).cast(MONEY).alias("credit_total"),
    )
    return totals.join(partners, "account_rk", "left").na.fill(0, ["counterparties"])


def dormant_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Accounts open at the as-of date without any posting in the trailing window."""
    t = LedgerTables(spark, root)
    window_start = DORMANT_AS_OF - dt.timedelta(days=DORMANT_DAYS - 1)
    d = F.lit(DORMANT_AS_OF)
    open_accounts = (
        t.accounts.where((F.col("data_actual_date") <= d) & (d <= F.col("data_actual_end_date")))
        .select("account_rk")
        .distinct()
    )
    activity = (
        _legs(t.postings)
        .groupBy("account_rk")
        .agg(
            F.max(F.when(F.col("oper_date") < F.lit(window_start), F.col("oper_date"))).alias("last_oper_date"),
            F.max(F.col("oper_date").between(F.lit(window_start), d)).alias("_active"),
        )
    )
    return (
        open_accounts.join(activity, "account_rk", "left")
        .where(F.col("_active").isNull() | ~F.col("_active"))
        .select("account_rk", "last_oper_date")
    )


def approx_distinct_counterparties(spark: SparkSession, root: str) -> DataFrame:
    """Distinct credit counterparties, estimated where there are many, and exact posting count per debit account.

    Each map task builds a mergeable HyperLogLog sketch per debit account, so
    a hot account's counterparties are never shuffled as pairs.  Two
    counterparties may look alike to a sketch, so accounts with few of them
    are counted exactly.
    """
    postings = LedgerTables(spark, root).postings
    estimates = postings.groupBy("debet_account_rk").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("credit_account_rk", COUNTERPARTY_SKETCH_LG_K)).alias("estimate"),
        F.count("*").alias("legs"),
    )
    few = estimates.where(F.col("estimate") <= COUNTED_COUNTERPARTIES).select("debet_account_rk")
    counted = (
        postings.join(few, "debet_account_rk", "left_semi")
        .groupBy("debet_account_rk")
        .agg(F.count_distinct("credit_account_rk").alias("counted"))
    )
    return estimates.join(counted, "debet_account_rk", "left").select(
        "debet_account_rk", F.coalesce("counted", "estimate").cast("double").alias("counterparties"), "legs"
    )


def posting_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of debit amounts per month."""
    postings = LedgerTables(spark, root).postings.where(_in_year("oper_date") & F.col("debet_amount").isNotNull())
    q = F.percentile_approx("debet_amount", list(AMOUNT_QUANTILES), QUANTILE_ACCURACY)
    return (
        postings.groupBy(_month("oper_date").alias("month"))
        .agg(F.count("*").alias("n"), q.alias("_q"))
        .select(
            "month",
            "n",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


def ledger_flow_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Monthly postings and rouble debit amounts per (debit ledger, credit ledger) pair.

    Ledger placement comes from periods of the accounts, the rate from the
    debit account's currencies, so the postings are read once; each posting's
    product is rounded before the sum.
    """
    ledger = Ledger(spark, root)
    t = ledger.tables
    postings = t.postings.where(_in_year("oper_date")).select(
        "oper_date", "debet_account_rk", "credit_account_rk", "debet_amount"
    )
    placed = with_day_attributes(
        postings,
        t.accounts,
        ("account_number",),
        {"debet_account_rk": "debit_", "credit_account_rk": "credit_"},
        require_valid=False,
    )
    p = DEFAULT_PARAMS
    sets, rates = account_currencies(t.balances, rate_calendar(t.rates, p.period_start, p.period_end))
    priced = (
        placed.join(sets.withColumnRenamed("account_rk", "debet_account_rk"), "debet_account_rk", "left")
        .join(rates.withColumnRenamed("on_date", "oper_date"), ["currencies", "oper_date"], "left")
        .withColumn("rate", F.coalesce("rate", one_rate()))
    )
    return priced.groupBy(
        _month("oper_date").alias("month"),
        ledger_of("debit_account_number").alias("debit_ledger"),
        ledger_of("credit_account_number").alias("credit_ledger"),
    ).agg(
        F.count("*").alias("postings"),
        F.sum(convert("debet_amount", "rate")).cast(MONEY).alias("debit_rub"),
    )


# --------------------------------------------------------------------------- balance views


def _account_day_versions(balances: DataFrame, accounts: DataFrame, columns) -> DataFrame:
    return version_as_of(balances, accounts, columns, require_valid=True)


def currency_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Month-end balances per currency of the valid account version, in units and roubles."""
    ledger = Ledger(spark, root)
    month_ends = [F.lit(d) for d in _month_ends()]
    rows = ledger.daily_balances.where(F.col("on_date").isin(month_ends))
    placed = _account_day_versions(rows, ledger.tables.accounts, ("currency_rk",))
    return placed.groupBy("on_date", "currency_rk").agg(
        F.sum(F.coalesce("balance_out", zero())).cast(MONEY).alias("balance"),
        F.sum(F.coalesce("balance_out_rub", zero())).cast(MONEY).alias("balance_rub"),
        F.count("*").alias("accounts"),
    )


def _month_ends() -> list[dt.date]:
    out = []
    for first_of_next in DEFAULT_PARAMS.month_report_dates():
        out.append(first_of_next - dt.timedelta(days=1))
    return out


def negative_balance_days(spark: SparkSession, root: str) -> DataFrame:
    """Days with a negative balance per account, the first of them and the minimum balance."""
    rows = _balances_2024(Ledger(spark, root))
    negative = F.col("balance_out") < 0
    return (
        rows.groupBy("account_rk")
        .agg(
            F.count(F.when(negative, 1)).alias("negative_days"),
            F.min(F.when(negative, F.col("on_date"))).alias("first_negative"),
            F.min("balance_out").alias("min_balance"),
        )
        .where(F.col("negative_days") > 0)
    )


def average_daily_balance(spark: SparkSession, root: str) -> DataFrame:
    """Average rouble balance per account and month over the account's valid days.

    The day count is at most 31, so dividing by it as ``decimal(2,0)`` keeps
    11 exact places, and the cast to 8 places then rounds exactly once.
    """
    rows = _balances_2024(Ledger(spark, root))
    per_month = rows.groupBy("account_rk", _month("on_date").alias("month")).agg(
        F.count("*").cast("int").alias("days"),
        F.sum(F.coalesce("balance_out_rub", zero())).cast(MONEY).alias("_sum"),
    )
    return per_month.select(
        "account_rk",
        "month",
        "days",
        (F.col("_sum") / F.col("days").cast(DecimalType(2, 0))).cast(MONEY).alias("avg_balance_rub"),
    )


def previous_day_balance(spark: SparkSession, root: str) -> DataFrame:
    """Each day's rouble balance beside the previous calendar day's, and the change."""
    # Within a span of days the balance stays the same; only its first day looks back to the span before.
    by_day = Window.partitionBy("account_rk").orderBy("first_day")
    earlier = F.lag(F.struct("last_day", "balance_out_rub")).over(by_day)
    spans = Ledger(spark, root).balance_spans.withColumn("earlier", earlier)
    adjoins = F.col("earlier.last_day") == F.date_sub("first_day", 1)
    with_prev = spans.select(
        F.explode(F.sequence("first_day", "last_day")).alias("on_date"), "account_rk", "first_day", "balance_out_rub", "earlier"
    ).withColumn(
        "prev_balance_out_rub",
        F.when(F.col("on_date") > F.col("first_day"), F.col("balance_out_rub")).when(adjoins, F.col("earlier.balance_out_rub")),
    )
    return with_prev.where(_in_year("on_date")).select(
        "on_date",
        "account_rk",
        "balance_out_rub",
        "prev_balance_out_rub",
        (F.col("balance_out_rub") - F.coalesce("prev_balance_out_rub", zero())).cast(MONEY).alias("change_rub"),
    )


def _revaluation(ledger: Ledger) -> DataFrame:
    """Year-end foreign-currency account rows with their ledger account, revalued at the day's rate."""
    t = ledger.tables
    d = REVALUATION_DATE
    rows = ledger.daily_balances.where(F.col("on_date") == F.lit(d))
    placed = _account_day_versions(rows, t.accounts, ("currency_code", "account_number")).where(
        F.col("currency_code").isNotNull() & ~is_local_currency("currency_code")
    )
    priced = with_account_rate(
        placed.select("on_date", "account_rk", "account_number", "balance_out", "balance_out_rub"),
        t.balances,
        rate_calendar(t.rates, d, d),
    )
    revalued = convert(F.coalesce("balance_out", zero()), "rate")
    return priced.select(
        "account_rk",
        ledger_of("account_number").alias("ledger_account"),
        "balance_out",
        "balance_out_rub",
        revalued.alias("revalued_rub"),
        (revalued - F.col("balance_out_rub")).cast(MONEY).alias("difference"),
    )


def revaluation_difference(spark: SparkSession, root: str) -> DataFrame:
    """Year-end foreign-currency balances at the day's rate against their rouble balance."""
    return _revaluation(Ledger(spark, root)).drop("ledger_account")


def revaluation_by_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The year-end revaluation summed per ledger account: the amount a revaluation entry would book."""
    return _revaluation(Ledger(spark, root)).groupBy("ledger_account").agg(
        F.count("*").alias("accounts"),
        F.sum(F.coalesce("balance_out_rub", zero())).cast(MONEY).alias("balance_out_rub"),
        F.sum("revalued_rub").cast(MONEY).alias("revalued_rub"),
        F.sum("difference").cast(MONEY).alias("difference"),
    )


def balance_ageing(spark: SparkSession, root: str) -> DataFrame:
    """Year-end balances split by the month their money came in, the oldest spent first.

    Going back from the year's end, each day's increase counts until the
    balance is covered.  What came in later than a day is the account's total
    less the running sum, so an account costs one pass over its days.  The
    windows reuse the account order of the daily balances.
    """
    by_day = Window.partitionBy("account_rk").orderBy("on_date")
    balance = F.coalesce("balance_out", zero())
    at_end = F.max(F.when(F.col("on_date") == F.lit(DEFAULT_PARAMS.period_end), balance)).over(Window.partitionBy("account_rk"))
    days = Ledger(spark, root).daily_balances.select(
        "account_rk",
        "on_date",
        F.greatest(balance - F.lag(balance, 1, 0).over(by_day), zero()).cast(MONEY).alias("inflow"),
        at_end.alias("due"),
    )
    so_far = F.sum("inflow").over(by_day.rowsBetween(Window.unboundedPreceding, 0))
    later = F.sum("inflow").over(Window.partitionBy("account_rk")) - so_far
    left = F.least("inflow", F.greatest(F.col("due") - later, zero())).cast(MONEY)
    return (
        days.withColumn("left", left)
        .where("due > 0 and left > 0")
        .groupBy("account_rk", F.to_date(_month("on_date")).alias("month"))
        .agg(F.sum("left").cast(MONEY).alias("amount"))
    )


def snapshot_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """The later snapshot's balances against the computed balances of that day."""
    from ledgerlake.plans.marts import snapshot_rows

    ledger = Ledger(spark, root)
    snap = snapshot_rows(ledger.tables.balances).where(F.col("on_date") == F.lit(RECONCILE_DATE))
    computed = ledger.daily_balances.where(F.col("on_date") == F.lit(RECONCILE_DATE)).select(
        "account_rk", F.col("balance_out").alias("computed_balance")
    )
    joined = snap.select("account_rk", money("balance_out").alias("snapshot_balance")).join(
        computed, "account_rk", "left"
    )
    return joined.select(
        "account_rk",
        "snapshot_balance",
        "computed_balance",
        (F.coalesce("computed_balance", zero()) - F.coalesce("snapshot_balance", zero()))
        .cast(MONEY)
        .alias("difference"),
        F.coalesce(F.col("computed_balance") == F.col("snapshot_balance"), F.lit(False)).alias("matches"),
    )


def turnover_conversion_errors(spark: SparkSession, root: str) -> DataFrame:
    """Turnover booked at another currency's rate than the account's own, per month, currency and cause.

    The balance snapshot decides at which rate turnover is booked.  ``cause``
    is ``missing`` if it names no currency for the account on any date, and
    ``different`` if it names another than the account table.
    """
    ledger = Ledger(spark, root)
    t, p = ledger.tables, DEFAULT_PARAMS
    owned = with_day_attributes(_turnover_2024(ledger), t.accounts, ("currency_rk",), {"account_rk": ""}, date_col="on_date")
    priced = owned.where(F.col("currency_rk").isNotNull()).join(
        rate_calendar(t.rates, p.period_start, p.period_end), ["currency_rk", "on_date"], "left"
    )
    sides = ("credit_amount", "debet_amount")
    wrong = priced.withColumns({f"{s}_expected": convert(s, "rate") for s in sides}).where(
        (F.col("credit_amount_rub") != F.col("credit_amount_expected")) | (F.col("debet_amount_rub") != F.col("debet_amount_expected"))
    )
    known = snapshot_currency_pairs(t.balances).select("account_rk", F.lit("different").alias("cause")).distinct()
    booked, expected = (
        F.sum(F.col(f"credit_amount_{kind}") + F.col(f"debet_amount_{kind}")).cast(MONEY) for kind in ("rub", "expected")
    )
    return (
        wrong.join(known, "account_rk", "left")
        .groupBy(_month("on_date").alias("month"), "currency_rk", F.coalesce("cause", F.lit("missing")).alias("cause"))
        .agg(F.count("*").alias("account_days"), booked.alias("booked_rub"), expected.alias("expected_rub"))
        .withColumn("difference", (F.col("booked_rub") - F.col("expected_rub")).cast(MONEY))
    )


# --------------------------------------------------------------------------- report views


def trial_balance_identity_check(spark: SparkSession, root: str) -> DataFrame:
    """closing = opening ± (debit − credit) on every single-type ledger account of the report."""
    report = Ledger(spark, root).trial_balance().where(F.col("characteristic").isin(ACTIVE, PASSIVE))
    net = F.col("turn_deb_total") - F.col("turn_cre_total")
    expected = F.when(F.col("characteristic") == ACTIVE, F.col("balance_in_total") + net).otherwise(
        F.col("balance_in_total") - net
    ).cast(MONEY)
    diff = (F.col("balance_out_total") - F.col("expected_total")).cast(MONEY)
    return (
        report.select("ledger_account", "characteristic", "balance_out_total", expected.alias("expected_total"))
        .withColumn("difference", diff)
        .withColumn("holds", F.col("difference") == 0)
    )


def trial_balance_ledger1_rollup(spark: SparkSession, root: str) -> DataFrame:
    """The report rolled up from second-order to first-order ledger accounts."""
    report = Ledger(spark, root).trial_balance()
    totals = ("balance_in_total", "turn_deb_total", "turn_cre_total", "balance_out_total")
    return report.groupBy(ledger1_of("ledger_account").alias("ledger1_account")).agg(
        F.count("*").alias("n_ledgers"), *[F.sum(c).cast(MONEY).alias(c) for c in totals]
    )


def trial_balance_chapter_totals(spark: SparkSession, root: str) -> DataFrame:
    """Control totals of the report per chapter (balance and off-balance accounts)."""
    report = Ledger(spark, root).trial_balance()
    totals = ("balance_in_total", "turn_deb_total", "turn_cre_total", "balance_out_total")
    return report.groupBy("chapter").agg(
        F.count("*").alias("n_ledgers"), *[F.sum(c).cast(MONEY).alias(c) for c in totals]
    )


def balance_ledger_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Month-end balances summed per ledger account, against the closing totals of the reports.

    Balances are placed by the account version valid on the day, reports by the
    latest version started; a difference shows accounts placed differently or
    ledger accounts that the chart, and so the report, leaves out.
    """
    ledger = Ledger(spark, root)
    rows = ledger.daily_balances.where(F.col("on_date").isin(_month_ends()))
    placed = _account_day_versions(rows, ledger.tables.accounts, ("account_number",))
    mart = placed.groupBy("on_date", ledger_of("account_number").alias("ledger_account")).agg(
        F.count("*").alias("accounts"), F.sum("balance_out_rub").cast(MONEY).alias("mart_total")
    )
    report = ledger.trial_balance(ledger.params.month_report_dates()).select(
        F.col("to_date").alias("on_date"), "ledger_account", F.col("balance_out_total").alias("report_total")
    )
    total = F.coalesce("mart_total", zero()).cast(MONEY)
    return mart.join(report, ["on_date", "ledger_account"], "full").select(
        "on_date",
        "ledger_account",
        F.coalesce("accounts", F.lit(0)).cast("long").alias("accounts"),
        total.alias("mart_total"),
        "report_total",
        (total - F.coalesce("report_total", zero())).cast(MONEY).alias("difference"),
        F.coalesce(F.col("report_total") == total, F.lit(False)).alias("matches"),
    )

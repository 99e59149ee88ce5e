"""Exchange-rate lookups.

A rate row is valid from ``data_actual_date`` to ``data_actual_end_date``,
both inclusive; a row with a NULL end never matches.  When intervals of one
currency overlap, the highest rate wins.  The rate table is a small fixed
dimension (a few currencies over a few years), so it is expanded to one row
per currency and day and joined on equality, instead of running a range
join against the facts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions import clipped_days, one_rate, rate


def _rated(rates: DataFrame) -> DataFrame:
    """Rate rows that are valid on at least one day."""
    return rates.where(
        F.col("reduced_cource").isNotNull()
        & F.col("data_actual_end_date").isNotNull()
        & (F.col("data_actual_date") <= F.col("data_actual_end_date"))
    )


def _by_year(intervals: DataFrame) -> DataFrame:
    """Each interval once for every ``year`` it touches, so that a join on the year finds those around a day."""
    years = F.sequence(F.year("data_actual_date"), F.year("data_actual_end_date"))
    return intervals.withColumn("year", F.explode(years))


def rate_calendar(rates: DataFrame, lo: dt.date | None = None, hi: dt.date | None = None) -> DataFrame:
    """``(currency_rk, on_date, rate)`` for every day some rate row is valid.

    ``rate`` is the highest non-null ``reduced_cource`` as ``decimal(14,8)``.
    Days are limited to ``[lo, hi]`` when given.  Exact duplicate rows do not
    change a maximum, so no ``distinct`` is needed.
    """
    valid = _rated(rates)
    start, end = F.col("data_actual_date"), F.col("data_actual_end_date")
    days = clipped_days(start, end, lo, hi) if lo is not None and hi is not None else F.sequence(start, end)
    return (
        valid.select("currency_rk", F.explode(days).alias("on_date"), rate("reduced_cource").alias("rate"))
        .groupBy("currency_rk", "on_date")
        .agg(F.max("rate").alias("rate"))
    )


def changed_periods(old: DataFrame, new: DataFrame) -> DataFrame:
    """``(currency_rk, first_day, last_day)`` of the periods on which two rate tables give different rates.

    The starts and ends of all intervals cut time into periods without a
    change, and each is compared once, so a rate that holds for thousands of
    years costs no more than one that holds for a week.
    """
    columns = ("currency_rk", "data_actual_date", "data_actual_end_date", rate("reduced_cource").alias("rate"))
    both = (
        _rated(old).select(*columns, F.lit(False).alias("is_new")).unionByName(_rated(new).select(*columns, F.lit(True).alias("is_new")))
    )
    edges = F.array("data_actual_date", F.date_add("data_actual_end_date", 1))
    following = F.lead("first_day").over(Window.partitionBy("currency_rk").orderBy("first_day"))
    periods = (
        both.select("currency_rk", F.explode(edges).alias("first_day"))
        .distinct()
        .withColumn("last_day", F.date_sub(following, 1))
        .where(F.col("last_day").isNotNull())
        .withColumn("year", F.year("first_day"))
    )
    highest = [F.max(F.when(F.col("is_new") == state, F.col("rate"))) for state in (False, True)]
    return (
        periods.join(_by_year(both), ["currency_rk", "year"])
        .where(F.col("first_day").between(F.col("data_actual_date"), F.col("data_actual_end_date")))
        .groupBy("currency_rk", "first_day", "last_day")
        .agg(highest[0].alias("old_rate"), highest[1].alias("new_rate"))
        .where(~F.col("old_rate").eqNullSafe(F.col("new_rate")))
        .select("currency_rk", "first_day", "last_day")
    )


def snapshot_currency_pairs(balances: DataFrame) -> DataFrame:
    """Distinct ``(account_rk, currency_rk)`` recorded by the balance snapshot.

    An account's currency for conversion comes from the snapshot, on any
    snapshot date, not from the account table.
    """
    return (
        balances.where(F.col("currency_rk").isNotNull() & F.col("account_rk").isNotNull())
        .select("account_rk", "currency_rk")
        .distinct()
    )


def priced_pairs(balances: DataFrame, calendar: DataFrame) -> DataFrame:
    """Snapshot pairs restricted to currencies that have any rate at all.

    Accounts in a currency without rates (the rouble) always convert at 1, so
    dropping them here shrinks every later join.
    """
    currencies = calendar.select("currency_rk").distinct()
    return snapshot_currency_pairs(balances).join(currencies, "currency_rk", "left_semi")


def with_account_rate(
    facts: DataFrame,
    balances: DataFrame,
    calendar: DataFrame,
    date_col: str = "on_date",
    account_col: str = "account_rk",
) -> DataFrame:
    """Add ``rate``: the highest rate on the fact's day over the account's snapshot currencies, else 1.

    An account with several snapshot currencies meets their highest rate of
    the day in one row, so no fact is repeated and none has to be folded back.
    """
    currencies, by_day = account_currencies(balances, calendar)
    priced = facts.join(currencies.withColumnRenamed("account_rk", account_col), account_col, "left").join(
        by_day.withColumnRenamed("on_date", date_col), ["currencies", date_col], "left"
    )
    carried = [c for c in facts.columns if c not in (account_col, date_col)]
    return priced.select(date_col, account_col, *carried, F.coalesce("rate", one_rate()).alias("rate"))


def account_currencies(balances: DataFrame, calendar: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each account's set of priced currencies, and the highest rate of every such set by day.

    The second table has a row for each set and day and so stays small.
    """
    sets = priced_pairs(balances, calendar).groupBy("account_rk").agg(F.sort_array(F.collect_set("currency_rk")).alias("currencies"))
    members = sets.select("currencies").distinct().withColumn("currency_rk", F.explode("currencies"))
    return sets, members.join(calendar, "currency_rk").groupBy("currencies", "on_date").agg(F.max("rate").alias("rate"))


def rate_on(calendar: DataFrame, day: dt.date) -> DataFrame:
    """``(currency_rk, rate)`` valid on one day."""
    return calendar.where(F.col("on_date") == F.lit(day)).select("currency_rk", "rate")


def max_rate_ever(rates: DataFrame) -> DataFrame:
    """``(currency_rk, rate)``: the highest non-null rate of any row and date."""
    return (
        rates.where(F.col("reduced_cource").isNotNull())
        .groupBy("currency_rk")
        .agg(F.max(rate("reduced_cource")).alias("rate"))
    )


def daily_rate_grid(rates: DataFrame, lo: dt.date, hi: dt.date) -> DataFrame:
    """Rate of every currency of the extract on every day of ``[lo, hi]``.

    Days with no valid row get rate 1 and ``has_rate`` false.
    """
    calendar = rate_calendar(rates, lo, hi)
    grid = (
        rates.select("currency_rk")
        .where(F.col("currency_rk").isNotNull())
        .distinct()
        .select("currency_rk", F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("on_date"))
    )
    return grid.join(calendar, ["currency_rk", "on_date"], "left").select(
        "currency_rk",
        "on_date",
        F.coalesce(F.col("rate"), one_rate()).alias("rate"),
        F.col("rate").isNotNull().alias("has_rate"),
    )


def rate_interval_overlaps(rates: DataFrame) -> DataFrame:
    """Pairs of distinct rate rows of one currency whose intervals share a day.

    Rows with a NULL end are ignored and exact duplicates count once.  Two
    intervals overlap if the later one starts inside the earlier one, which is
    looked up among the intervals that touch the year of that start.
    """
    base = (
        rates.where(
            F.col("data_actual_end_date").isNotNull()
            & (F.col("data_actual_date") <= F.col("data_actual_end_date"))
        )
        .select("currency_rk", "data_actual_date", "data_actual_end_date", "reduced_cource", "code_iso_num")
        .distinct()
        .withColumn("_row", F.xxhash64("data_actual_date", "data_actual_end_date", "reduced_cource", "code_iso_num"))
    )
    earlier, later = _by_year(base).alias("a"), base.withColumn("year", F.year("data_actual_date")).alias("b")
    low = F.lit(float("-inf"))
    ra, rb = F.coalesce(F.col("a.reduced_cource"), low), F.coalesce(F.col("b.reduced_cource"), low)
    a_first = (F.col("a.data_actual_date") < F.col("b.data_actual_date")) | (
        (F.col("a.data_actual_date") == F.col("b.data_actual_date"))
        & ((ra < rb) | ((ra == rb) & (F.col("a._row") < F.col("b._row"))))
    )
    pairs = earlier.join(
        later,
        (F.col("a.currency_rk") == F.col("b.currency_rk"))
        & (F.col("a.year") == F.col("b.year"))
        & (F.col("b.data_actual_date") <= F.col("a.data_actual_end_date"))
        & a_first,
    )
    last_shared = F.least("a.data_actual_end_date", "b.data_actual_end_date")
    return pairs.select(
        F.col("a.currency_rk").alias("currency_rk"),
        F.col("a.data_actual_date").alias("first_start"),
        F.col("b.data_actual_date").alias("second_start"),
        (F.datediff(last_shared, "b.data_actual_date") + 1).alias("overlap_days"),
        F.col("a.reduced_cource").alias("first_rate"),
        F.col("b.reduced_cource").alias("second_rate"),
    )

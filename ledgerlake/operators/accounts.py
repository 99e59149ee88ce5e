"""Versioned account dimension: point-in-time lookups and the daily spine.

An account version is valid from ``data_actual_date`` to
``data_actual_end_date``, both inclusive.  When several versions are valid on
a day, the one with the latest ``data_actual_date`` wins.  Versions per
account are few, so every lookup joins on ``account_rk`` and resolves the
version with ``max_by``; no lookup multiplies a fact by more than an account's
version count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions import clipped_days

ACCOUNT_COLUMNS = (
    "account_rk",
    "data_actual_date",
    "data_actual_end_date",
    "account_number",
    "char_type",
    "currency_rk",
    "currency_code",
)


def _latest_per_account(versions: DataFrame, keys: list[str]) -> DataFrame:
    cols = [c for c in ACCOUNT_COLUMNS if c in versions.columns and c not in keys]
    picked = F.max_by(F.struct(*cols), "data_actual_date").alias("_v")
    return versions.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in cols])


def latest_version(accounts: DataFrame) -> DataFrame:
    """The version with the greatest ``data_actual_date`` of every account."""
    return _latest_per_account(accounts, ["account_rk"]).select(*ACCOUNT_COLUMNS)


def versions_valid_on(accounts: DataFrame, day: dt.date) -> DataFrame:
    """The version of each account valid on ``day`` (latest start if several)."""
    d = F.lit(day)
    valid = accounts.where((F.col("data_actual_date") <= d) & (d <= F.col("data_actual_end_date")))
    return _latest_per_account(valid, ["account_rk"]).select(*ACCOUNT_COLUMNS)


def account_day_spine(
    accounts: DataFrame,
    lo: dt.date,
    hi: dt.date,
    columns: tuple[str, ...] = ("char_type", "currency_rk", "currency_code", "account_number"),
) -> DataFrame:
    """One row per account and day of ``[lo, hi]`` covered by a version.

    The small version table is hash-partitioned by account before it is
    expanded, so the expansion (accounts × days rows) never crosses the
    network; the version valid with the latest start is kept by a window
    over (account, day) inside each partition, and the result stays
    partitioned by ``account_rk`` for the windows that follow.
    """
    cols = list(columns)
    versions = (
        accounts.where((F.col("data_actual_date") <= F.lit(hi)) & (F.col("data_actual_end_date") >= F.lit(lo)))
        .select("account_rk", "data_actual_date", "data_actual_end_date", *cols)
        .repartition("account_rk")
    )
    days = versions.select(
        "account_rk",
        "data_actual_date",
        *cols,
        F.explode(clipped_days("data_actual_date", "data_actual_end_date", lo, hi)).alias("on_date"),
    )
    latest = Window.partitionBy("account_rk", "on_date").orderBy(F.desc("data_actual_date"))
    return (
        days.withColumn("_n", F.row_number().over(latest))
        .where(F.col("_n") == 1)
        .select("account_rk", "on_date", *cols)
    )


def version_as_of(
    facts: DataFrame,
    accounts: DataFrame,
    columns: tuple[str, ...],
    account_col: str = "account_rk",
    date_col: str = "on_date",
    require_valid: bool = False,
    prefix: str = "",
) -> DataFrame:
    """Attach version columns to facts keyed by ``(account_col, date_col)``.

    The chosen version is the one with the latest ``data_actual_date`` on or
    before the fact's date; with ``require_valid`` it must also not have
    ended.  Facts without such a version get NULLs.  ``facts`` must be unique
    on its two key columns (aggregate first), so the join multiplies rows only
    by the account's version count and never by a hot account's postings.
    """
    v = accounts.select(
        F.col("account_rk").alias("_acct"),
        F.col("data_actual_date").alias("_start"),
        F.col("data_actual_end_date").alias("_end"),
        *[F.col(c).alias(f"_c_{c}") for c in columns],
    )
    cond = (F.col(account_col) == F.col("_acct")) & (F.col("_start") <= F.col(date_col))
    if require_valid:
        cond = cond & (F.col(date_col) <= F.col("_end"))
    joined = facts.join(v, cond, "left")
    keep = [c for c in facts.columns]
    picked = F.max_by(F.struct(*[F.col(f"_c_{c}") for c in columns]), "_start").alias("_v")
    others = [c for c in keep if c not in (account_col, date_col)]
    return joined.groupBy(account_col, date_col).agg(
        *[F.any_value(c).alias(c) for c in others], picked
    ).select(
        *keep, *[F.col(f"_v._c_{c}").alias(f"{prefix}{c}") for c in columns]
    )


def version_overlaps(accounts: DataFrame) -> DataFrame:
    """Pairs of distinct versions of one account whose validity shares a day.

    A window over each account's versions, ordered by start, first finds the
    accounts where some version starts before an earlier one has ended.
    Only those accounts' versions are paired, so clean accounts, the vast
    majority, never enter the self-join.
    """
    base = accounts.select(*ACCOUNT_COLUMNS).distinct().withColumn("_row", F.xxhash64(*ACCOUNT_COLUMNS))
    by_start = Window.partitionBy("account_rk").orderBy("data_actual_date", "_row").rowsBetween(
        Window.unboundedPreceding, -1
    )
    flagged = base.withColumn("_prev_end", F.max("data_actual_end_date").over(by_start))
    overlapping = (
        flagged.where(F.col("data_actual_date") <= F.col("_prev_end")).select("account_rk").distinct()
    )
    suspects = base.join(overlapping, "account_rk", "left_semi")
    a = suspects.select(*[F.col(c).alias(f"a_{c}") for c in suspects.columns])
    b = suspects.select(*[F.col(c).alias(f"b_{c}") for c in suspects.columns])
    start = F.greatest(F.col("a_data_actual_date"), F.col("b_data_actual_date"))
    end = F.least(F.col("a_data_actual_end_date"), F.col("b_data_actual_end_date"))
    a_first = (F.col("a_data_actual_date") < F.col("b_data_actual_date")) | (
        (F.col("a_data_actual_date") == F.col("b_data_actual_date")) & (F.col("a__row") < F.col("b__row"))
    )
    return a.join(b, (F.col("a_account_rk") == F.col("b_account_rk")) & (start <= end) & a_first).select(
        F.col("a_account_rk").alias("account_rk"),
        F.col("a_data_actual_date").alias("first_start"),
        F.col("b_data_actual_date").alias("second_start"),
        (F.datediff(end, start) + 1).cast("int").alias("overlap_days"),
    )


def version_periods(accounts: DataFrame, columns: tuple[str, ...], require_valid: bool = True) -> DataFrame:
    """The versions of every account as periods that do not overlap and leave no day out.

    Columns: account_rk, first_day, last_day, valid (some version covers the
    period) and ``columns`` of the version that counts there: of those valid,
    or with ``require_valid`` off of those started, the one that started last.
    Where there is none the columns are NULL.
    """
    starts = accounts.select("account_rk", F.col("data_actual_date").alias("first_day"))
    breaks = starts.unionByName(accounts.select("account_rk", F.date_add("data_actual_end_date", 1).alias("first_day")))
    breaks = breaks.unionByName(accounts.select("account_rk", F.to_date(F.lit("0001-01-01")).alias("first_day"))).distinct()
    following = F.lead("first_day").over(Window.partitionBy("account_rk").orderBy("first_day"))
    periods = breaks.withColumn("last_day", F.coalesce(F.date_sub(following, 1), F.to_date(F.lit("9999-12-31"))))
    versions = accounts.select(
        F.col("account_rk").alias("_account"),
        F.col("data_actual_date").alias("_start"),
        F.col("data_actual_end_date").alias("_end"),
        F.struct(*columns).alias("_version"),
    )
    started = (F.col("account_rk") == F.col("_account")) & (F.col("_start") <= F.col("first_day"))
    covered = F.col("first_day") <= F.col("_end")
    joined = periods.join(versions, started & covered if require_valid else started, "left")
    return (
        joined.groupBy("account_rk", "first_day", "last_day")
        .agg(F.max(F.coalesce(covered, F.lit(False))).alias("valid"), F.max_by("_version", "_start").alias("_version"))
        .select("account_rk", "first_day", "last_day", "valid", *[F.col(f"_version.{c}").alias(c) for c in columns])
    )


def valid_periods(accounts: DataFrame, lo: dt.date, hi: dt.date) -> DataFrame:
    """``(account_rk, first_day, last_day, char_type)``: the valid days of ``[lo, hi]`` as periods that do not overlap.

    The starts and ends of an account's versions cut its valid days into
    periods; each has the type of the version there that started last.
    """
    start, end = F.greatest("data_actual_date", F.lit(lo)), F.least("data_actual_end_date", F.lit(hi))
    versions = accounts.select(
        "account_rk", "data_actual_date", "char_type", start.alias("start"), F.date_add(end, 1).alias("end")
    ).where((F.col("data_actual_end_date") >= F.col("data_actual_date")) & (F.col("start") < F.col("end")))
    account = Window.partitionBy("account_rk")
    cuts = F.array_union(F.collect_set("start").over(account), F.collect_set("end").over(account))
    own = versions.withColumn("cuts", F.array_sort(F.filter(cuts, lambda day: day.between(F.col("start"), F.col("end")))))
    parts = F.transform(
        F.slice("cuts", F.lit(2), F.size("cuts") - 1),
        lambda day, i: F.struct(F.get("cuts", i).alias("first_day"), F.date_sub(day, 1).alias("last_day")),
    )
    dated = F.when(F.col("char_type").isNotNull(), F.col("data_actual_date"))
    return (
        own.select("account_rk", "data_actual_date", "char_type", F.inline(parts))
        .groupBy("account_rk", "first_day", "last_day")
        .agg(F.max_by("char_type", dated).alias("char_type"))
    )


def join_periods(facts: DataFrame, periods: DataFrame, account_col: str, date_col: str, names: dict[str, str]) -> DataFrame:
    """Left-join facts to the period of their account and day; ``names`` maps period columns to new ones.

    A fact meets one period at most, so no fact is lost or repeated, and a
    hot account's facts can be split over tasks by adaptive execution.
    """
    renamed = periods.select(
        F.col("account_rk").alias("_account"),
        F.col("first_day").alias("_first"),
        F.col("last_day").alias("_last"),
        *[F.col(c).alias(n) for c, n in names.items()],
    )
    same = (F.col(account_col) == F.col("_account")) & F.col(date_col).between(F.col("_first"), F.col("_last"))
    return facts.join(renamed, same, "left").drop("_account", "_first", "_last")


def with_day_attributes(
    facts: DataFrame,
    accounts: DataFrame,
    columns: tuple[str, ...],
    sides: dict[str, str],
    date_col: str = "oper_date",
    require_valid: bool = True,
) -> DataFrame:
    """Attach version columns to facts that name accounts in one or more columns.

    ``sides`` maps each account column of ``facts`` to the prefix of the
    attached columns, so ``{"debet_account_rk": "debet_"}`` adds
    ``debet_char_type``.  The facts are read once.
    """
    periods = version_periods(accounts, columns, require_valid)
    for side, prefix in sides.items():
        facts = join_periods(facts, periods, side, date_col, {c: f"{prefix}{c}" for c in columns})
    return facts

"""Chart of accounts: ledger lookups and the ledger's account type.

An account belongs to the second-order ledger account named by the first five
characters of its number.  The chart is a small fixed table (tens of rows), so
it is always safe to broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions import ledger_of
from ledgerlake.functions.accounts import MIXED_CHARACTERISTIC

CHART_COLUMNS = ("chapter", "ledger1_account", "ledger_account_name", "characteristic")


def ledger_text(c: str = "ledger_account"):
    """The ledger account number as its 5-character text."""
    return F.col(c).cast("string")


def latest_chart_version(ledger: DataFrame, columns=("chapter", "ledger_account_name")) -> DataFrame:
    """``ledger_account`` (text) with columns of the version with the latest start."""
    cols = list(columns)
    return ledger.groupBy(ledger_text().alias("ledger_account")).agg(
        F.max_by(F.struct(*cols), "start_date").alias("_v")
    ).select("ledger_account", *[F.col(f"_v.{c}").alias(c) for c in cols])


def chart_as_of(ledger: DataFrame, day: dt.date) -> DataFrame:
    """One version per ledger account valid on ``day``; a NULL end is open."""
    d = F.lit(day)
    valid = ledger.where((F.col("start_date") <= d) & (F.col("end_date").isNull() | (F.col("end_date") >= d)))
    cols = ["start_date", *CHART_COLUMNS]
    return valid.groupBy("ledger_account").agg(F.max_by(F.struct(*cols), "start_date").alias("_v")).select(
        "ledger_account",
        F.col("_v.start_date").alias("start_date"),
        F.col("_v.chapter").alias("chapter"),
        F.col("_v.ledger1_account").alias("ledger1_account"),
        F.col("_v.ledger_account_name").alias("ledger_account_name"),
        F.col("_v.characteristic").alias("characteristic"),
    )


def account_ledger_map(accounts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Every account version with its ledger account, chapter and ledger name."""
    chart = latest_chart_version(ledger)
    versions = accounts.select(
        "account_rk", "data_actual_date", ledger_of("account_number").alias("ledger_account")
    )
    return versions.join(chart, "ledger_account", "left").select(
        "account_rk", "data_actual_date", "ledger_account", "chapter", "ledger_account_name"
    )


def account_types_by_ledger(accounts: DataFrame) -> DataFrame:
    """``(ledger_account, min_type, max_type, n_accounts)`` over the ledger's accounts.

    An account belongs to a ledger account when any of its versions carries
    that prefix; then the types of all its versions count.  Both sides are
    reduced per account before they meet, and the final aggregate keeps only
    a minimum, a maximum and a count, so no group is ever collected.
    """
    members = accounts.select("account_rk", ledger_of("account_number").alias("ledger_account")).distinct()
    types = accounts.groupBy("account_rk").agg(
        F.min("char_type").alias("min_type"), F.max("char_type").alias("max_type")
    )
    return (
        members.join(types, "account_rk")
        .groupBy("ledger_account")
        .agg(
            F.min("min_type").alias("min_type"),
            F.max("max_type").alias("max_type"),
            F.count("*").alias("n_accounts"),
        )
    )


def ledger_characteristic(accounts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Each ledger account's single shared account type, else Latin ``N``."""
    ledgers = ledger.select(ledger_text().alias("ledger_account")).distinct()
    types = account_types_by_ledger(accounts)
    return ledgers.join(types, "ledger_account", "left").select(
        "ledger_account",
        F.when(F.col("min_type") == F.col("max_type"), F.col("min_type"))
        .otherwise(F.lit(MIXED_CHARACTERISTIC))
        .alias("characteristic"),
        F.coalesce(F.col("n_accounts"), F.lit(0)).cast("bigint").alias("n_accounts"),
    )

"""Data-quality views over the posting extract.

Each function takes ``(spark, root)`` and returns a lazy DataFrame.  They are
all single aggregates or joins on account keys, so they run in one or two
shuffles at any scale.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ledgerlake.functions import MONEY, ledger_of, money, parse_date_text
from ledgerlake.operators.accounts import join_periods, version_periods
from ledgerlake.plans.params import DEFAULT_PARAMS
from ledgerlake.sources.tables import LedgerTables

POSTING_VALUES = ("oper_date", "credit_account_rk", "debet_account_rk", "credit_amount", "debet_amount")
# Rules of the posting quarantine, in the order they are checked.
QUARANTINE_RULES = ("null_amount", "out_of_period", "unknown_account", "not_valid", "non_positive")


def duplicate_postings(spark: SparkSession, root: str) -> DataFrame:
    """Groups of postings with identical values, their size and number of source files."""
    postings = LedgerTables(spark, root).postings
    return (
        postings.groupBy(*POSTING_VALUES)
        .agg(F.count("*").alias("copies"), F.count_distinct("source_file").alias("files"))
        .where(F.col("copies") > 1)
    )


def orphan_postings(spark: SparkSession, root: str) -> DataFrame:
    """Accounts used by postings that the account table never describes."""
    t = LedgerTables(spark, root)
    legs = t.postings.select(
        "oper_date",
        F.inline(
            F.array(
                F.struct(F.col("debet_account_rk").alias("account_rk"), F.lit(1).alias("d"), F.lit(0).alias("c")),
                F.struct(F.col("credit_account_rk").alias("account_rk"), F.lit(0).alias("d"), F.lit(1).alias("c")),
            )
        ),
    )
    per_account = legs.groupBy("account_rk").agg(
        F.sum("d").cast("bigint").alias("debit_legs"),
        F.sum("c").cast("bigint").alias("credit_legs"),
        F.min("oper_date").alias("first_oper_date"),
        F.max("oper_date").alias("last_oper_date"),
    )
    known = t.accounts.select("account_rk").distinct()
    return per_account.join(known, "account_rk", "left_anti")


def unbalanced_postings(spark: SparkSession, root: str) -> DataFrame:
    """Postings whose legs differ once each amount is rounded to kopecks."""
    postings = LedgerTables(spark, root).postings
    d = F.round(money("debet_amount"), 2)
    c = F.round(money("credit_amount"), 2)
    return postings.where(F.col("debet_amount").isNotNull() & F.col("credit_amount").isNotNull() & (d != c)).select(
        *POSTING_VALUES, (d - c).cast(MONEY).alias("difference")
    )


def extract_file_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows, date span, arrival time and defects of every delivered posting file."""
    postings = LedgerTables(spark, root).postings
    return postings.groupBy("source_file").agg(
        F.count("*").alias("rows"),
        F.min("oper_date").alias("first_oper_date"),
        F.max("oper_date").alias("last_oper_date"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.count(F.when(F.col("credit_amount").isNull() | F.col("debet_amount").isNull(), 1)).alias(
            "null_amount_rows"
        ),
        F.count(F.when(F.col("credit_account_rk") == F.col("debet_account_rk"), 1)).alias("self_postings"),
    )


def classify_postings(postings: DataFrame, accounts: DataFrame, lo=None, hi=None) -> DataFrame:
    """Postings with ``reason``: the first quarantine rule they fail, NULL if none.

    Every known account has a period for any day, so a posting without one
    names an unknown account.
    """
    lo = lo or DEFAULT_PARAMS.period_start
    hi = hi or DEFAULT_PARAMS.period_end
    periods = version_periods(accounts, ("char_type",))
    joined = postings
    for column, side in (("debet_account_rk", "d"), ("credit_account_rk", "c")):
        joined = join_periods(joined, periods, column, "oper_date", {"valid": f"{side}_valid"})
    reason = (
        F.when(F.col("credit_amount").isNull() | F.col("debet_amount").isNull(), F.lit("null_amount"))
        .when(~F.col("oper_date").between(F.lit(lo), F.lit(hi)), F.lit("out_of_period"))
        .when(F.col("d_valid").isNull() | F.col("c_valid").isNull(), F.lit("unknown_account"))
        .when(~(F.col("d_valid") & F.col("c_valid")), F.lit("not_valid"))
        .when((F.col("credit_amount") <= 0) & (F.col("debet_amount") <= 0), F.lit("non_positive"))
    )
    return joined.select(*postings.columns, reason.alias("reason"))


def posting_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Postings a ledger cannot use, each with its first failing rule."""
    t = LedgerTables(spark, root)
    classified = classify_postings(t.postings, t.accounts)
    return classified.where(F.col("reason").isNotNull()).select(*POSTING_VALUES, "source_file", "reason")


def quarantine_postings(warehouse, postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Write usable postings to the clean table and the rest, with reasons, to quarantine.

    Both tables come from one classified plan, which is checkpointed first so
    the postings are read and classified once for the two writes.  Returns
    the stored quarantine table.
    """
    from ledgerlake.sources.schemas import POSTINGS, TableSpec

    classified = classify_postings(postings, accounts).checkpoint()
    clean_spec = TableSpec(name="ft_posting_f_clean", layer="ds", columns=POSTINGS.columns, write_mode="replace", month_of="oper_date")
    quarantine_spec = TableSpec(
        name="ft_posting_f_quarantine",
        layer="ds",
        columns=(*POSTINGS.columns, ("reason", StringType())),
        write_mode="replace",
        month_of="oper_date",
    )
    warehouse.write(clean_spec, classified.where(F.col("reason").isNull()))
    warehouse.write(quarantine_spec, classified.where(F.col("reason").isNotNull()))
    warehouse.log("ds", "INFO", "ft_posting_f: quarantined postings written")
    return warehouse.read(quarantine_spec)


def posting_quarantine_job(spark: SparkSession, root: str) -> DataFrame:
    """Split the postings of ``root`` into clean and quarantined tables; return the quarantine."""
    from ledgerlake.sources.warehouse import Warehouse

    t = LedgerTables(spark, root)
    stored = quarantine_postings(Warehouse.fresh(spark, "quarantine"), t.postings, t.accounts)
    return stored.select(*POSTING_VALUES, "source_file", "reason")


def rate_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Runs of consecutive days of the year on which a currency has no valid rate.

    Such days convert at 1, which is almost never right for a foreign
    currency.  The rate calendar is a fixed-size table (currencies × days),
    so the window per currency stays small at any ledger size.
    """
    from pyspark.sql import Window

    from ledgerlake.operators.rates import daily_rate_grid

    p = DEFAULT_PARAMS
    missing = daily_rate_grid(LedgerTables(spark, root).rates, p.period_start, p.period_end).where(~F.col("has_rate"))
    run = F.date_sub("on_date", F.row_number().over(Window.partitionBy("currency_rk").orderBy("on_date")))
    return (
        missing.select("currency_rk", "on_date", run.alias("_run"))
        .groupBy("currency_rk", "_run")
        .agg(F.min("on_date").alias("gap_start"), F.max("on_date").alias("gap_end"), F.count("*").alias("days"))
        .select("currency_rk", "gap_start", "gap_end", "days")
    )


def missing_opening_balances(spark: SparkSession, root: str) -> DataFrame:
    """Accounts valid on the opening date that the opening snapshot does not mention."""
    from ledgerlake.operators.accounts import versions_valid_on
    from ledgerlake.plans.marts import snapshot_rows

    t = LedgerTables(spark, root)
    d = DEFAULT_PARAMS.opening_date
    snapshot = snapshot_rows(t.balances).where(F.col("on_date") == F.lit(d)).select("account_rk")
    return versions_valid_on(t.accounts, d).join(snapshot, "account_rk", "left_anti").select(
        "account_rk", "account_number", "char_type", "currency_code"
    )


def broken_references(spark: SparkSession, root: str) -> DataFrame:
    """Ids that refer to an account, currency or ledger account which is missing or not valid on the row's day.

    References are counted per id and day before they meet their parents, so
    an account named by a tenth of all postings is a row per day.
    """
    t = LedgerTables(spark, root)
    snapshot_day = parse_date_text("on_date")

    def references(name: str, rows: DataFrame, day, columns: dict[str, tuple]) -> DataFrame:
        named = [
            F.struct(F.lit(column).alias("column_name"), F.lit(parent).alias("parent"), value.cast("string").alias("id"))
            for column, (parent, value) in columns.items()
        ]
        return rows.select(F.lit(name).alias("table_name"), day.alias("day"), F.inline(F.array(*named)))

    start = F.col("data_actual_date")
    found = [
        references(
            "ft_posting_f", t.postings, F.col("oper_date"), {c: ("account", F.col(c)) for c in ("debet_account_rk", "credit_account_rk")}
        ),
        references(
            "ft_balance_f", t.balances, snapshot_day, {"account_rk": ("account", F.col("account_rk")), "currency_rk": ("currency", F.col("currency_rk"))}
        ),
        references(
            "md_account_d", t.accounts, start, {"currency_rk": ("currency", F.col("currency_rk")), "account_number": ("ledger", ledger_of("account_number"))}
        ),
        references("md_exchange_rate_d", t.rates, start, {"currency_rk": ("currency", F.col("currency_rk"))}),
    ]
    counted = (
        reduce(DataFrame.unionByName, found)
        .where("id is not null and day is not null")
        .groupBy("table_name", "column_name", "parent", "id", "day")
        .agg(F.count("*").alias("rows"))
    )
    parents = reduce(
        DataFrame.unionByName,
        [
            rows.select(F.lit(kind).alias("parent"), F.col(key).cast("string").alias("id"), F.col(first).alias("first"), F.col(last).alias("last"))
            for kind, rows, key, first, last in (
                ("account", t.accounts, "account_rk", "data_actual_date", "data_actual_end_date"),
                ("currency", t.currencies, "currency_rk", "data_actual_date", "data_actual_end_date"),
                ("ledger", t.ledger, "ledger_account", "start_date", "end_date"),
            )
        ],
    )
    p, c = parents.alias("p"), counted.alias("c")
    same = (F.col("c.parent") == F.col("p.parent")) & (F.col("c.id") == F.col("p.id"))
    valid = (F.col("c.day") >= F.col("p.first")) & (F.col("p.last").isNull() | (F.col("c.day") <= F.col("p.last")))
    known = parents.select("parent", "id", F.lit("not_valid").alias("problem")).distinct()
    return (
        c.join(p, same & valid, "left_anti")
        .groupBy("table_name", "column_name", "parent", "id")
        .agg(F.sum("rows").alias("broken_rows"), F.min("day").alias("first_date"), F.max("day").alias("last_date"))
        .join(known, ["parent", "id"], "left")
        .select("table_name", "column_name", "id", F.coalesce("problem", F.lit("unknown")).alias("problem"), "broken_rows", "first_date", "last_date")
    )

"""Account statements: every posting as a line of both accounts that it names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions import money, zero
from ledgerlake.operators.accounts import with_day_attributes
from ledgerlake.plans import marts
from ledgerlake.plans.ledger import Ledger
from ledgerlake.sources import schemas
from ledgerlake.sources.warehouse import Warehouse


def statement_lines(postings: DataFrame) -> DataFrame:
    """A debit line and a credit line for every posting, each with the other account as counterparty."""

    def line(side: str, own: str, other: str, amount: str):
        return F.struct(
            F.col(own).alias("account_rk"),
            F.lit(side).alias("side"),
            F.col(other).alias("counterparty_rk"),
            money(amount).alias("amount"),
        )

    debit = line("debit", "debet_account_rk", "credit_account_rk", "debet_amount")
    credit = line("credit", "credit_account_rk", "debet_account_rk", "credit_amount")
    return postings.select("oper_date", F.inline(F.array(debit, credit)))


def posting_days(ledger: Ledger) -> DataFrame:
    """Number, opening and closing balance of every account on every valid day of the period that it has postings on."""
    p, t = ledger.params, ledger.tables
    sums = marts.sum_legs(marts.posting_legs(t.postings.where(F.col("oper_date").between(F.lit(p.period_start), F.lit(p.period_end)))))
    moves = (F.col("credit_amount") > 0) | (F.col("debet_amount") > 0)
    # Days whose postings move nothing stay, with zeros, so that a span of balances starts on every day with postings.
    sums = sums.withColumns({c: F.when(moves, F.col(c)).otherwise(zero()) for c in ("credit_amount", "debet_amount")})
    turnover = marts.price_turnover(sums, t.balances, t.rates, p.period_start, p.period_end)
    spans = marts.balance_spans(turnover, ledger.opening, t.accounts, p.period_start, p.period_end)
    earlier = F.lag("balance_out").over(Window.partitionBy("account_rk").orderBy("first_day"))
    days = spans.select(
        "account_rk",
        F.col("first_day").alias("on_date"),
        F.coalesce(earlier, zero()).alias("opening_balance"),
        F.col("balance_out").alias("closing_balance"),
    ).where(F.col("on_date") >= F.lit(p.period_start))
    return with_day_attributes(days, t.accounts, ("account_number",), {"account_rk": ""}, date_col="on_date")


def store_statements(warehouse: Warehouse, ledger: Ledger) -> None:
    """Store the statements of the period, a partition for each month.

    Lines meet their balances by account and day, so even the busiest
    account's lines are spread over as many groups as it has days, and
    adaptive execution splits a day that is still too large.
    """
    p = ledger.params
    postings = ledger.tables.postings.where(F.col("oper_date").between(F.lit(p.period_start), F.lit(p.period_end)))
    days = posting_days(ledger).withColumnRenamed("on_date", "oper_date")
    lines = statement_lines(postings).join(days, ["account_rk", "oper_date"], "left")
    warehouse.replace_range(schemas.STATEMENTS, lines, p.period_start, p.period_end)
    warehouse.log("dm", "SUCCESS", f"{schemas.STATEMENTS.name}: stored {p.period_start} to {p.period_end}")


def account_statements(spark: SparkSession, root: str) -> DataFrame:
    """The year's statements of all accounts, read back from their stored table."""
    warehouse = Warehouse.fresh(spark, "statements")
    store_statements(warehouse, Ledger(spark, root))
    return warehouse.read(schemas.STATEMENTS)

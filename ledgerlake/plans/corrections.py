"""Bringing stored marts up to date after exchange rates or posting extracts were corrected."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions import convert
from ledgerlake.operators.rates import changed_periods, rate_calendar, with_account_rate
from ledgerlake.plans import marts
from ledgerlake.plans.jobs import MARTS_LAYER, backfill_balance, last_balances
from ledgerlake.plans.params import DEFAULT_PARAMS, LedgerParams
from ledgerlake.sources import schemas
from ledgerlake.sources.upsert import check_source_keys, merge_upsert
from ledgerlake.sources.warehouse import Warehouse, WarehouseTables


def correct_rates(warehouse: Warehouse, corrections: DataFrame, params: LedgerParams = DEFAULT_PARAMS) -> DataFrame:
    """Merge corrected rate rows into a warehouse and update its turnover and balance marts.

    Turnover is priced again on the days whose rate changed, and balances roll
    on from the first of them; months before it are not touched.  Every step
    replaces rows by what they should be and the rates are stored last, so a
    job that failed is repeated.
    Returns, and stores, a row for each account whose rouble balance changed on
    some day: the first such day, and the last balance before and after.
    """
    tables = WarehouseTables(warehouse)
    check_source_keys(corrections, schemas.RATES.key)
    columns = schemas.RATES.column_names
    rates = merge_upsert(tables.rates, corrections.select(*columns), schemas.RATES.key, check_keys=False)
    changed = changed_periods(tables.rates, rates)
    first, last = changed.agg(F.min("first_day"), F.max("last_day")).first()
    found = first is not None and first <= params.period_end and last >= params.opening_date
    if not found:
        warehouse.write(schemas.RATE_CORRECTION, warehouse.spark.createDataFrame([], schemas.RATE_CORRECTION.schema))
    if first is not None:
        turnover = warehouse.read(schemas.TURNOVER_MART, first, last).where(F.col("on_date").between(F.lit(first), F.lit(last)))
        lo, hi = turnover.agg(F.min("on_date"), F.max("on_date")).first()
        if lo is not None:
            priced = marts.price_turnover(turnover.drop("credit_amount_rub", "debet_amount_rub"), tables.balances, rates, lo, hi)
            warehouse.replace_range(schemas.TURNOVER_MART, priced, lo, hi)
    if found:
        _roll_changed(warehouse, tables, rates, first, last, params)
    warehouse.upsert(schemas.RATES, corrections)
    warehouse.log(MARTS_LAYER, "INFO", f"{schemas.RATES.name}: corrected, marts updated from {first}")
    return warehouse.read(schemas.RATE_CORRECTION)


def _roll_changed(warehouse: Warehouse, tables, rates: DataFrame, first, last, params: LedgerParams) -> None:
    """Replace the balances from ``first`` on, after rates up to ``last`` changed; store whose rouble balance changed.

    Balances at the former and at the new rates roll side by side over spans
    of days, so stored days need not be joined with new ones.
    """
    spec, end, old = schemas.BALANCE_MART, params.period_end, "old_balance_rub"
    if first <= params.opening_date:
        start = params.opening_date
        former = marts.opening_balances(tables.balances, tables.rates, start).select("account_rk", F.col("balance_out_rub").alias(old))
        opening = marts.opening_balances(tables.balances, rates, start).join(former, "account_rk")
    else:
        start = first
        opening = last_balances(warehouse, first).withColumn(old, F.col("balance_out_rub"))
    lo = max(start, params.period_start)
    turnover = warehouse.read(schemas.TURNOVER_MART, lo, end)
    repriced = F.col("on_date").between(F.lit(first), F.lit(last))
    rouble_columns = ("debet_amount_rub", "credit_amount_rub")
    at_former_rates = with_account_rate(turnover.where(repriced), tables.balances, rate_calendar(tables.rates, lo, max(lo, min(last, end))))
    both = at_former_rates.withColumns({f"old_{c}": convert(c.removesuffix("_rub"), "rate") for c in rouble_columns}).drop("rate")
    both = both.unionByName(turnover.where(~repriced).withColumns({f"old_{c}": F.col(c) for c in rouble_columns}))
    moved_by = marts.MOVED_BY | {old: tuple(f"old_{c}" for c in rouble_columns)}
    spans = marts.balance_spans(both, opening, tables.accounts, lo, end, moved_by).where(F.col("first_day") >= F.lit(start))
    spans = warehouse.stage(spans, "spans")
    changed_day = F.when(~F.col(old).eqNullSafe(F.col("balance_out_rub")), F.col("first_day"))
    changes = (
        spans.groupBy("account_rk")
        .agg(
            F.min(changed_day).alias("first_changed_day"),
            F.max_by(old, "first_day").alias(old),
            F.max_by("balance_out_rub", "first_day").alias("new_balance_rub"),
        )
        .where(F.col("first_changed_day").isNotNull())
    )
    warehouse.write(schemas.RATE_CORRECTION, changes)
    warehouse.replace_range(spec, marts.days_of(spans), start, end)


def replace_files(warehouse: Warehouse, delivered: DataFrame, params: LedgerParams = DEFAULT_PARAMS) -> DataFrame:
    """Replace the stored postings of every extract file in ``delivered`` and update both marts.

    Only months with postings of these files are rewritten; turnover is summed
    again over their days, and balances roll on from the first.  Returns a row
    for each account-day whose turnover changed, with its sums and balance
    before and after.  Files that hold what is stored already change nothing.
    """
    tables, spec = WarehouseTables(warehouse), schemas.POSTINGS
    delivered = delivered.select(*spec.column_names)
    files = delivered.select("source_file").distinct()
    replaced = warehouse.read(spec).join(files, "source_file", "left_semi").select("oper_date")
    days = replaced.unionByName(delivered.select("oper_date")).groupBy(F.to_date(F.trunc("oper_date", "month")).alias("month"))
    spans = days.agg(F.min("oper_date"), F.max("oper_date")).collect()
    months = [r[0] for r in spans]
    lo, hi = min((r[1] for r in spans), default=params.period_start), max((r[2] for r in spans), default=params.period_start)
    others = warehouse.read_months(spec, months).join(files, "source_file", "left_anti").select(*spec.column_names)
    names = [f"{spec.name}: replaced {r[0]}" for r in files.orderBy("source_file").collect()]
    warehouse.replace_months(spec, others.unionByName(delivered), months)
    warehouse.log_many("ds", [("INFO", name) for name in names])

    turnover = marts.turnover_mart(warehouse.read(spec, lo, hi), tables.balances, tables.rates, lo, hi)
    turnover = warehouse.stage(turnover, "turnover")
    keys, amounts = ["on_date", "account_rk"], ("debet_amount", "credit_amount")

    def sums(rows: DataFrame, state: str) -> DataFrame:
        return rows.select(*keys, *[F.col(a).alias(f"{state}_{a}") for a in amounts])

    def balances(state: str) -> DataFrame:
        return warehouse.read(schemas.BALANCE_MART, lo, hi).select(*keys, F.col("balance_out").alias(f"{state}_balance"))

    before = warehouse.read(schemas.TURNOVER_MART, lo, hi).where(F.col("on_date").between(F.lit(lo), F.lit(hi)))
    both = sums(before, "old").join(sums(turnover, "new"), keys, "full").na.fill(0)
    differs = F.lit(False)
    for a in amounts:
        differs |= F.col(f"old_{a}") != F.col(f"new_{a}")
    changed = warehouse.stage(both.where(differs).join(balances("old"), keys, "left"), "changed")
    warehouse.replace_range(schemas.TURNOVER_MART, turnover, lo, hi)
    start = max(lo, params.period_start)
    if start <= params.period_end:
        backfill_balance(warehouse, tables, warehouse.read(schemas.TURNOVER_MART, start, params.period_end), start, params.period_end)
    columns = [f"{state}_{a}" for a in amounts for state in ("old", "new")]
    return changed.join(balances("new"), keys, "left").select(*keys, *columns, "old_balance", "new_balance")

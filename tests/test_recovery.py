"""Jobs recover from failed writes, stop on bad inputs and keep text as it is."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators.accounts import with_day_attributes
from ledgerlake.plans import marts
from ledgerlake.sources import schemas
from ledgerlake.sources.warehouse import Warehouse


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def test_a_table_can_be_written_after_a_write_failed(spark):
    warehouse = Warehouse.fresh(spark, "test")
    good = spark.createDataFrame([(1, day("2024-01-01"))], "currency_rk bigint, data_actual_date date")
    columns = {n: F.lit(None).cast(t) for n, t in schemas.CURRENCIES.columns if n not in good.columns}
    good = good.withColumns(columns)
    broken = good.withColumn("currency_rk", F.when(F.rand() < 2, F.raise_error(F.lit("made to fail"))).otherwise(F.lit(1)))
    with pytest.raises(Exception, match="made to fail"):
        warehouse.write(schemas.CURRENCIES, broken)
    assert warehouse.read(schemas.CURRENCIES).count() == 0
    warehouse.write(schemas.CURRENCIES, good)
    assert warehouse.read(schemas.CURRENCIES).count() == 1


def test_two_openings_of_an_account_fail_the_roll_by_name(spark):
    money = "decimal(23,8)"
    opening = spark.sql(
        f"select date'2023-12-31' on_date, 7L account_rk, cast(b as {money}) balance_out, cast(b as {money}) balance_out_rub from values (1), (2) t(b)"
    )
    accounts = spark.sql("select 7L account_rk, date'2023-01-01' data_actual_date, date'2050-12-31' data_actual_end_date, 'А' char_type")
    turnover = spark.sql(
        f"select date'2024-01-01' on_date, 7L account_rk, cast(0 as {money}) debet_amount, cast(0 as {money}) credit_amount, "
        f"cast(0 as {money}) debet_amount_rub, cast(0 as {money}) credit_amount_rub"
    )
    with pytest.raises(Exception, match="account 7 on 2023-12-31"):
        marts.roll_daily_balances(turnover, opening, accounts, day("2024-01-01"), day("2024-01-03")).collect()


def test_postings_meet_the_version_that_counts_on_their_day(spark):
    versions = [
        (1, "2024-01-01", "2024-12-31", "long"),
        (1, "2024-03-01", "2024-03-10", "nested"),
        (1, "2025-02-01", "2025-03-01", "after a gap"),
    ]
    accounts = spark.createDataFrame([(a, day(s), day(e), t) for a, s, e, t in versions], "account_rk bigint, data_actual_date date, data_actual_end_date date, char_type string")
    days = {"2023-12-31": None, "2024-02-29": "long", "2024-03-01": "nested", "2024-03-10": "nested", "2024-03-11": "long", "2025-01-15": None, "2025-03-01": "after a gap"}
    facts = spark.createDataFrame([(a, day(d)) for d in days for a in (1, 1, 2)], "a bigint, oper_date date")
    got = with_day_attributes(facts, accounts, ("char_type",), {"a": "a_"}).collect()
    assert len(got) == len(days) * 3
    assert {(r.a, str(r.oper_date), r.a_char_type) for r in got} == {(1, d, t) for d, t in days.items()} | {(2, d, None) for d in days}
    started = with_day_attributes(facts.where("a = 1"), accounts, ("char_type",), {"a": "a_"}, require_valid=False)
    assert {str(r.oper_date): r.a_char_type for r in started.collect()}["2024-03-11"] == "nested"

"""Conforming, validating, upserting and loading extracts, on rows built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from ledgerlake.sources import schemas
from ledgerlake.sources.conform import LoadRejected, SchemaMismatch, check_constraints, conform, validate
from ledgerlake.sources.upsert import DuplicateSourceKeys, merge_upsert

BALANCE_TEXT = "ON_DATE string, Balance_Out string, account_rk string, currency_rk string"


def test_conform_binds_by_name_and_parses_dates(spark):
    raw = spark.createDataFrame(
        [("31.12.2023", "1.5", "7", "101"), ("2023-12-31", None, "8", None), ("2024-6-30", "-2", "9", "104"), ("31/12/2023", "3", "x", "1")],
        BALANCE_TEXT,
    )
    rows = conform(raw, schemas.BALANCES).collect()
    assert [tuple(r) for r in rows] == [
        (dt.date(2023, 12, 31), 7, 101, 1.5),
        (dt.date(2023, 12, 31), 8, None, None),
        (dt.date(2024, 6, 30), 9, 104, -2.0),
        (None, None, 1, 3.0),
    ]


def test_conform_pads_missing_and_rejects_unknown(spark):
    raw = spark.createDataFrame([(7, "31.12.2023")], "account_rk bigint, on_date string")
    assert conform(raw, schemas.BALANCES).columns == ["on_date", "account_rk", "currency_rk", "balance_out"]
    assert conform(raw, schemas.BALANCES).first().balance_out is None
    with pytest.raises(SchemaMismatch):
        conform(raw.withColumn("extra", raw.account_rk), schemas.BALANCES)


def test_validate_rejects_each_rule(spark):
    good = ("2024-01-01", "2050-12-31", 1, "40817810000000000001", "П", 101, "810")
    schema = "data_actual_date string, data_actual_end_date string, account_rk bigint, account_number string, char_type string, currency_rk bigint, currency_code string"

    def rows(*extra):
        return conform(spark.createDataFrame([good, good, *extra], schema), schemas.ACCOUNTS)

    validate(rows(), schemas.ACCOUNTS)
    for bad, reason in (
        (("2024-01-02", None, 2, "40817810000000000002", "П", 101, "810"), "not_null"),
        (("2024-01-02", "2050-12-31", 3, "408178100000000000030", "П", 101, "810"), "max_length"),
        (("2024-01-02", "2050-12-31", 4, "40817810000000000004", "АП", 101, "810"), "max_length"),
        (("2024-01-01", "2050-12-31", 1, "40817810000000000001", "А", 101, "810"), "duplicate_key"),
    ):
        with pytest.raises(LoadRejected, match=reason):
            validate(rows(bad), schemas.ACCOUNTS)


def test_check_constraints_counts_raw_violations(spark):
    raw = spark.createDataFrame(
        [("31.12.2023", "1", "7", "101"), ("2023-12-31", "2", "7", "101"), ("bad", "3", None, "101")], BALANCE_TEXT
    )
    found = {(rule, col): n for rule, col, n in check_constraints(raw, schemas.BALANCES)}
    assert found == {("not_null", "account_rk"): 1, ("bad_date", "on_date"): 1, ("duplicate_key", "on_date,account_rk"): 2}


def test_merge_upsert_replaces_inserts_and_keeps(spark):
    schema = "k bigint, d date, v double"
    target = spark.createDataFrame([(1, dt.date(2024, 1, 1), 1.0), (2, dt.date(2024, 1, 1), 2.0)], schema)
    source = spark.createDataFrame([(2, dt.date(2024, 1, 1), None), (3, dt.date(2024, 1, 1), 3.0), (3, dt.date(2024, 1, 1), 3.0)], schema)
    once = merge_upsert(target, source, ["k", "d"])
    twice = merge_upsert(once, source, ["k", "d"])
    expected = [(1, dt.date(2024, 1, 1), 1.0), (2, dt.date(2024, 1, 1), None), (3, dt.date(2024, 1, 1), 3.0)]
    assert sorted(map(tuple, once.collect()), key=lambda r: r[0]) == expected
    assert sorted(map(tuple, twice.collect()), key=lambda r: r[0]) == expected
    clash = source.unionByName(spark.createDataFrame([(3, dt.date(2024, 1, 1), 4.0)], schema))
    with pytest.raises(DuplicateSourceKeys):
        merge_upsert(target, clash, ["k", "d"])


def test_opening_balances_keep_every_distinct_row_of_the_date(spark):
    from ledgerlake.plans.marts import opening_balances

    schema = "on_date string, account_rk bigint, currency_rk bigint, balance_out double"
    # Made up for the test: a repeated row, one account with two balances, and an unreadable date.
    rows = [("31.12.2023", 7, 101, 1.0), ("2023-12-31", 7, 101, 1.0), ("2023-12-31", 8, 101, 2.0), ("31.12.2023", 8, 101, 3.0), ("?", 9, 101, 1.0)]
    rates = spark.createDataFrame([], "currency_rk bigint, data_actual_date date, data_actual_end_date date, reduced_cource double")
    got = opening_balances(spark.createDataFrame(rows, schema), rates, dt.date(2023, 12, 31))
    assert sorted((r.account_rk, float(r.balance_out)) for r in got.collect()) == [(7, 1.0), (8, 2.0), (8, 3.0)]

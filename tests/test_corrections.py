"""Stored marts after corrections and repairs equal marts built anew."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerlake.plans import corrections
from ledgerlake.plans.ledger import Ledger
from ledgerlake.sources import schemas
from ledgerlake.sources.tables import LedgerTables
from ledgerlake.sources.warehouse import Warehouse
from ledgerlake.streaming.extracts import delivered_spec, merge_delivery
from tests.small_ledger import random_ledger, write_ledger

LO, HI = dt.date(2024, 1, 1), dt.date(2024, 12, 31)


@pytest.fixture(scope="module")
def raw(spark, tmp_path_factory):
    data = random_ledger(31, days=70, n_accounts=9)
    # The made-up rates hold a row without an end that shares its start with another; keep one row per key.
    data["rates"] = [r for r in data["rates"] if r[1] is not None]
    return LedgerTables(spark, write_ledger(spark, str(tmp_path_factory.mktemp("corrections")), data))


def _rows(df) -> list:
    return sorted(map(tuple, df.select(*sorted(df.columns)).collect()), key=repr)


def _assert_rebuilt(warehouse, raw) -> None:
    ledger = Ledger(raw.spark, tables=raw)
    assert _rows(warehouse.read(schemas.TURNOVER_MART)) == _rows(ledger.turnover)
    assert _rows(warehouse.read(schemas.BALANCE_MART)) == _rows(ledger.daily_balances)


def test_deliveries_apply_in_order_once_and_only_if_valid(spark):
    warehouse, spec = Warehouse.fresh(spark, "test-deliveries"), schemas.RATES
    days = [dt.date(2024, month, 1) for month in (1, 2, 3)]

    def delivery(*rows):
        return spark.createDataFrame([(days[0], days[1], currency, rate, "840") for currency, rate in rows], spec.schema)

    assert merge_delivery(warehouse, spec, delivery((1, 10.0), (2, 20.0), (2, 20.0)), days[0])
    assert merge_delivery(warehouse, spec, delivery((1, 11.0)), days[2])
    # Made up for the test: two rows clash on their key.
    assert not merge_delivery(warehouse, spec, delivery((2, 1.0), (2, 2.0)), days[2])
    assert merge_delivery(warehouse, spec, delivery((1, 10.5), (3, 30.0)), days[1])
    got = warehouse.read(delivered_spec(spec)).select("currency_rk", "reduced_cource", "delivered_on")
    assert _rows(got) == [(1, days[2], 11.0), (2, days[0], 20.0), (3, days[1], 30.0)]
    assert warehouse.read_log().where("log_level = 'ERROR'").count() == 1

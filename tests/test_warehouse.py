"""Stored tables are replaced by month, and the log tells how each run ended."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from ledgerlake.sources import schemas
from ledgerlake.sources.warehouse import OPEN_MONTHS, Warehouse, _months_side_by_side

TURNOVER_ROW = "on_date date, account_rk bigint, credit_amount double, credit_amount_rub double, debet_amount double, debet_amount_rub double"


def _turnover(spark, *days: dt.date, amount: float = 1.0):
    return spark.createDataFrame([(d, 1, amount, amount, 0.0, 0.0) for d in days], TURNOVER_ROW)


def _stored(warehouse):
    return sorted((r.on_date, float(r.credit_amount)) for r in warehouse.read(schemas.TURNOVER_MART).collect())


def _files(warehouse, month: str) -> set[str]:
    folder = warehouse.table_path(schemas.TURNOVER_MART).removeprefix("file:")
    return {f for f in os.listdir(f"{folder}/month={month}") if f.endswith(".parquet")}


JAN, FEB, MAR = (dt.date(2024, month, 10) for month in (1, 2, 3))


def test_a_write_replaces_the_whole_table_and_may_read_it(spark):
    warehouse = Warehouse.fresh(spark, "test-write")
    spec = schemas.TURNOVER_MART
    assert warehouse.read(spec).count() == 0
    warehouse.write(spec, _turnover(spark, JAN, FEB))
    stored = warehouse.read(spec)
    assert dict(stored.dtypes)["credit_amount"] == "decimal(23,8)" and stored.columns == spec.column_names
    warehouse.write(spec, stored.where(F.col("on_date") == F.lit(FEB)).withColumn("credit_amount", F.col("credit_amount") + 1))
    assert _stored(warehouse) == [(FEB, 2.0)]
    assert spark.sql(f"select count(*) from {warehouse.schema}.{spec.name}").first()[0] == 1


def test_replace_range_clears_empty_days_and_leaves_other_months_alone(spark):
    warehouse = Warehouse.fresh(spark, "test-range")
    spec = schemas.TURNOVER_MART
    days = [dt.date(2024, 2, d) for d in range(1, 6)]
    warehouse.write(spec, _turnover(spark, JAN, *days, MAR))
    before = _files(warehouse, "2024-01-01")
    for _ in range(2):
        warehouse.replace_range(spec, _turnover(spark, days[2], amount=30.0), days[1], dt.date(2024, 3, 31))
    assert _stored(warehouse) == [(JAN, 1.0), (days[0], 1.0), (days[2], 30.0)]
    assert _files(warehouse, "2024-01-01") == before


def test_facts_are_written_where_they_are_and_not_shuffled(spark):
    warehouse = Warehouse.fresh(spark, "test-spread")
    days = F.lit(JAN).alias("on_date"), F.col("id").alias("account_rk")
    amounts = [F.lit(1.0).alias(c) for c in schemas.TURNOVER_MART.column_names[2:]]
    warehouse.write(schemas.TURNOVER_MART, spark.range(0, 400, 1, 4).select(*days, *amounts))
    assert len(_files(warehouse, "2024-01-01")) == 4 and len(_stored(warehouse)) == 400


def test_a_later_session_finds_the_stored_tables(spark):
    warehouse = Warehouse.fresh(spark, "test-reopen")
    warehouse.write(schemas.TURNOVER_MART, _turnover(spark, JAN, FEB))
    spark.sql(f"DROP TABLE {warehouse.table_name(schemas.TURNOVER_MART)}")
    assert _stored(Warehouse(spark, warehouse.root)) == [(JAN, 1.0), (FEB, 1.0)]


def test_a_run_ends_with_the_outcome_of_its_own_log_rows(spark):
    warehouse = Warehouse.fresh(spark, "test-run")
    outcomes = []
    for level in ("ERROR", "INFO"):
        with warehouse.run("ds", "load") as run:
            warehouse.log("ds", level, "message")
        outcomes.append(run.status)
    with pytest.raises(ValueError, match="made up"), warehouse.run("ds", "load"):
        raise ValueError("made up for the test")
    assert outcomes == ["FAILED", "SUCCESS"]
    levels = [r.log_level for r in warehouse.read_log().orderBy("log_date").collect()]
    assert levels == ["ERROR", "FAILED", "INFO", "SUCCESS", "ERROR", "FAILED"]


def test_log_is_append_only(spark):
    warehouse = Warehouse.fresh(spark, "test-log")
    warehouse.log("ds", "INFO", "first")
    warehouse.log_many("dm", [("SUCCESS", "second"), ("ERROR", "third")])
    log = warehouse.read_log()
    assert log.count() == 3
    assert log.where(F.col("log_layer") == "dm").count() == 2
    assert dict(log.dtypes)["log_date"] == "timestamp_ntz"


def test_months_are_written_without_sorting_rows_by_month(spark):
    warehouse, spec = Warehouse.fresh(spark, "test-months"), schemas.TURNOVER_MART
    name, setting = warehouse.table_name(spec), "spark.sql.maxConcurrentOutputFileWriters"
    given = spark.conf.get(setting, None)
    with _months_side_by_side(spark), _months_side_by_side(spark):
        assert "Sort" not in spark.sql(f"EXPLAIN INSERT INTO {name} SELECT * FROM {name}").first()[0]
    assert spark.conf.get(setting, None) == given
    # More months in one task than it keeps files open for.
    days = [dt.date(2020 + i // 12, i % 12 + 1, 7) for i in range(OPEN_MONTHS + 5)]
    warehouse.write(spec, _turnover(spark, *days, *days).coalesce(1))
    assert _stored(warehouse) == sorted([(d, 1.0) for d in days] * 2)


def test_stored_and_staged_rows_are_compressed_densely(spark):
    warehouse = Warehouse.fresh(spark, "compression")
    warehouse.write(schemas.TURNOVER_MART, _turnover(spark, dt.date(2024, 1, 5)))
    staged = warehouse.stage(warehouse.read(schemas.TURNOVER_MART), "staged").inputFiles()
    names = [*_files(warehouse, "2024-01-01"), *staged]
    assert len(names) > 1 and all(name.endswith(".zstd.parquet") for name in names)


def test_tasks_of_a_write_read_little_at_a_time(spark):
    setting = "spark.sql.files.maxPartitionBytes"
    given = spark.conf.get(setting, None)
    with _months_side_by_side(spark):
        assert int(spark.conf.get(setting)) <= 32 << 20
    assert spark.conf.get(setting, None) == given

"""Properties of the monthly reports on the sf0.01 tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerlake.plans import reports


def test_each_month_opens_with_the_previous_close(spark, sf001):
    months = reports.trial_balance_all_months(spark, sf001)
    assert months.select("from_date").distinct().count() == 12
    assert months.groupBy("ledger_account").count().where(F.col("count") != 12).count() == 0
    prev = months.select(
        "ledger_account",
        F.add_months("from_date", 1).alias("from_date"),
        *[F.col(f"balance_out_{s}").alias(f"prev_{s}") for s in ("rub", "val", "total")],
    )
    joined = months.join(prev, ["ledger_account", "from_date"])
    assert joined.count() == months.count() - months.select("ledger_account").distinct().count()
    for s in ("rub", "val", "total"):
        assert joined.where(F.col(f"balance_in_{s}") != F.col(f"prev_{s}")).count() == 0


def test_january_equals_the_single_month_report(spark, sf001):
    january = reports.trial_balance_all_months(spark, sf001).where(F.col("from_date") == "2024-01-01")
    single = reports.trial_balance(spark, sf001)
    assert january.exceptAll(single).count() == 0 and single.exceptAll(january).count() == 0

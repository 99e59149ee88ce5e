"""Views over the job log: newest entries, run status and daily error counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.sources.tables import LedgerTables

# Number of newest log rows that decide a layer's status.
STATUS_DEPTH = 3
ERROR_LEVEL = "ERROR"
FAILED_LEVEL = "FAILED"


def newest_entries(log: DataFrame, k: int = STATUS_DEPTH) -> DataFrame:
    """The ``k`` newest rows of each layer, ranked from 1.

    Ties in time are broken by level, then message, by code point with NULL
    last.  The filter on the rank lets Spark keep only ``k`` rows per layer
    in every map task before the shuffle.
    """
    order = Window.partitionBy("log_layer").orderBy(
        F.desc("log_date"), F.asc_nulls_last("log_level"), F.asc_nulls_last("log_message")
    )
    return (
        log.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("log_layer", F.col("rank").cast("int").alias("rank"), "log_level", "log_date", "log_message")
    )


def layer_status(log: DataFrame, k: int = STATUS_DEPTH) -> DataFrame:
    """FAILED when one of a layer's ``k`` newest rows is an ERROR, else SUCCESS."""
    return newest_entries(log, k).groupBy("log_layer").agg(
        F.when(F.max(F.col("log_level") == ERROR_LEVEL), F.lit("FAILED")).otherwise(F.lit("SUCCESS")).alias("status")
    )


def latest_log_entries(spark: SparkSession, root: str) -> DataFrame:
    """The three newest log rows of each job layer."""
    return newest_entries(LedgerTables(spark, root).audit_log)


def run_status(spark: SparkSession, root: str) -> DataFrame:
    """Whether each layer's latest run succeeded, judged by its newest log rows."""
    return layer_status(LedgerTables(spark, root).audit_log)


def log_error_summary(spark: SparkSession, root: str) -> DataFrame:
    """Errors and failures per layer and day, with the first such entry's time."""
    log = LedgerTables(spark, root).audit_log
    bad = log.where(F.col("log_level").isin(ERROR_LEVEL, FAILED_LEVEL))
    return bad.groupBy("log_layer", F.to_date("log_date").alias("log_day")).agg(
        F.count(F.when(F.col("log_level") == ERROR_LEVEL, 1)).alias("errors"),
        F.count(F.when(F.col("log_level") == FAILED_LEVEL, 1)).alias("failures"),
        F.min("log_date").alias("first_error_at"),
    )

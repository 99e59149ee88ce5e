"""Keyed extracts as a stream of deliveries, merged into their detail tables in order."""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from ledgerlake.plans.loaders import DETAIL_LAYER, prepare
from ledgerlake.sources.conform import LoadRejected, SchemaMismatch, validate
from ledgerlake.sources.schemas import TableSpec
from ledgerlake.sources.warehouse import ERROR, SUCCESS, Warehouse
from ledgerlake.streaming.postings import run_to_end

DELIVERED = "delivered_on"


def delivered_spec(spec: TableSpec) -> TableSpec:
    """The detail table that also keeps when each row was last delivered."""
    return dataclasses.replace(spec, name=f"{spec.name}_delivered", columns=(*spec.columns, (DELIVERED, DateType())))


def merge_delivery(warehouse: Warehouse, spec: TableSpec, extract: DataFrame, delivered_on: dt.date) -> bool:
    """Validate one delivery and upsert it on the table's key; log the outcome.

    A row replaces a stored one only if that is not from a later delivery, so
    deliveries that come twice, or again after newer ones, change nothing.  A
    delivery that breaks a rule of the table is left out as a whole.
    """
    target, title = delivered_spec(spec), f"{spec.name}: delivery of {delivered_on}"
    try:
        rows = prepare(extract, spec)
        validate(rows, spec, raw=extract)
    except (LoadRejected, SchemaMismatch) as err:
        warehouse.log(DETAIL_LAYER, ERROR, f"{title} rejected: {err}")
        return False
    newer = warehouse.read(target).where(F.col(DELIVERED) > F.lit(delivered_on)).select(*spec.key)
    warehouse.upsert(target, rows.join(newer, list(spec.key), "left_anti").withColumn(DELIVERED, F.lit(delivered_on)))
    warehouse.log(DETAIL_LAYER, SUCCESS, f"{title} merged")
    return True


def merge_arrivals(spark: SparkSession, arrivals: str, warehouse: Warehouse, spec: TableSpec) -> None:
    """Merge every delivery that arrived since the last run, oldest first.

    ``arrivals`` holds a folder ``delivered_on=<date>`` of Parquet files for
    each delivery.  The query's checkpoint remembers which files are merged; a
    batch that was written but not yet remembered is merged again to the same
    result.
    """
    columns = ", ".join(f"{n} {'string' if n in spec.date_text else t.simpleString()}" for n, t in spec.columns)
    stream = spark.readStream.schema(f"{columns}, {DELIVERED} date").parquet(arrivals)

    def merge(batch: DataFrame, _: int) -> None:
        for (day,) in sorted(batch.select(DELIVERED).distinct().collect()):
            merge_delivery(warehouse, spec, batch.where(F.col(DELIVERED) == F.lit(day)).drop(DELIVERED), day)

    run_to_end(stream, merge, f"{warehouse.root}/streams/{spec.name}")

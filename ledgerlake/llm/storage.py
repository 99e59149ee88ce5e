"""Intermediate results in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from ledgerlake.sources.warehouse import work_root


def stored(rows: DataFrame) -> DataFrame:
    """Write ``rows`` as Parquet under the session's checkpoint folder and read them back.

    This cuts the lineage: a lost executor costs a read, not a new run of
    what came before.
    """
    spark = rows.sparkSession
    path = f"{work_root(spark)}/corpus-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)

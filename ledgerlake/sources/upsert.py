"""Keyed upsert of a source into a target table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class DuplicateSourceKeys(ValueError):
    """The source holds two different rows with one key."""


def check_source_keys(source: DataFrame, keys: list[str] | tuple[str, ...]) -> None:
    """Raise if the source holds two different rows with one key."""
    if not source.distinct().groupBy(*keys).count().where(F.col("count") > 1).isEmpty():
        raise DuplicateSourceKeys(f"source rows disagree on key ({', '.join(keys)})")


def merge_upsert(
    target: DataFrame, source: DataFrame, keys: list[str] | tuple[str, ...], check_keys: bool = True
) -> DataFrame:
    """Target rows whose key the source lacks, plus every distinct source row.

    A matched key takes every source value, even NULL; new keys are added;
    nothing is deleted.  Exact repeats in the source collapse, and two
    different source rows with one key raise before anything is returned.
    The anti-join and the union are one plan: target and source are each
    shuffled once on the key.  ``check_keys=False`` skips the clash check for
    a source already validated on its key.
    """
    keys = list(keys)
    src = source.select(*target.columns).distinct()
    if check_keys:
        check_source_keys(src, keys)
    kept = target.join(src.select(*keys), keys, "left_anti").select(*target.columns)
    return kept.unionByName(src)

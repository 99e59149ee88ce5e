"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.storage import stored


def _with_least(links: DataFrame) -> DataFrame:
    """Each link (a, b) with ``low``, the least of a and all that a is linked to."""
    least = links.groupBy("a").agg(F.min("b").alias("low"))
    return links.join(least, "a").withColumn("low", F.least("a", "low"))


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in the columns a and b of ``links``.

    ``component`` is the smallest id reachable.  Links are rewired in turns,
    first from larger neighbours and then from smaller ones to the least
    neighbour, until every component is a star.  A turn costs two joins on
    rows that never outnumber the links, and a hub's rows are spread by
    skew-join handling because only its minimum is aggregated.  Links with a
    null end and links of an id to itself are ignored.
    """
    links = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _with_least(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        smaller = _with_least(larger).select(
            F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("link")
        )
        links = stored(smaller.select("link.*").where("a <> b").distinct())
    members = links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return members.unionByName(links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())

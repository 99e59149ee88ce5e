"""Compare all members of candidate families, block against block.

A family is a set of rows that may be linked with each other but with nothing
outside.  Large families are cut into blocks, and each pair of blocks is one
group of work, so no task ever holds a whole family.  Links are counted where
they are found; only one row per member and block pair leaves a task.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Members of a block; a pair of blocks makes a matrix of at most its square.
BLOCK_MEMBERS = 1024

FOUND = "member long, n_links long, linked_to long"


def assign_blocks(members: DataFrame) -> DataFrame:
    """Add ``blocks``, the number of blocks of the row's family, and ``block``, its own."""
    sizes = members.groupBy("family").agg(F.ceil(F.count("*") / BLOCK_MEMBERS).cast("int").alias("blocks"))
    return members.join(sizes, "family").withColumn("block", F.pmod(F.xxhash64("member"), "blocks").cast("int"))


def _labels(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix, the least row reachable through true entries."""
    n = len(linked)
    labels = np.arange(n)
    while True:
        least = np.minimum(labels, np.where(linked, labels[None, :], n).min(axis=1, initial=n))
        least = least[least]
        if (least == labels).all():
            return labels
        labels = least


def compare_families(
    members: DataFrame, payload: str, linked: Callable[[pa.ChunkedArray], np.ndarray], groups: int
) -> DataFrame:
    """Count each member's links and join linked members into stars.

    ``members`` has family, blocks, block, member (long), copies (rows that
    the member stands for) and the column ``payload``; ``linked`` turns an
    array of payloads into a symmetric matrix of truth values.  Families of
    one block are gathered into ``groups`` groups.
    """

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        column = {c: table[c].to_numpy() for c in ("family", "member", "copies", "block", "other")}
        out = []
        order = np.argsort(column["family"], kind="stable")
        for rows in np.split(order, np.flatnonzero(np.diff(column["family"][order])) + 1):
            matrix = linked(table[payload].take(pa.array(rows))).copy()
            np.fill_diagonal(matrix, False)
            block = column["block"][rows]
            if (column["other"][rows] != block).any():  # two blocks: each one's own pairs belong to another group
                matrix &= block[:, None] != block[None, :]
            member = column["member"][rows]
            labels = _labels(matrix)
            out.append((member, matrix @ column["copies"][rows], member[labels]))
        return pa.table([np.concatenate([x[k] for x in out]).astype(np.int64) for k in range(3)], ["member", "n_links", "linked_to"])

    alone = F.col("blocks") == 1
    spread = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    keyed = spread.select(
        "*",
        alone.alias("alone"),
        F.when(alone, F.pmod(F.xxhash64("family"), F.lit(groups))).otherwise(F.col("family")).alias("task"),
        F.least("block", "other").alias("low"),
        F.greatest("block", "other").alias("high"),
    )
    return keyed.groupBy("alone", "task", "low", "high").applyInArrow(compare, FOUND)

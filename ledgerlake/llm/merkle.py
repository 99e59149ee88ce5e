"""A Merkle manifest of a table: one digest for all rows, and a proof for each.

The rows of a group, in the order of their keys, are the leaves of its tree;
the groups' roots are the leaves of the tree above them.  Trees are cut into
superblocks of consecutive nodes.  One pass reduces every superblock to its
top node, and the tops are the nodes of the next, much smaller pass.  On the
way back each superblock's nodes meet the outer nodes that its proofs need,
and a single task finishes the reduction inside, joins the proofs and folds
them.  No task ever holds more than a superblock, however large a group is.
"""

from __future__ import annotations

import math
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.storage import stored

#: Nodes that one parent joins.
FANOUT = 16
#: Levels inside a superblock.
DEPTH = 2
SUPERBLOCK = FANOUT**DEPTH


def leaf_digest(*values: Column) -> Column:
    """SHA-256, as hex text, of values that are each written as UTF-8 byte count, ``:`` and value, or ``-`` if null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _levels(total: int) -> int:
    """How many times ``total`` nodes are joined until one remains."""
    levels = 0
    while total > 1:
        total, levels = math.ceil(total / FANOUT), levels + 1
    return levels


def _parents(nodes: Column) -> Column:
    """The nodes one level above an array of nodes."""
    starts = F.sequence(F.lit(1), F.size(nodes), F.lit(FANOUT))
    return F.transform(starts, lambda s: F.sha2(F.array_join(F.slice(nodes, s, FANOUT), ""), 256))


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``position``, each row's place from 0 in its tree, and ``total``, the size of the tree.

    Rows are sorted across all tasks; a row's place follows from its place in
    its task and the number of rows of the tree in the tasks before.
    """
    placed = stored(rows.orderBy("tree", *order).withColumn("row", F.monotonically_increasing_id()))
    task = F.shiftright("row", 33).alias("task")
    runs = placed.groupBy("tree", task).agg(F.min("row").alias("first"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    earlier = F.sum("rows").over(tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.select("tree", "task", (F.coalesce(earlier, F.lit(0)) - F.col("first")).alias("shift"), F.sum("rows").over(tree).alias("total"))
    found = placed.withColumn("task", task).join(runs, ["tree", "task"])
    return found.withColumn("position", F.col("row") + F.col("shift")).drop("row", "task", "shift")


def _tops(nodes: DataFrame) -> DataFrame:
    """The top node of every superblock, as (tree, position, total, node) of the next pass."""
    inside = F.transform(F.array_sort(F.collect_list(F.struct("position", "node"))), lambda n: n["node"])
    blocks = nodes.groupBy("tree", "total", F.floor(F.col("position") / SUPERBLOCK).alias("block")).agg(inside.alias("level0"))
    for level in range(DEPTH):
        blocks = blocks.withColumn(f"level{level + 1}", _parents(F.col(f"level{level}")))
    top = F.col(f"level{DEPTH}")[0]
    for level in range(DEPTH - 1, -1, -1):
        top = F.when(F.col("total") <= FANOUT**level, F.col(f"level{level}")[0]).otherwise(top)
    return blocks.select("tree", F.col("block").alias("position"), F.ceil(F.col("total") / SUPERBLOCK).alias("total"), top.alias("node"))


def _siblings(nodes: list[str], levels: int) -> list[list[str]]:
    """For each node of a superblock, what stands left and right of it and of its ancestors, level by level."""
    tree = [nodes]
    for _ in range(levels):
        tree.append([_hash("".join(tree[-1][i : i + FANOUT])) for i in range(0, len(tree[-1]), FANOUT)])
    paths = []
    for place in range(len(nodes)):
        path = []
        for level in tree[:-1]:
            run = place - place % FANOUT
            path += ["".join(level[run:place]), "".join(level[place + 1 : run + FANOUT])]
            place //= FANOUT
        paths.append(path)
    return paths


def _fold(node: str, path: list[str]) -> str:
    for left, right in zip(path[::2], path[1::2], strict=True):
        node = _hash(left + node + right)
    return node


def _join_paths(nodes: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    """The whole path of every inner node, for the superblock that it tops."""
    nodes = nodes.sort_values("position")
    levels = min(_levels(int(nodes["total"].iloc[0])), DEPTH)
    above = list(outer["path"].iloc[0])
    paths = [path + above for path in _siblings(nodes["node"].tolist(), levels)]
    return pd.DataFrame({"tree": nodes["below_tree"], "block": nodes["below_block"], "path": paths})


def _prove_leaves(leaves: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    leaves = leaves.sort_values("position")
    nodes, levels = leaves["node"].tolist(), _levels(int(leaves["total"].iloc[0]))
    above = list(outer["path"].iloc[0])
    paths = [path + above for path in _siblings(nodes, min(levels, DEPTH))]
    subroot = _fold(nodes[0], paths[0][: 2 * levels])
    root = _fold(subroot, paths[0][2 * levels :])
    claimed = leaves["claimed"].fillna(leaves["node"])
    folded = [_fold(claim, path) for claim, path in zip(claimed, paths, strict=True)]
    return pd.DataFrame(
        {
            "key": leaves["key"],
            "leaf": nodes,
            "subroot": subroot,
            "root": root,
            "proof_sha256": [_hash("".join(path)) for path in paths],
            "folded_root": folded,
            "verified": [f == root for f in folded],
        }
    )


def prove(leaves: DataFrame) -> DataFrame:
    """Prove every leaf against the root of all.

    ``leaves`` has ``group`` (string), ``key`` (long), ``leaf`` (hex digest)
    and ``claimed``, the digest that a copy of the row has now, or null if it
    is unchanged.  A group's leaves ascend by key and groups by their UTF-8
    bytes, nulls first in both; leaves that share a key ascend by digest.
    Returns one row per leaf: key, leaf, subroot (the group's), root,
    proof_sha256 (of the siblings on the way up), folded_root (from the
    claimed digest and those siblings) and verified (that it equals the
    root).  Without leaves the result is empty.
    """
    tree = F.coalesce(F.concat(F.lit("="), "group"), F.lit(""))
    # Stored before they are sorted, or finding the sort's ranges would digest every row twice.
    rows = stored(leaves.select(tree.alias("tree"), F.col("key").cast("long"), F.col("leaf").alias("node"), "claimed"))
    rows = stored(_numbered(rows, ["key", "node", "claimed"]))
    passes, nodes, above_groups = [], rows, False
    while True:
        tops = stored(_tops(nodes))
        below = tops.withColumns({"below_tree": F.col("tree"), "below_block": F.col("position")})
        if not tops.where("total > 1").isEmpty():
            nodes = below
        elif not above_groups:
            above_groups = True
            groups = below.select(F.lit("").alias("tree"), "below_tree", "below_block", "node")
            nodes = stored(_numbered(groups, ["below_tree"]))
        else:
            break
        passes.append(nodes)
    paths = tops.select("tree", F.col("position").alias("block"), F.array().cast("array<string>").alias("path"))
    block = F.floor(F.col("position") / SUPERBLOCK)
    for nodes in reversed(passes):
        met = nodes.groupBy("tree", block.alias("block")).cogroup(paths.groupBy("tree", "block"))
        paths = stored(met.applyInPandas(_join_paths, "tree string, block long, path array<string>"))
    return (
        rows.groupBy("tree", block.alias("block"))
        .cogroup(paths.groupBy("tree", "block"))
        .applyInPandas(
            _prove_leaves,
            "key long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean",
        )
    )

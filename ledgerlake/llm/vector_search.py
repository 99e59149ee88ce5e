"""Find the vectors with the largest inner product, with learned partitions.

A bounded sample is joined into a graph of nearest neighbours.  The graph is
cut into parts of equal size with few edges between them, and a linear
classifier learns which parts hold a vector's neighbours.  Every vector is
indexed in its most probable part; a query visits as many parts as held-out
vectors of the sample needed, and all that lies there is ranked exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.storage import stored

#: Vectors that the partitions are learned from, chosen by a hash.
SAMPLE_VECTORS = 8192
#: There are LEAST_PARTS parts; more, up to MOST_PARTS, once they would hold over PART_VECTORS each.
LEAST_PARTS, MOST_PARTS = 32, 256
PART_VECTORS = 4096
#: Vectors of the sample that teach one part; small tables have fewer parts.
TAUGHT_BY = 32
#: Share of the held-out vectors' neighbours that must lie in the parts visited.
RECALL = 0.94
#: Edges that each vector adds to the graph, and nearest vectors that a part should hold.
EDGES = 16
#: Vectors and queries that are compared in one step; larger parts are split.
BLOCK_VECTORS, BLOCK_QUERIES = 4096, 1024


@dataclass(frozen=True)
class Router:
    """Weights of the classifier, the largest length of an indexed vector, and how many parts a query visits."""

    weights: np.ndarray
    longest: float
    visits: int

    def indexed(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors scaled into the unit ball, with the coordinate that lifts them to its surface.

        On the surface the nearest vectors are those with the largest inner product.
        """
        scaled = vectors / self.longest
        lift = np.sqrt(np.maximum(0, 1 - np.einsum("ij,ij->i", scaled, scaled)))
        return np.column_stack([scaled, lift, np.ones(len(vectors))])

    @staticmethod
    def asked(vectors: np.ndarray) -> np.ndarray:
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        return np.column_stack([unit, np.zeros(len(vectors)), np.ones(len(vectors))])

    def parts(self, features: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` most probable parts of each row."""
        return np.argsort(-(features @ self.weights), axis=1, kind="stable")[:, :count]


def _nearest(queries: np.ndarray, vectors: np.ndarray, count: int, own: np.ndarray) -> np.ndarray:
    """Indexes of the vectors with the largest inner product, ``own`` being each query's own."""
    out = []
    for start in range(0, len(queries), 128):
        scores = queries[start : start + 128] @ vectors.T
        scores[np.arange(len(scores)), own[start : start + 128]] = -np.inf
        out.append(np.argpartition(-scores, count - 1, axis=1)[:, :count].copy())
    return np.concatenate(out)


def cut_graph(neighbours: np.ndarray, halvings: int, seed: int = 7) -> np.ndarray:
    """Cut a graph into ``2 ** halvings`` parts of equal size with few edges between them.

    Values are averaged over neighbours in the same part again and again.
    What is left varies slowly along the edges, so halving each part at its
    median cuts few of them.
    """
    random, parts = np.random.default_rng(seed), np.zeros(len(neighbours), dtype=np.int64)
    for _ in range(halvings):
        value, sizes = random.normal(size=len(parts)), np.bincount(parts)
        inside = parts[neighbours] == parts[:, None]
        degree = np.maximum(inside.sum(axis=1), 1)
        for _ in range(50):
            value = value + (value[neighbours] * inside).sum(axis=1) / degree
            value -= (np.bincount(parts, value) / sizes)[parts]
            value /= np.sqrt(np.bincount(parts, value**2) / sizes + 1e-30)[parts]
        order = np.lexsort((value, parts))
        place = np.empty(len(parts), dtype=np.int64)
        place[order] = np.arange(len(parts))
        parts = 2 * parts + (place - (np.cumsum(sizes) - sizes)[parts] >= sizes[parts] / 2)
    return parts


def _fit(features: np.ndarray, targets: np.ndarray, steps: int = 150) -> np.ndarray:
    """Weights of a softmax regression on shares of each class, by gradient descent with momentum."""
    scale = np.maximum(np.sqrt((features**2).mean(axis=0)), 1e-3)
    features = features / scale
    rate = 2 / np.linalg.eigvalsh(features.T @ features / len(features))[-1]
    weights = np.zeros((features.shape[1], targets.shape[1]))
    move = np.zeros_like(weights)
    for _ in range(steps):
        scores = features @ weights
        shares = np.exp(scores - scores.max(axis=1, keepdims=True))
        shares /= shares.sum(axis=1, keepdims=True)
        move = 0.9 * move + features.T @ (targets - shares) / len(features)
        weights += rate * move
    return weights / scale[:, None]


def learn_router(sample: np.ndarray, longest: float, parts: int) -> Router:
    """Learn ``parts`` (a power of two) partitions from a sample of the indexed vectors."""
    if parts == 1 or len(sample) <= 2 * EDGES:
        return Router(np.zeros((sample.shape[1] + 2, 1)), longest, 1)
    router, rows = Router(np.empty(0), longest, 1), np.arange(len(sample))
    indexed, asked = router.indexed(sample)[:, :-1], router.asked(sample)
    label = cut_graph(_nearest(indexed, indexed, EDGES, rows), parts.bit_length() - 1)
    answers = _nearest(sample, sample, EDGES, rows)
    one_hot = np.eye(parts)[label]
    held = np.bincount((rows[:, None] * parts + label[answers]).ravel(), minlength=len(rows) * parts)
    targets = held.reshape(len(rows), parts) / EDGES
    learned, held_out = rows % 5 > 0, rows % 5 == 0
    features = np.concatenate([router.indexed(sample)[learned], asked[learned]])
    router = Router(_fit(features, np.concatenate([one_hot[learned], targets[learned]])), longest, 1)
    home = router.parts(router.indexed(sample), 1)[:, 0]
    visited = np.argsort(router.parts(asked[held_out], parts), axis=1)
    needed = np.sort(np.take_along_axis(visited, home[answers[held_out]], axis=1).ravel())
    return Router(router.weights, longest, int(needed[int(RECALL * (len(needed) - 1))]) + 1)


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(len(column), -1)


def _routed(rows: DataFrame, router: Router, asks: bool) -> DataFrame:
    """Add ``part``; a row that asks is repeated for every part it visits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 4096):
                some = batch.slice(start, 4096)
                vectors = _matrix(some.column("vector"))
                parts = router.parts(router.asked(vectors) if asks else router.indexed(vectors), router.visits if asks else 1)
                for visit in parts.T:
                    yield some.append_column("part", pa.array(visit, pa.int64()))

    kinds = ", ".join(f"{name} {kind}" for name, kind in rows.dtypes)
    return rows.mapInArrow(run, f"{kinds}, part long")


def _rank(count: int):
    """The ``count`` best vectors of a block for each query of a block."""

    def run(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        if not len(vectors) or not len(queries):
            return pa.table({"query": pa.array([], pa.int64()), "score": pa.array([], pa.float64()), "ids": pa.array([], pa.list_(pa.int64()))})
        scores = _matrix(queries["vector"]) @ _matrix(vectors["vector"]).T
        keep = min(count, len(vectors))
        best = np.argpartition(-scores, keep - 1, axis=1)[:, :keep]
        rows = np.repeat(np.arange(len(queries)), keep)
        return pa.table(
            {
                "query": queries["query"].take(pa.array(rows)),
                "score": scores[rows, best.ravel()],
                "ids": vectors["ids"].take(pa.array(best.ravel())),
            }
        )

    return run


def _usable(rows: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    rows = rows.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))


def nearest_vectors(
    vectors: DataFrame, queries: DataFrame, count: int = 20, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``count`` vectors with the largest inner product for each query.

    Both tables have the same id and vector columns.  Vectors with a query's
    own id are not among its answers.  Of equal scores the smaller id comes
    first; a query has fewer answers only if there are fewer vectors.  Rows
    without an id and vectors that are null, empty or zero, or hold a null or
    non-finite component, take no part.  Repeated rows count once.  Vectors
    of each length are searched among themselves.  Results are approximate in
    that a neighbour may lie in a part that was not visited.
    """
    base, asking = _usable(vectors, id_column, vector_column), _usable(queries, id_column, vector_column)
    # Of equal vectors only the smallest ids can be answers, so a group of copies is one row.
    by_id = Window.partitionBy("vector").orderBy("id")
    first = base.withColumn("place", F.dense_rank().over(by_id)).where(F.col("place") <= count + 1)
    classes = stored(first.groupBy("vector").agg(F.sort_array(F.collect_set("id")).alias("ids")))
    questions = stored(asking.select("vector").distinct().withColumn("query", F.monotonically_increasing_id()))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    lengths = classes.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("rows"), F.max(norm).alias("longest"))
    found = None
    for length in lengths.collect():
        some, ask = (t.where(F.size("vector") == length["size"]) for t in (classes, questions))
        best = _search(some, ask, length["rows"], length["longest"], count + 1)
        found = best if found is None else found.unionByName(best)
    if found is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    asked = asking.distinct().join(questions, "vector").select(F.col("id").alias("query_id"), "query")
    answers = asked.join(found.select("query", "score", F.explode("ids").alias("vec_id")), "query").where("vec_id <> query_id")
    order = Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "vec_id")
    return answers.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def _search(vectors: DataFrame, queries: DataFrame, rows: int, longest: float, count: int) -> DataFrame:
    """(query, score, ids): the ``count`` best of the ``rows`` different vectors of one length for each query."""
    wanted = min(max(LEAST_PARTS, rows // PART_VECTORS), MOST_PARTS, max(1, min(rows, SAMPLE_VECTORS) // TAUGHT_BY))
    parts = 1 << wanted.bit_length() - 1
    chance = F.pmod(F.xxhash64("vector"), F.lit(1 << 30)) < int(SAMPLE_VECTORS / rows * (1 << 30))
    sample = _matrix(vectors.where(chance).orderBy(F.xxhash64("vector")).limit(SAMPLE_VECTORS).select("vector").toArrow()["vector"])
    router = learn_router(sample, longest, parts)
    indexed, asked = stored(_routed(vectors, router, False)), stored(_routed(queries, router, True))
    blocks = indexed.groupBy("part").agg(F.ceil(F.count("*") / BLOCK_VECTORS).alias("blocks"))
    groups = asked.groupBy("part").agg(F.ceil(F.count("*") / BLOCK_QUERIES).alias("groups"))
    split = stored(blocks.join(groups, "part"))

    def dealt(table: DataFrame, own: str, mine: str, other: str, others: str) -> DataFrame:
        """Each row in one block of its own kind, repeated for every block of the other kind."""
        own_block = F.pmod(F.xxhash64("vector", F.lit(1)), own).alias(mine)
        repeats = F.explode(F.sequence(F.lit(0), F.col(others) - 1)).alias(other)
        return table.join(split, "part").select(*table.columns, own_block, repeats)

    key = ("part", "block", "group")
    met = dealt(indexed, "blocks", "block", "group", "groups").groupBy(*key).cogroup(
        dealt(asked, "groups", "group", "block", "blocks").groupBy(*key)
    )
    ranked = met.applyInArrow(_rank(count), "query long, score double, ids array<long>")
    best = Window.partitionBy("query").orderBy(F.desc("score"), F.col("ids")[0])
    return ranked.withColumn("place", F.row_number().over(best)).where(F.col("place") <= count).drop("place")

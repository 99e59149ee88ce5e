"""Find near-duplicate embeddings with binary codes and an index of Hamming tables.

Iterative quantisation learns rotations under which the signs of a vector's
components make balanced codes.  A code is cut into substrings, one hash table
each; vectors whose substrings differ in at most one bit meet in a bucket and
are tied together if their whole codes are close.  The groups tied together
this way are then compared exactly, with the original vectors in double
precision, so every link reported is real and a link is missed only if no
chain of meetings joins its ends.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.components import connected_components
from ledgerlake.llm.families import BLOCK_MEMBERS, assign_blocks, compare_families
from ledgerlake.llm.storage import stored

COSINE = 0.95
#: Vectors of a length that the rotations are learned from, chosen by a hash.
SAMPLE_VECTORS = 5000
TABLES = 8
#: Up to so many vectors of a length are all compared with each other, without codes.
FEW_VECTORS = 1024
#: Vectors that meet are tied together if at most this share of their codes' bits differ.
CLOSE_BITS = 0.25


def learn_rotations(sample: np.ndarray, bits: int, rounds: int = 30, seed: int = 7) -> np.ndarray:
    """A (dimensions x bits) projection whose signs are balanced codes.

    Principal directions are rotated so that components lie near +1 or -1:
    signs are fixed, then the best rotation for them follows from a singular
    value decomposition, in turns.  Codes longer than the vectors come from
    several rotations with different starts.
    """
    dims = sample.shape[1]
    unit = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    _, directions = np.linalg.eigh(unit.T @ unit + 1e-9 * np.eye(dims))
    directions = directions[:, ::-1][:, : min(dims, bits)]
    projected, random, parts = unit @ directions, np.random.default_rng(seed), []
    while sum(p.shape[1] for p in parts) < bits:
        rotation, _ = np.linalg.qr(random.normal(size=(directions.shape[1],) * 2))
        for _ in range(rounds):
            signs = np.where(projected @ rotation >= 0, 1.0, -1.0)
            u, _, vt = np.linalg.svd(projected.T @ signs)
            rotation = u @ vt
        parts.append(directions @ rotation)
    return np.hstack(parts)[:, :bits]


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(len(column), -1)


def _bucket_rows(rotations: np.ndarray, key_bits: int):
    """Rows (bucket, vec_id, code): every table's substring with each of its bits left out once."""

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = 1 << np.arange(key_bits, dtype=np.int64)
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                signs = _matrix(part.column(1)) @ rotations >= 0
                codes = pa.array(map(bytes, np.packbits(signs, axis=1)), pa.binary())
                parts = signs.reshape(len(part), TABLES, key_bits) @ weights
                for table in range(TABLES):
                    keys = (parts[:, table, None] & ~weights) | (np.arange(key_bits) + table * key_bits << key_bits)
                    rows = np.repeat(np.arange(len(part)), key_bits)
                    yield pa.record_batch(
                        [pa.array(keys.ravel()), part.column(0).take(rows), codes.take(rows)], ["bucket", "vec_id", "code"]
                    )

    return make


def _tie(close: int):
    """Tie each vector of a bucket to the first one before it with a close code; buckets arrive in order."""

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, last_ids, last_codes = None, np.empty(0, np.int64), None
        for batch in batches:
            if not len(batch):
                continue
            bucket, ids = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            codes = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.uint8).reshape(len(ids), -1)
            if last == bucket[0]:
                bucket = np.concatenate([np.full(len(last_ids), last), bucket])
                ids, codes = np.concatenate([last_ids, ids]), np.concatenate([last_codes, codes])
            left, found, firsts = np.arange(len(ids)), [], []
            while len(left):
                runs = np.flatnonzero(np.diff(bucket[left], prepend=bucket[left[0]] - 1))
                first = left[np.repeat(runs, np.diff(runs, append=len(left)))]
                near = np.bitwise_count(codes[left] ^ codes[first]).sum(axis=1) <= close
                found.append(np.stack([ids[left], ids[first]])[:, near & (left != first)])
                firsts.append(left[runs][bucket[left[runs]] == bucket[-1]])
                left = left[~near]
            keep = np.sort(np.concatenate(firsts))
            last, last_ids, last_codes = bucket[-1], ids[keep], codes[keep]
            pairs = np.unique(np.hstack(found), axis=1)
            yield pa.record_batch([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])

    return make


def _similar(vectors: pa.ChunkedArray) -> np.ndarray:
    values = _matrix(vectors)
    norms = np.linalg.norm(values, axis=1)
    return (values @ values.T) / norms[:, None] / norms[None, :] >= COSINE


def _ties_by_code(classes: DataFrame, count: int) -> DataFrame:
    """Pairs (a, b) that tie together the members with close codes among ``count`` vectors of one length."""
    key_bits = max(16, math.ceil(math.log2(count)))
    # Only hashes are sorted; then the chosen vectors alone are fetched.
    last = classes.select("member").orderBy("member").limit(SAMPLE_VECTORS).agg(F.max("member")).first()[0]
    sample = classes.where(F.col("member") <= last).select("member", "vector").toArrow()
    scaled = _matrix(sample.sort_by("member")["vector"])
    rotations = learn_rotations(scaled / np.abs(scaled).max(axis=1, keepdims=True), TABLES * key_bits)
    buckets = classes.select("member", "vector").mapInArrow(
        _bucket_rows(rotations, key_bits), "bucket long, vec_id long, code binary"
    )
    return (
        buckets.repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(_tie(int(CLOSE_BITS * TABLES * key_bits)), "a long, b long")
    )


def link_vectors(embeddings: DataFrame) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every row of ``embeddings``.

    Rows are linked at a cosine of 0.95 or more; ``component_id`` is the
    smallest vec_id reachable and ``kept`` marks its row.  Vectors that are
    null, empty or zero, or hold a null or non-finite component, link with
    nothing, and neither do rows without a vec_id, whose component is null.
    Vectors of each length are compared among themselves.
    """
    rows = embeddings.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector")
    )
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    # Equal vectors are compared once; they stand for all their rows.
    classes = stored(
        usable.groupBy("vector")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
        .select("*", F.xxhash64("vector").alias("member"), F.size("vector").alias("dims"))
    )
    lengths = classes.groupBy("dims").agg(F.count("*").alias("count"), F.min("member").alias("hub"))
    common = {r["dims"]: r["count"] for r in lengths.where(F.col("count") > FEW_VECTORS).collect()}
    rare = classes.where(~F.col("dims").isin(list(common)))
    ties = rare.join(lengths.where(F.col("count") <= FEW_VECTORS), "dims").select(F.col("member").alias("a"), F.col("hub").alias("b"))
    for dims, count in common.items():
        ties = ties.unionByName(_ties_by_code(classes.where(F.col("dims") == dims), count))
    families = connected_components(ties).select(F.col("id").alias("member"), F.col("component").alias("family"))
    members = stored(assign_blocks(families))
    groups = members.count() // BLOCK_MEMBERS + 1
    found = stored(compare_families(members.join(classes, "member"), "vector", _similar, groups))
    linked = connected_components(found.select(F.col("member").alias("a"), F.col("linked_to").alias("b")))
    others = found.groupBy("member").agg(F.sum("n_links").alias("others"))
    ids = classes.join(linked.withColumnRenamed("id", "member"), "member", "left").withColumn(
        "component", F.coalesce("component", "member")
    )
    smallest = ids.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_vector = ids.join(smallest, "component").join(others, "member", "left").select(
        "vector", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"
    )
    return (
        usable.join(by_vector, "vector", "left")
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            F.coalesce("component_id", "vec_id").alias("component_id"),
        )
        .unionByName(
            rows.where(~F.coalesce(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0), F.lit(False))).select(
                "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")
            )
        )
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
    )

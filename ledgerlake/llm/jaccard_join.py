"""Link documents that share most of their word shingles.

Similarity is the Jaccard coefficient of the sets of five-word shingles.  Only
links that exist are looked for, in four steps, each a shuffle on an evenly
spread key:

1. Every text becomes a set of 64-bit shingle hashes; equal sets become one.
2. A pair at 0.75 or more differs in at most a quarter of either set.  So of
   any fixed slice of the hash space, all but that many shingles of one set
   lie in the other, and the rarest common one is among the first
   ``quarter + 1`` in the global order by document frequency.  Sets that have
   too few shared shingles drop out; the rest form candidate families.
3. Within a family the shingles, in their global order, are cut into vertical
   fragments.  Overlaps are counted in each fragment separately and summed
   for every pair, which gives exact intersections.
4. Links become connected components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.components import connected_components
from ledgerlake.llm.families import BLOCK_MEMBERS, assign_blocks, compare_families
from ledgerlake.llm.storage import stored
from ledgerlake.llm.words import SPACE_SEPARATED, column_words, mix

SHINGLE_WORDS = 5
#: Percent of the union that linked documents share.
SIMILARITY = 75
#: Shingles with a hash below SLICE, modulo 8, serve to find candidates ...
SLICE = 3
#: ... and all shingles do for sets up to this size, which a slice may miss.  Sets up to a third larger use both.
SMALL_SET = 128
#: Bits that mark the documents to compare; see _marks.
MARKS = 1 << 27
_NO_MARKS = bytes(4096)
#: Shingles of a vertical fragment.
FRAGMENT = 2048

_FACTORS = [np.uint64(f) for f in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63)]


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; fewer than five words count as one shingle."""
    for _, words, ends in column_words(column, SPACE_SEPARATED):
        n = len(words) - SHINGLE_WORDS + 1
        shingles = mix(sum(words[k : n + k] * _FACTORS[k] for k in range(SHINGLE_WORDS))) if n > 0 else words[:0]
        start = 0
        for end in ends:
            if end - start >= SHINGLE_WORDS:
                yield np.unique(shingles[start : end - SHINGLE_WORDS + 1])
            elif end > start:
                whole = words[start:end] * np.array(_FACTORS[: end - start])
                yield mix(whole.sum(keepdims=True) + np.uint64(end - start))
            else:
                yield words[:0]
            start = end


def _set_id(shingles: np.ndarray) -> int:
    return int((mix(shingles + np.uint64(1)).sum() + np.uint64(len(shingles))).view(np.int64)) if len(shingles) else 0


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(a) for a in arrays])]).astype(np.int32)
    values = np.concatenate([*arrays, np.empty(0, np.uint64)]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document its set's size and identity; the first document of a set in a task also carries the slice."""
    seen: set[int] = set()
    for batch in batches:
        sizes, ids, in_slice, slices = [], [], [], []
        for shingles in shingle_sets(batch.column(1)):
            n = len(shingles)
            set_id = _set_id(shingles)
            inside = shingles[shingles % np.uint64(8) < SLICE]
            sizes.append(n)
            ids.append(set_id)
            in_slice.append(len(inside))
            if not n or set_id in seen:
                slices.append(shingles[:0])
            else:
                seen.add(set_id)  # partners of a small set may be a third larger
                slices.append(shingles if 3 * n <= 4 * SMALL_SET else inside)
        yield pa.record_batch(
            [batch.column(0), *(pa.array(x, pa.int64()) for x in (sizes, ids, in_slice)), _lists(slices)],
            ["doc_id", "n_shingles", "set_id", "in_slice", "slice"],
        )


def _candidate_links(sets: DataFrame) -> DataFrame:
    """Pairs of sets (a, b) that tie together all sets which may be linked."""
    postings = sets.select("set_id", "n_shingles", "in_slice", F.explode("slice").alias("shingle"))
    n, everything, part = F.col("n_shingles"), F.lit(8), F.lit(SLICE)
    # A set is ranked once among sets that show all their shingles and once among those that show a slice.
    within = F.when(n <= SMALL_SET, F.array(everything)).when(3 * n <= 4 * SMALL_SET, F.array(everything, part)).otherwise(F.array(part))
    shared = (
        postings.withColumn("frequency", F.count("*").over(Window.partitionBy("shingle")))
        .where("frequency > 1")
        .select("*", F.explode(within).alias("within"))
        .where("pmod(shingle, 8) < within")
        .select(
            "set_id",
            "within",
            "shingle",
            "frequency",
            F.expr("n_shingles div 4").alias("quarter"),
            F.when(F.col("within") == 8, n).otherwise(F.col("in_slice")).alias("looked_at"),
        )
    )
    in_order = Window.partitionBy("set_id", "within").orderBy("frequency", "shingle")
    ranked = shared.withColumn("place", F.dense_rank().over(in_order)).withColumn(
        "n_shared", F.max("place").over(Window.partitionBy("set_id", "within"))
    )
    # Shingles found in one set only come first in the global order.
    rare = stored(ranked.where("place + looked_at - n_shared <= quarter + 1").select("set_id", "shingle").distinct())
    hubs = rare.groupBy("shingle").agg(F.min("set_id").alias("hub"))
    return rare.join(hubs, "shingle").select(F.col("set_id").alias("a"), F.col("hub").alias("b"))


def overlaps(sets: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Sizes of the given sets and of all their pairwise intersections, summed over vertical fragments."""
    sets = sets.combine_chunks()
    sizes = np.diff(sets.offsets.to_numpy())
    n = len(sizes)
    _, shingle, frequency = np.unique(sets.flatten().to_numpy(), return_inverse=True, return_counts=True)
    order = np.argsort(frequency, kind="stable")[np.searchsorted(np.sort(frequency), 2) :]
    place = np.full(len(frequency), -1)
    place[order] = np.arange(len(order))
    place, owner = place[shingle], np.repeat(np.arange(n), sizes)
    by_place = np.argsort(place, kind="stable")
    place, owner = place[by_place], owner[by_place]
    total = np.zeros((n, n), dtype=np.float64)
    for start in range(0, len(order), FRAGMENT):
        low, high = np.searchsorted(place, [start, start + FRAGMENT])
        fragment = np.zeros((n, min(FRAGMENT, len(order) - start)), dtype=np.float32)
        fragment[owner[low:high], place[low:high] - start] = 1
        total += fragment @ fragment.T
    return sizes, total


def _similar(sets: pa.ChunkedArray) -> np.ndarray:
    sizes, common = overlaps(sets)
    union = sizes[:, None] + sizes[None, :] - common
    return 100 * common >= SIMILARITY * union


def _marks(ids: DataFrame) -> dict[int, bytes]:
    """A bit for each id modulo MARKS, in pieces of 32,768 bits: 16 MB at most, however many ids there are."""
    place = F.pmod(F.col(ids.columns[0]), F.lit(MARKS)) + 1
    pieces = ids.groupBy(F.bitmap_bucket_number(place).alias("piece")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    return {r.piece - 1: bytes(r.bits) for r in pieces.collect()}


def _sets_of(ids: DataFrame, documents: DataFrame) -> DataFrame:
    """(member, shingles): the sets of at least the documents named in ``ids``; few others pass, and no text is shuffled."""
    marks = ids.sparkSession.sparkContext.broadcast(_marks(ids))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = [(i % MARKS) for i in batch.column(0).to_pylist()]
            marked = [p for p, i in enumerate(places) if marks.value.get(i >> 15, _NO_MARKS)[(i & 32767) >> 3] >> (i & 7) & 1]
            sets = list(shingle_sets(batch.column(1).take(pa.array(marked, pa.int64()))))
            yield pa.record_batch([pa.array(map(_set_id, sets), pa.int64()), _lists(sets)], ["member", "shingles"])

    return documents.where("doc_id is not null").mapInArrow(scan, "member long, shingles array<long>")


def link_documents(documents: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id, n_links) of every row of ``documents``.

    ``component_id`` is the smallest doc_id reachable through links, the
    row's own included, and ``n_links`` counts the rows linked directly.
    Texts that are null or hold no word have no shingles and no links.  Rows
    without a doc_id keep a null component and take no part; repeated rows
    are linked like any equal texts.  Only doc_id and text are read.
    """
    columns = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sets = stored(
        columns.mapInArrow(_describe, "doc_id long, n_shingles long, set_id long, in_slice long, slice array<long>")
    )
    families = connected_components(_candidate_links(sets.where("doc_id is not null")))
    classes = (
        sets.where("doc_id is not null and n_shingles > 0")
        .groupBy("set_id")
        .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
    )
    candidates = families.select(F.col("id").alias("member"), F.col("component").alias("family"))
    members = stored(assign_blocks(candidates.join(classes.withColumnRenamed("set_id", "member"), "member")))
    groups = members.count() // BLOCK_MEMBERS + 1
    with_sets = _sets_of(members.select("first_id"), columns).dropDuplicates(["member"]).join(members, "member")
    found = stored(compare_families(with_sets, "shingles", _similar, groups))
    linked = connected_components(found.select(F.col("member").alias("a"), F.col("linked_to").alias("b")))
    ids = classes.join(linked.withColumnRenamed("id", "set_id"), "set_id", "left").withColumn(
        "component", F.coalesce("component", "set_id")
    )
    n_links = found.groupBy(F.col("member").alias("set_id")).agg(F.sum("n_links").alias("other_links"))
    smallest = ids.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_set = ids.join(smallest, "component").join(n_links, "set_id", "left").select(
        "set_id", "component_id", (F.coalesce("other_links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    joined = sets.select("doc_id", "n_shingles", "set_id").join(by_set, "set_id", "left")
    known = F.col("doc_id").isNotNull()
    return joined.select(
        "doc_id",
        "n_shingles",
        F.when(known, F.coalesce("component_id", "doc_id")).alias("component_id"),
        F.when(known, F.coalesce("n_links", F.lit(0))).otherwise(F.lit(0)).alias("n_links"),
    )

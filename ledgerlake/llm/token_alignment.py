"""Align the tokens that two tokenizers make of the same text.

Both token sequences cover the same bytes.  Sorted together by where they
start, a group of tokens ends where the next start reaches the furthest end so
far, and every start inside a group begins one overlap of a token of each
side.  How often two ids overlap in the whole corpus tells which is the
natural counterpart of the other.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.storage import stored

#: Id pairs sent to every executor; those seen most often.  The links of all others meet their counts in a shuffle.
BROADCAST_PAIRS = 1 << 18
#: Bytes of text that are aligned at once, unless a single text is longer.
BATCH_BYTES = 1 << 20
#: Links that one row carries; a long document has several rows.
ROW_LINKS = 1 << 20

_SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The fast tokenizer keeps a stack entry for each character of a run of white space.
_LONG_BLANK = re.compile(r"(?<!\s)\s{10000}")

Encoder = Callable[[str], "np.ndarray | list[int]"]


def byte_level(folder: str) -> tuple[Encoder, list[bytes]]:
    """The byte-level vocabulary of ``folder``: a space and the text to ids, and the bytes of every id."""
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    fast = tiktoken.Encoding("byte-level", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
    safe = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    safe.encode_special_tokens = True

    def encode(text: str) -> np.ndarray | list[int]:
        if _LONG_BLANK.search(text):
            return safe.encode(" " + text, add_special_tokens=False).ids
        return fast.encode_to_numpy(" " + text, disallowed_special=())

    return encode, sorted(ranks, key=ranks.get)


def pieces(folder: str) -> tuple[Encoder, list[bytes]]:
    """The vocabulary of pieces of ``folder``: text to ids, and the bytes of every id."""
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    table = [bytes([int(n[3:5], 16)]) if model.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
    return lambda text: model.encode(text, num_threads=1), table


class _Side:
    """One tokenizer's vocabulary as tables for a batch of ids."""

    def __init__(self, make: tuple[Encoder, list[bytes]], last: str):
        self.encode, self.bytes = make
        self.lengths = np.array([len(b) for b in self.bytes])
        # An id's text before another id of its side and group, and before what follows the last of them.
        self.texts = np.array([f"{i}{mark}" for mark in (",", last) for i in range(len(self.bytes))], dtype=object)

    def ids(self, text: str, expected: bytes) -> np.ndarray | None:
        ids = np.asarray(self.encode(text), dtype=np.int64)
        return ids if b"".join([self.bytes[i] for i in ids.tolist()]) == expected else None


def align(a: np.ndarray, b: np.ndarray, a_lengths: np.ndarray, b_lengths: np.ndarray):
    """Group and link two token sequences over the same bytes.

    Returns, for all tokens sorted by start (numbered with those of ``a``
    first): their numbers, the group of each, and where starts differ from
    the one after; and for each link the indexes of its tokens in a and b.
    """
    length = np.concatenate([a_lengths, b_lengths])
    end = np.concatenate([np.cumsum(a_lengths), np.cumsum(b_lengths)])
    order = np.lexsort((np.arange(len(end)), end - length))
    start, reach = (end - length)[order], np.maximum.accumulate(end[order])
    opens = np.append(True, start[1:] >= reach[:-1])[: len(order)]
    from_a = order < len(a)
    links = np.append(start[1:] != start[:-1], True)[: len(order)]
    return order, np.cumsum(opens) - 1, links, (np.cumsum(from_a) - 1)[links], (np.cumsum(~from_a) - 1)[links]


def _digests(order: np.ndarray, group: np.ndarray, sides: tuple[_Side, _Side], a: np.ndarray, b: np.ndarray, cuts: np.ndarray) -> list[str]:
    """The digest of each document's groups; ``cuts`` are the documents' bounds among the sorted tokens."""
    from_b = order >= len(a)
    arranged = np.lexsort((from_b, group))
    group, from_b, order = group[arranged], from_b[arranged], order[arranged]
    ids = np.concatenate([a, b])[order]
    last = np.append((group[1:] != group[:-1]) | (from_b[1:] != from_b[:-1]), True)
    texts = np.empty(len(ids), dtype=object)
    for side, mine in zip(sides, (~from_b, from_b), strict=True):
        texts[mine] = side.texts[ids[mine] + last[mine] * len(side.bytes)]
    return [sha256("".join(texts[lo:hi].tolist())[:-1].encode()).hexdigest() for lo, hi in zip(cuts[:-1], cuts[1:], strict=True)]


def _align_batch(found: list[tuple], sides: tuple[_Side, _Side]) -> Iterator[tuple]:
    """Align documents (row, a, b) laid end to end; yield (row, n_a, n_b, n_groups, n_links, digest, linked ids)."""
    rows, a_parts, b_parts = zip(*found, strict=True)
    a, b = np.concatenate(a_parts), np.concatenate(b_parts)
    order, group, links, linked_a, linked_b = align(a, b, sides[0].lengths[a], sides[1].lengths[b])
    cuts = np.cumsum([0] + [len(x) + len(y) for x, y in zip(a_parts, b_parts, strict=True)])
    pairs = (a[linked_a] * len(sides[1].bytes) + b[linked_b]).astype(np.int64)
    link_cuts = np.append(0, np.cumsum(links))[cuts]
    groups = np.append(group, group[-1] + 1)[cuts]
    digests = _digests(order, group, sides, a, b, cuts)
    for k, row in enumerate(rows):
        mine = pairs[link_cuts[k] : link_cuts[k + 1]]
        yield row, len(a_parts[k]), len(b_parts[k]), int(groups[k + 1] - groups[k]), len(mine), digests[k], mine


_COUNTS = ("n_a", "n_b", "n_groups", "n_links")
_ROWS = "row long, id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, links array<long>"


def _aligner(make_a: Callable, make_b: Callable):
    """Rows of documents with their counts and links; a document's first row has its counts, further ones only links."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides, row = (_Side(make_a(), "|"), _Side(make_b(), ";")), TaskContext.get().partitionId() << 40
        types = [pa.int64()] * 6 + [pa.string(), pa.list_(pa.int64())]
        names = [field.split()[0] for field in _ROWS.split(", ")]

        def table(rows: list[tuple]) -> pa.RecordBatch:
            return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

        def finish(found: list[tuple]) -> Iterator[pa.RecordBatch]:
            out = []
            for (number, key), n_a, n_b, n_groups, n_links, digest, links in _align_batch(found, sides):
                out.append((number, key, n_a, n_b, n_groups, n_links, digest, links[:ROW_LINKS]))
                for start in range(ROW_LINKS, len(links), ROW_LINKS):
                    yield table([(number, key, 0, 0, 0, 0, "", links[start : start + ROW_LINKS])])
            yield table(out)

        found, waiting = [], 0
        for batch in batches:
            without = []
            for key, text in zip(batch.column(0), batch.column(1), strict=True):
                row, key, text = row + 1, key.as_py(), text.as_py()
                expected = f" {text}".encode() if text else b""
                ids = [side.ids(text, expected) for side in sides] if text else [None]
                if any(i is None for i in ids):
                    without.append((row, key, 0, 0, 0, 0, "", []))
                    continue
                found.append(((row, key), *ids))
                waiting += len(expected)
                if waiting >= BATCH_BYTES:
                    yield from finish(found)
                    found, waiting = [], 0
            if without:
                yield table(without)
        if found:
            yield from finish(found)

    return run


def align_tokenizers(
    documents: DataFrame,
    make_a: Callable[[], tuple[Encoder, list[bytes]]],
    make_b: Callable[[], tuple[Encoder, list[bytes]]],
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Align the tokens of two tokenizers in every document.

    ``make_a`` and ``make_b`` make each tokenizer inside a task: a function
    from text to ids, and the bytes of every id.  Returns one row per row of
    ``documents``: its id; n_a and n_b tokens; n_groups; n_links, the pairs of
    tokens whose bytes overlap; n_best, the links whose id pair no other pair
    of the same id in b outnumbers in the corpus; count_sum, the corpus-wide
    counts of the pairs, summed over links; and groups_sha256, a digest of the
    groups' ids.  A text that is null or empty, or that one tokenizer does not
    reproduce byte for byte behind a leading space, has zeros and an empty
    digest.  Repeated rows count each.
    """
    read = documents.select(F.col(id_column).cast("long"), F.col(text_column).cast("string"))
    rows = stored(read.mapInArrow(_aligner(make_a, make_b), _ROWS))
    links = rows.select("row", F.explode("links").alias("pair"))
    counts = stored(links.groupBy("pair").agg(F.count("*").alias("links")))
    in_b = len(make_b()[1])
    best = counts.groupBy((F.col("pair") % in_b).alias("b")).agg(F.max("links").alias("most"))
    counts = counts.withColumn("b", F.col("pair") % in_b).join(best, "b").select(
        "pair", "links", (F.col("links") == F.col("most")).cast("long").alias("best")
    )
    # The widest range of counts, by powers of two, whose pairs are few enough to send everywhere.
    size = F.floor(F.log2("links")).cast("int")
    sizes = sorted(counts.groupBy(size.alias("size")).count().collect(), reverse=True)
    least, taken = 64, 0
    for power, pairs in sizes:
        taken += pairs
        if taken > BROADCAST_PAIRS:
            break
        least = power
    frequent = F.broadcast(counts.where(size >= least))
    rare = links.join(frequent, "pair", "left_anti").join(counts.where(size < least), "pair")
    nothing = [F.lit(0).cast("long").alias(c) for c in _COUNTS]
    scored = [
        part.groupBy("row").agg(F.sum("best").alias("n_best"), F.sum("links").alias("count_sum")).select(
            "row", F.lit(None).cast("long").alias("id"), *nothing, F.lit("").alias("groups_sha256"), "n_best", "count_sum"
        )
        for part in (links.join(frequent, "pair"), rare)
    ]
    own = rows.select("row", "id", *_COUNTS, "groups_sha256", *[F.lit(0).cast("long").alias(c) for c in ("n_best", "count_sum")])
    totals = own.unionByName(scored[0]).unionByName(scored[1]).groupBy("row")
    sums = [F.sum(c).alias(c) for c in (*_COUNTS, "n_best", "count_sum")]
    return totals.agg(F.max("id").alias(id_column), *sums, F.max("groups_sha256").alias("groups_sha256")).drop("row")

"""Identify languages with error-correcting output codes.

Every language gets a codeword of bits.  For each bit a binary classifier on
hashed letter trigrams tells the languages that have it from those that do
not.  A text's language is the codeword nearest to the classifiers' answers,
where each answer counts by how reliably its bit is recognised in that
language; when two codewords are about as near, the result is ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.words import text_blocks

CELLS = 1 << 15
#: A result whose score is lower is ambiguous.
AMBIGUOUS_BELOW = 0.6
UNDETERMINED = "und"

_LETTER = regex.compile(r"\p{L}")
# Letters in lower case, all other ASCII as one symbol, and bytes beyond ASCII.
_SYMBOLS = np.arange(256, dtype=np.uint32)
_SYMBOLS[:128] = [ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(128)]


def _trigrams(block: np.ndarray) -> np.ndarray:
    """The hashed trigram that ends at each byte."""
    s = _SYMBOLS[block]
    before = np.concatenate([np.full(2, 32, np.uint32), s])
    packed = (before[:-2] << np.uint32(16)) | (before[1:-1] << np.uint32(8)) | s
    return (packed * np.uint32(2654435761)) >> np.uint32(17)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        names, index = np.unique(np.array(batch.column(1).to_pylist(), dtype=object).astype(str), return_inverse=True)
        for first, end, block, ends in text_blocks(batch.column(0)):
            owner = np.repeat(index[first:end], np.diff(ends, prepend=0))
            cells = np.bincount(owner * CELLS + _trigrams(block), minlength=len(names) * CELLS).reshape(-1, CELLS)
            for name, row in zip(names, cells, strict=True):
                counts[name] = counts.get(name, 0) + row
    for name, row in counts.items():
        cells = np.flatnonzero(row)
        yield pa.record_batch([pa.array([name] * len(cells)), pa.array(cells), pa.array(row[cells])], ["lang", "cell", "n"])


def codewords(n: int, seed: int = 3) -> np.ndarray:
    """(n x bits) of +1 and -1: all ways to part up to five languages, else well-spread random ones."""
    if n <= 5:
        columns = np.arange(1, 1 << max(0, n - 1))
        return np.where(columns[None, :] >> np.arange(n)[:, None] & 1, 1.0, -1.0)
    random, bits = np.random.default_rng(seed), int(np.ceil(10 * np.log2(n)))
    drawn = [np.where(random.random((n, bits)) < 0.5, 1.0, -1.0) for _ in range(50)]
    return max(drawn, key=lambda c: bits - (c @ c.T - 2 * bits * np.eye(n)).max())


class Model:
    """Weights of each bit's classifier, codewords and the reliability of bits by language."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        self.languages, self.codes = languages, codewords(len(languages))
        shares = (counts + 0.5) / (counts + 0.5).sum(axis=1, keepdims=True)
        self.weights = np.zeros((CELLS, self.codes.shape[1]), dtype=np.float32, order="F")
        for bit, column in enumerate(self.codes.T):
            self.weights[:, bit] = np.log(shares[column > 0].mean(axis=0) / shares[column < 0].mean(axis=0))
        margins = np.maximum(self.codes * (shares @ self.weights), 1e-9)
        self.expected = np.maximum(margins.mean(axis=0), 1e-9)
        self.reliability = margins / margins.sum(axis=1, keepdims=True)

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        names, scores = [], []
        for first, end, block, ends in text_blocks(texts):
            starts = np.concatenate([[0], ends[:-1]])
            cells = _trigrams(block)
            # One classifier at a time, so that a long text needs no more memory when there are many.
            answers = np.empty((len(ends), self.weights.shape[1]))
            for bit, weights in enumerate(self.weights.T):
                answers[:, bit] = np.add.reduceat(weights[cells], starts)
            answers = answers / (ends - starts)[:, None] / self.expected
            losses = np.exp(-answers[:, None, :] * self.codes[None, :, :])
            distance = (losses * self.reliability).sum(axis=2)
            order = np.argsort(distance, axis=1, kind="stable")
            best = distance[np.arange(end - first), order[:, 0]]
            second = distance[np.arange(end - first), order[:, 1]] if len(self.languages) > 1 else np.full(end - first, np.inf)
            names += [self.languages[k] for k in order[:, 0]]
            scores.append(1 - best / (best + second))
        return names, np.concatenate(scores) if scores else np.empty(0)


def learn(examples: DataFrame) -> Model | None:
    """Learn from the columns text and lang of all ``examples``; None if there are none."""
    rows = examples.where("text is not null and lang is not null").select(
        F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang")
    )
    cells = rows.mapInArrow(_count, "lang string, cell long, n long").groupBy("lang", "cell").agg(F.sum("n").alias("n")).toPandas()
    if cells.empty:
        return None
    languages = sorted(cells["lang"].unique())
    counts = np.zeros((len(languages), CELLS))
    counts[np.searchsorted(languages, cells["lang"]), cells["cell"]] = cells["n"]
    return Model(languages, counts)


def identify(texts: DataFrame, model: Model | None, text_column: str = "text") -> DataFrame:
    """Add ``identified``: lang, score from 0 to 1 and ambiguous.

    A text that is null or has no letter is ``und`` with score 0, and so is
    every text if nothing was learned.  Whole texts are read, however long.
    A column named ``identified`` is replaced.
    """
    bound = texts.sparkSession.sparkContext.broadcast(model)  # a few megabytes: cells x bits

    def predict(column: pa.Array) -> pa.Array:
        known = np.array([bool(t) and _LETTER.search(t) is not None for t in column.to_pylist()], dtype=bool)
        if bound.value is None:
            names, scores, known = [""] * len(column), np.zeros(len(column)), known & False
        else:
            names, scores = bound.value.predict(column)
        scores = np.where(known, scores, 0.0)
        names = [n if k else UNDETERMINED for n, k in zip(names, known, strict=True)]
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(scores), pa.array(scores < AMBIGUOUS_BELOW)], ["lang", "score", "ambiguous"]
        )

    udf = F.arrow_udf(predict, "struct<lang: string, score: double, ambiguous: boolean>")
    return texts.withColumn("identified", udf(F.col(text_column).cast("string")))

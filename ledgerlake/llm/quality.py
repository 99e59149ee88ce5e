"""Choose documents that resemble good ones by importance resampling.

Two generative models over hashed word n-grams, one of the labelled good
documents and one of all raw text, give every document the logarithm of their
ratio.  Adding Gumbel noise to these weights and taking the top k samples k
documents without replacement in proportion to their importance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.storage import stored
from ledgerlake.llm.words import ALPHANUMERIC, byte_classes, hash_words, mix, text_blocks

#: Cells that n-grams are hashed to; the last one is for word pairs that a text repeats.
CELLS = 1 << 14
#: Labelled documents to learn from, at most; they are chosen by a hash of their ids.
LABELLED = 20_000
#: Scale of the Gumbel noise, in units of the weights; 0 takes the k best.
TEMPERATURE = 0.002

_SYMBOLS_ONLY = byte_classes(bytes(b for b in range(256) if b >= 128 or chr(b).isalnum() or chr(b).isspace()))


def _ngrams(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Blocks of texts: first row, end row, cells of their n-grams, and the row each cell belongs to."""
    for first, end, block, ends in text_blocks(texts):
        (words, at), (signs, sign_at) = hash_words(block, ALPHANUMERIC, _SYMBOLS_ONLY)
        row, sign_row = np.searchsorted(ends, at, side="right"), np.searchsorted(ends, sign_at, side="right")
        same = row[1:] == row[:-1]
        pairs, pair_row = (words[1:] * np.uint64(3) + words[:-1])[same], row[1:][same]
        # Pairs and rows are put into one number, which sorts much faster than two columns.
        keys = pairs + mix(pair_row.astype(np.uint64))
        order = np.argsort(keys)
        again = order[1:][keys[order[1:]] == keys[order[:-1]]]
        spread = np.uint64(CELLS - 1)
        pair_cells = (pairs >> np.uint64(7)) % spread
        pair_cells[again] = spread
        cells = np.concatenate([words % spread, signs % spread, pair_cells]).astype(np.int64)
        yield first, end, cells, np.concatenate([row, sign_row, pair_row])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, CELLS), dtype=np.int64)
    for batch in batches:
        good = np.array(batch.column(1).to_pylist(), dtype=bool)
        for first, end, cells, row in _ngrams(batch.column(0)):
            counts[0] += np.bincount(cells, minlength=CELLS)
            counts[1] += np.bincount(cells[good[first:end][row]], minlength=CELLS)
    cells = np.flatnonzero(counts[0])
    yield pa.record_batch([pa.array(cells), pa.array(counts[0][cells]), pa.array(counts[1][cells])], ["cell", "raw", "target"])


def kth_largest(rows: DataFrame, column: str, k: int) -> float | None:
    """The exact k-th largest value, found by ever finer histograms; None for k below 1 or beyond the rows."""
    v, infinity = F.col("v"), float("inf")
    rows = rows.select(F.col(column).cast("double").alias("v")).where("v is not null and not isnan(v)")
    above, below = rows.agg(F.count_if(v == infinity), F.count_if(v == -infinity)).first()
    # Histograms have no bins for infinite values, so these are counted apart.
    rows = rows.where((v > -infinity) & (v < infinity))
    low, high, n = rows.agg(F.min("v"), F.max("v"), F.count("*")).first()
    if not 1 <= k <= above + n + below:
        return None
    if k <= above:
        return infinity
    if k > above + n:
        return -infinity
    k -= above
    while low < high:
        width = (high - low) / 1000
        if n <= 1000 or width == 0:
            return sorted((r.v for r in rows.where(F.col("v").between(low, high)).collect()), reverse=True)[k - 1]
        within = rows.where(F.col("v").between(low, high)).groupBy(F.floor((F.col("v") - low) / width).alias("bin"))
        for part in sorted(within.agg(F.count("*").alias("n"), F.min("v").alias("low"), F.max("v").alias("high")).collect(), reverse=True):
            if k <= part.n:
                low, high, n = part.low, part.high, part.n
                break
            k -= part.n
    return low


class Resampler:
    """The weight of each n-gram cell, and from ``fit`` on the least key of a chosen document."""

    def __init__(self, raw: np.ndarray, target: np.ndarray):
        self.ratio = np.log((target + 1) / (target + 1).sum()) - np.log((raw + 1) / (raw + 1).sum())
        self.least_key: float | None = None

    def weights(self, texts: pa.Array) -> np.ndarray:
        """Mean log ratio of a text's n-grams; minus infinity for a text without any."""
        out = np.full(len(texts), -np.inf)
        for first, end, cells, row in _ngrams(texts):
            n = np.bincount(row, minlength=end - first)
            total = np.bincount(row, self.ratio[cells], minlength=end - first)
            out[first:end] = np.where(n > 0, total / np.maximum(n, 1), -np.inf)
        return out


def _with_keys(documents: DataFrame, model: Resampler) -> DataFrame:
    """Add log_weight, and key: the weight with Gumbel noise.

    The noise depends on the document alone, so a task that runs again draws the same.
    """
    bound = documents.sparkSession.sparkContext.broadcast(model)  # one number per cell
    weigh = F.arrow_udf(lambda texts: pa.array(bound.value.weights(texts)), "double")
    uniform = (F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(1 << 40)) + 0.5) / float(1 << 40)
    return documents.withColumn("log_weight", weigh(F.col("text").cast("string"))).withColumn(
        "key", F.col("log_weight") - TEMPERATURE * F.log(-F.log(uniform))
    )


def _best_cut(weights: np.ndarray, good: np.ndarray) -> float:
    """The weight from which on documents count as good, with the fewest labelled mistakes of both kinds alike."""
    order = np.argsort(weights, kind="stable")
    weights, good = weights[order], good[order]
    lost = np.concatenate([[0], np.cumsum(good)]) / max(1, good.sum())
    passed = 1 - np.concatenate([[0], np.cumsum(~good)]) / max(1, (~good).sum())
    best = int(np.argmin(lost * 2 + passed))  # losing a good document weighs twice
    if best == 0:
        return -np.inf
    return weights[-1] + 1e-9 if best == len(weights) else (max(weights[best - 1], -1e9) + weights[best]) / 2


def fit_resampler(documents: DataFrame, labels: DataFrame) -> Resampler:
    """Learn both models and how many documents to draw.

    ``labels`` has doc_id and quality, 1 for good.  k is the number of
    documents whose weight lies beyond the cut that best parts labelled good
    documents from labelled bad ones; without bad ones it is all that have
    words.
    """
    labelled = (
        labels.where("doc_id is not null and quality is not null")
        .groupBy("doc_id").agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(LABELLED)
    )
    rows = documents.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(stored(labelled)), "doc_id", "left")
    cells = (
        rows.select("text", (F.coalesce("quality", F.lit(0)) == 1).alias("good"))
        .mapInArrow(_count, "cell long, raw long, target long")
        .groupBy("cell").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
        .toPandas()
    )
    counts = np.zeros((2, CELLS))
    counts[:, cells["cell"].astype(int)] = cells[["raw", "target"]].T
    model = Resampler(*counts)
    scored = stored(_with_keys(rows, model).select("quality", "log_weight", "key"))
    known = scored.where("quality is not null").select("log_weight", "quality").toPandas()
    cut = _best_cut(known["log_weight"].to_numpy(), known["quality"].to_numpy() == 1) if len(known) else -np.inf
    k = scored.where((F.col("log_weight") >= float(cut)) & (F.col("log_weight") > float("-inf"))).count()
    model.least_key = kth_largest(scored, "key", k)
    return model


def resample(documents: DataFrame, model: Resampler) -> DataFrame:
    """Add log_weight, key and kept to ``documents``.

    ``kept`` is true for the k documents with the largest keys; documents
    that tie with the last of them are kept too.  Texts that are null or
    without a word or sign have no key that could be large enough.
    """
    least = F.lit(model.least_key).cast("double")
    return _with_keys(documents, model).withColumn(
        "kept", F.coalesce((F.col("key") >= least) & (F.col("key") > float("-inf")), F.lit(False))
    )

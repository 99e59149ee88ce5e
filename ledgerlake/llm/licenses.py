"""Recognise licence notices by an index of their rare words.

Templates are indexed by word and position.  The rarest licence words of a
text vote for a template and the place where it would start; places with
enough votes are verified by the template's key phrases and by how many of
its words stand where they should.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.words import ALPHANUMERIC, column_words, word_hash

#: Short phrases that name a licence wherever they stand.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Label: usual notice, and the phrases that must stand in it.
NOTICES = {
    "apache-2.0": ("licensed under the apache license version 2 0", ["apache license", "version 2 0"]),
    "mit": ("released under the mit license", ["mit license"]),
    "mit-text": (
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
        ["permission is hereby granted free of charge"],
    ),
    "gpl-3.0": ("this work is licensed under the gnu general public license version 3", ["gnu general public license", "version 3"]),
    "gpl-2.0": ("this work is licensed under the gnu general public license version 2", ["gnu general public license", "version 2"]),
    "lgpl": ("licensed under the gnu lesser general public license", ["lesser general public license"]),
    "agpl": ("licensed under the gnu affero general public license", ["affero general public license"]),
    "mpl-2.0": ("subject to the terms of the mozilla public license v 2 0", ["mozilla public license"]),
    "bsd": (
        "redistribution and use in source and binary forms with or without modification are permitted",
        ["redistribution and use in source and binary forms"],
    ),
    "cc-by-4.0": ("licensed under cc by 4 0", ["cc by 4 0"]),
    "cc-by-sa-4.0": ("licensed under cc by sa 4 0", ["cc by sa"]),
    "cc-by-nc-4.0": ("licensed under cc by nc 4 0", ["cc by nc"]),
    "cc0": ("dedicated to the public domain under cc0 1 0 universal", ["cc0"]),
    "unlicense": ("this is free and unencumbered software released into the public domain", ["unencumbered software"]),
}

#: Rarest words of a notice that vote for it ...
VOTERS = 3
#: ... within so many words of the place they agree on.
SLACK = 2
#: Share of a notice's words that must stand in place.
COVERAGE = 0.6

_VOCABULARY = {w: word_hash(w) for text in [*PHRASES, *(t for t, _ in NOTICES.values())] for w in text.split()}
_HASHES = np.array(sorted(_VOCABULARY.values()), dtype=np.uint64)


def _words(column: pa.Array) -> Iterator[tuple[int, np.ndarray, list[tuple[int, np.ndarray, np.ndarray]]]]:
    """Blocks: first row, words per row, and (row, positions, hashes) of the licence words of rows that have any."""
    for first, hashes, ends in column_words(column, ALPHANUMERIC):
        place = np.minimum(np.searchsorted(_HASHES, hashes), len(_HASHES) - 1)
        at = np.flatnonzero(_HASHES[place] == hashes)
        cuts, starts = np.searchsorted(at, ends), np.concatenate([[0], ends[:-1]])
        found, low = [], 0
        for row, high in enumerate(cuts):
            if high > low:
                found.append((row, at[low:high] - starts[row], hashes[at[low:high]]))
            low = high
        yield first, ends - starts, found


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(len(_HASHES), dtype=np.int64)
    for batch in batches:
        for _, _, found in _words(batch.column(0)):
            for _, _, hashes in found:
                counts[np.unique(np.searchsorted(_HASHES, hashes))] += 1
    yield pa.record_batch([pa.array(_HASHES.view(np.int64)), pa.array(counts)], ["word", "n"])


def document_frequencies(documents: DataFrame) -> dict[int, int]:
    """In how many documents each licence word occurs, by the word's hash."""
    rows = documents.select(F.col("text").cast("string")).mapInArrow(_document_counts, "word long, n long")
    counted = rows.groupBy("word").agg(F.sum("n").alias("n")).collect()
    return {r.word % (1 << 64): r.n for r in counted}


def _phrase_starts(at: dict[int, int], words: list[int]) -> list[int]:
    return [p for p, w in at.items() if w == words[0] and all(at.get(p + k) == x for k, x in enumerate(words))]


class Index:
    """Postings from rare words to templates and positions."""

    def __init__(self, frequencies: dict[int, int]):
        self.phrases = {label: [_VOCABULARY[w] for w in text.split()] for text, label in PHRASES.items()}
        self.notices = {label: [_VOCABULARY[w] for w in text.split()] for label, (text, _) in NOTICES.items()}
        self.keys = {label: [[_VOCABULARY[w] for w in key.split()] for key in keys] for label, (_, keys) in NOTICES.items()}
        self.postings: dict[int, list[tuple[str, int]]] = defaultdict(list)
        for label, words in self.notices.items():
            rarest = sorted(range(len(words)), key=lambda k: (frequencies.get(words[k], 0), words[k]))[:VOTERS]
            for k in rarest:
                self.postings[words[k]].append((label, k))

    def scan(self, positions: np.ndarray, hashes: np.ndarray) -> tuple[list[tuple[int, str]], dict[str, float]]:
        """Places of the fixed phrases, and the notices recognised with the share of their words in place."""
        at = dict(zip(positions.tolist(), hashes.tolist(), strict=True))
        phrases = [(p, label) for label, words in self.phrases.items() for p in _phrase_starts(at, words)]
        votes: dict[tuple[str, int], int] = defaultdict(int)
        for position, word in at.items():
            for label, k in self.postings.get(word, ()):
                votes[label, position - k] += 1
        notices: dict[str, float] = {}
        for label, start in votes:
            words = self.notices[label]
            near = sum(votes.get((label, start + d), 0) for d in range(-SLACK, SLACK + 1))
            if near < min(VOTERS, len(words)) - 1 or notices.get(label) == 1:
                continue
            close = {p: w for p in range(start - SLACK, start + len(words) + SLACK + 1) if (w := at.get(p)) is not None}
            if not all(_phrase_starts(close, key) for key in self.keys[label]):
                continue
            in_place = max(sum(at.get(start + d + k) == w for k, w in enumerate(words)) for d in range(-SLACK, SLACK + 1))
            if in_place >= COVERAGE * len(words):
                notices[label] = max(notices.get(label, 0), in_place / len(words))
        return sorted(phrases), notices


FOUND = "struct<n_words: long, phrases: array<struct<start: long, label: string>>, notices: array<struct<label: string, score: double>>>"


def find_licenses(documents: DataFrame, frequencies: dict[int, int]) -> DataFrame:
    """Add ``licenses`` to ``documents``: n_words, phrases with the word each starts at, and recognised notices.

    Words are runs of letters, digits and all characters beyond ASCII.  Null
    and empty texts have no words.  ``frequencies`` come from
    ``document_frequencies`` and only decide which words vote.
    """
    index = Index(frequencies)

    def scan(texts: pa.Array) -> pa.Array:
        out = []
        for _, n_words, found in _words(texts):
            rows = [{"n_words": int(n), "phrases": [], "notices": []} for n in n_words]
            for row, positions, hashes in found:
                phrases, notices = index.scan(positions, hashes)
                rows[row]["phrases"] = [{"start": p, "label": label} for p, label in phrases]
                rows[row]["notices"] = [{"label": label, "score": score} for label, score in sorted(notices.items())]
            out += rows
        phrase = pa.struct([("start", pa.int64()), ("label", pa.string())])
        notice = pa.struct([("label", pa.string()), ("score", pa.float64())])
        return pa.array(out, pa.struct([("n_words", pa.int64()), ("phrases", pa.list_(phrase)), ("notices", pa.list_(notice))]))

    return documents.withColumn("licenses", F.arrow_udf(scan, FOUND)(F.col("text").cast("string")))

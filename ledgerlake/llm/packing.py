"""Pack token sequences into bins of fixed length with little padding.

Placing an example uses up three things at once: tokens, segments (examples
that attention has to keep apart) and loss-bearing tokens.  The next example
for an open bin is the one whose needs point the same way as what the bin has
left, by their dot product.  An example is only cut where none fits whole.
"""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import tiktoken
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOCABULARY = "byte_bpe_50k.tiktoken"
#: Names the tokens that stand for a whole literal, whatever surrounds it.
ADDED_TOKENS = "byte_bpe_50k.json"
END_OF_DOCUMENT = 1
#: Examples that wait for a bin; a task holds the tokens of no more.
WAITING = 256

_SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
#: How byte-level vocabularies split a text.  Both patterns split alike if no two white-space characters meet.
_ANY_SPACE, _SINGLE_SPACES = _SPLIT + r"|\s+(?!\S)|\s+", _SPLIT + r"|\s"
#: The fast tokenizer keeps a stack entry for each character of a run of white space.
_LONG_BLANK = r"(?<!\s)\s{10000}"


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold.  By default only its tokens are limited."""

    tokens: int = 2048
    segments: int = 2048
    loss_tokens: int = 2048


def tokenizer(folder: str) -> Callable[[str], np.ndarray]:
    """Text to token ids with the public byte-level vocabulary in ``folder``; literals of added tokens become these."""
    import regex

    with open(os.path.join(folder, VOCABULARY), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    with open(os.path.join(folder, ADDED_TOKENS), encoding="utf-8") as description:
        added = {token["content"]: token["id"] for token in json.load(description)["added_tokens"]}
    general, simple = (
        tiktoken.Encoding(name, pat_str=pattern, mergeable_ranks=ranks, special_tokens=added)
        for name, pattern in (("general", _ANY_SPACE), ("simple", _SINGLE_SPACES))
    )
    safe = tokenizers.Tokenizer.from_file(os.path.join(folder, ADDED_TOKENS))
    double_space, long_blank = regex.compile(r"\s\s"), regex.compile(_LONG_BLANK)

    def encode(text: str) -> np.ndarray:
        if not double_space.search(text):
            return simple.encode_to_numpy(text, allowed_special="all")
        if long_blank.search(text):
            return np.array(safe.encode(text, add_special_tokens=False).ids, dtype=np.uint32)
        return general.encode_to_numpy(text, allowed_special="all")

    return encode


class _Packer:
    """Packs examples as they come; pieces leave once their bin is closed."""

    def __init__(self, limits: Limits, first_bin: int):
        self.full = np.array([limits.tokens, limits.segments, limits.loss_tokens], dtype=float)
        self.tokens, self.bin = limits.tokens, first_bin
        self.needs, self.waiting = np.empty((0, 3)), []
        self.left, self.offset = self.full.copy(), 0

    def _put(self, example: tuple, start: int, end: int) -> tuple:
        key, ids, loss, total, base = example
        piece = (key, base + start, ids[start:end], total, self.bin, self.offset)
        self.left -= (end - start, 1, np.count_nonzero(loss[start:end]))
        self.offset += end - start
        return piece

    def _next_bin(self) -> None:
        self.bin, self.left, self.offset = self.bin + 1, self.full.copy(), 0

    def _wait(self, example: tuple) -> None:
        self.waiting.append(example)
        self.needs = np.vstack([self.needs, [len(example[1]), 1, np.count_nonzero(example[2])]])

    def _take(self, k: int) -> tuple:
        self.needs = np.delete(self.needs, k, axis=0)
        return self.waiting.pop(k)

    def _cut(self, example: tuple) -> int:
        """How many tokens of an example the open bin can take."""
        room = int(self.left[0])
        if np.count_nonzero(example[2][:room]) > self.left[2]:
            room = int(np.searchsorted(np.cumsum(example[2][:room]), self.left[2], side="right"))
        return room

    def _place_one(self) -> Iterator[tuple]:
        fits = (self.needs <= self.left).all(axis=1)
        if self.left[0] and self.left[1] and fits.any():
            match = np.where(fits, (self.needs / self.full) @ (self.left / self.full), -1)
            example = self._take(int(match.argmax()))
            yield self._put(example, 0, len(example[1]))
            return
        longest = int(self.needs[:, 0].argmax())
        room = self._cut(self.waiting[longest]) if self.left[0] and self.left[1] else 0
        if room:
            example = self._take(longest)
            yield self._put(example, 0, room)
            key, ids, loss, total, base = example
            self._wait((key, ids[room:], loss[room:], total, base + room))
        self._next_bin()

    def add(self, key: int | None, ids: np.ndarray, loss: np.ndarray) -> Iterator[tuple]:
        start = 0
        while len(ids) - start >= self.tokens and np.count_nonzero(loss[start : start + self.tokens]) <= self.full[2]:
            yield key, start, ids[start : start + self.tokens], len(ids), -1, 0  # fills a bin alone
            start += self.tokens
        if start < len(ids):
            self._wait((key, ids[start:], loss[start:], len(ids), start))
        while len(self.waiting) >= WAITING:
            yield from self._place_one()

    def finish(self) -> Iterator[tuple]:
        """Place the rest; at the end bins get shorter by powers of two, which need no padding."""
        while self.waiting:
            rest = int(self.needs[:, 0].sum())
            if not self.offset and rest < self.tokens:
                self.left[0] = 1 << rest.bit_length() - 1
            yield from self._place_one()


def pack(
    examples: DataFrame,
    encode: Callable[[], Callable[[str], np.ndarray]],
    limits: Limits = Limits(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize and pack every row; return the pieces.

    Columns: the id as doc_id, start and length in the example's tokens, ids
    (little-endian unsigned 32-bit), doc_tokens, sequence_id and the offset
    within that sequence.  ``encode`` makes the tokenizer inside a task.  An
    end token follows every text, and a null text is that token alone.  For
    instruction data the text column is an array of structs with the text of
    each turn and ``loss``, whether its tokens bear loss; the end token bears
    loss if the last turn does.  All tokens of plain text do.  Each task packs the rows it reads, so nothing is
    shuffled, and a task that runs again gives the same sequences.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, first = encode(), TaskContext.get().partitionId() << 33
        packer, alone = _Packer(limits, first), first + (1 << 32)
        names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

        def table(pieces: list[tuple]) -> pa.RecordBatch:
            nonlocal alone
            rows = []
            for key, start, ids, total, sequence, offset in pieces:
                if sequence < 0:
                    sequence, alone = alone, alone + 1
                rows.append((key, start, len(ids), ids.astype("<u4").tobytes(), total, sequence, offset))
            kinds = [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 3
            columns = zip(*rows, strict=True) if rows else [[]] * len(names)
            return pa.record_batch([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names)

        pieces: list[tuple] = []
        for batch in batches:
            for key, turns in zip(batch.column(0), batch.column(1), strict=True):
                turns = turns.as_py()
                if not isinstance(turns, list):
                    turns = [{"text": turns, "loss": True}]
                encoded = [tokens(turn["text"] or "") for turn in turns]
                ids = np.concatenate([*encoded, [END_OF_DOCUMENT]]).astype(np.uint32)
                bears = [bool(turn["loss"]) for turn in turns] or [True]
                loss = np.repeat([*bears, bears[-1]], [*map(len, encoded or [[]]), 1])
                for piece in packer.add(key.as_py(), ids, loss):
                    pieces.append(piece)
                    if len(pieces) >= 1000:
                        yield table(pieces)
                        pieces = []
        yield table(pieces + list(packer.finish()))

    turns = dict(examples.dtypes)[text_column].startswith("array")
    kind = "array<struct<text: string, loss: boolean>>" if turns else "string"
    text = F.transform(text_column, lambda turn: F.struct(turn["text"], turn["loss"])) if turns else F.col(text_column)
    rows = examples.select(F.col(id_column).cast("long").alias("id"), text.cast(kind).alias("text"))
    return rows.mapInArrow(
        run, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    )

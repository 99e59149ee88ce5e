"""Hash the words of whole columns of text with numpy.

Texts are handled as UTF-8 bytes.  Every pattern here treats all bytes from
0x80 up alike, so splitting bytes gives the same words as splitting characters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are hashed together until they fill a block of so many bytes.
BLOCK_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def byte_classes(separators: bytes) -> np.ndarray:
    """A 256-entry table: true for bytes inside words, false for a separator."""
    table = np.ones(256, dtype=bool)
    table[list(separators)] = False
    return table


#: Words are runs of anything but white space.
SPACE_SEPARATED = byte_classes(b" \t\n\v\f\r")
#: Words are runs of ASCII letters, digits and everything beyond ASCII.
ALPHANUMERIC = byte_classes(bytes(b for b in range(128) if not chr(b).isalnum()))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_cache: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    if len(_cache.get(base, ())) < n:
        _cache[base] = _powers(base, max(n, BLOCK_BYTES + 1))
    return _cache[base]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hash_words(data: np.ndarray, *kinds: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each kind of word: a 64-bit hash of every word in ``data`` (bytes), and the byte each word starts at.

    All kinds share the running sums over the bytes, which cost the most.
    """
    if not len(data):
        return [(np.empty(0, np.uint64), np.empty(0, np.int64)) for _ in kinds]
    text = data.tobytes()
    values = np.frombuffer(text.lower(), np.uint8).astype(np.uint64)
    values += np.uint64(1)
    values *= _power_table(_BASE, len(data))[: len(data)]
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(values, out=sums[1:])
    found = []
    for classes in kinds:
        inside = np.zeros(len(data) + 2, dtype=np.uint8)
        inside[1:-1] = np.frombuffer(text.translate(classes.tobytes()), np.uint8)
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        found.append((mix((sums[ends] - sums[starts]) * _power_table(_BASE_INVERSE, len(data))[starts]), starts))
    return found


def word_hash(word: str) -> int:
    """The hash that ``hash_words`` gives a single word."""
    return int(hash_words(np.frombuffer(word.encode(), np.uint8), SPACE_SEPARATED)[0][0][0])


def text_blocks(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into blocks of whole texts.

    Yields first row, end row, the bytes of the block and where each of its
    rows ends within them.  A separator stands after every text; nulls count
    as empty.
    """
    column = column.cast(pa.large_string())
    n = len(column)
    if not n:
        return
    if column.null_count:
        column = column.fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < n:
        end = int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, side="right")) - 1
        end = min(n, max(end, first + 1))
        lengths = np.diff(offsets[first : end + 1]) + 1
        ends = np.cumsum(lengths)
        block = np.full(ends[-1], 32, dtype=np.uint8)
        keep = np.ones(len(block), dtype=bool)
        keep[ends - 1] = False
        block[keep] = data[offsets[first] : offsets[end]]
        yield first, end, block, ends
        first = end


def column_words(column: pa.Array, classes: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Word hashes of a string column in blocks: first row, hashes, and where each row's words end."""
    for first, _, block, ends in text_blocks(column):
        [(hashes, starts)] = hash_words(block, classes)
        yield first, hashes, np.searchsorted(starts, ends)

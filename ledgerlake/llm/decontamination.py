"""Find benchmark items in documents, also where they were edited a little.

If an item occurs with at most k edits, then one of any k + 1 pieces it is cut
into occurs unchanged.  All pieces are looked up in one pass over a text, and
the surroundings of each hit are verified with Myers' bit-parallel edit
distance.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.storage import stored

#: Edits allowed, as a share of an item's characters.
EDIT_RATE = 0.05
#: Items of up to two words and fewer characters than this count only as whole words, as they also occur inside others.
LOOSE_CHARS = 12
#: Items are matched in blocks of so many characters, one block after the other, so that no task holds more of them.
BLOCK_CHARS = 4_000_000

MATCHES = "array<struct<item_id: long, start: long, end: long, edits: long>>"


def plain(text: str) -> str:
    """Lower case with every white space a blank, character for character."""
    low = text.lower()
    if len(low) != len(text):
        low = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
    for space in "\n\t\r ":
        low = low.replace(space, " ")
    return low


def _way_back(text: str) -> Callable[[int], int]:
    """From a place in ``" ".join(text.split())`` to that of the same character in ``text``; a blank leads to the first of its run."""
    reduced, original, length = [], [], 0
    for word in re.finditer(r"\S+", text):
        reduced.append(length)
        original.append(word.start())
        length += len(word[0]) + 1

    def back(place: int) -> int:
        k = bisect_right(reduced, place) - 1
        return original[k] + place - reduced[k]

    return back


def closest_end(pattern: str, text: str) -> tuple[int, int]:
    """(edits, end) of the best occurrence of ``pattern`` anywhere in ``text``; the first of equals."""
    places: dict[str, int] = defaultdict(int)
    for k, c in enumerate(pattern):
        places[c] |= 1 << k
    mask = (1 << len(pattern)) - 1
    last, up, down, edits = 1 << len(pattern) - 1, mask, 0, len(pattern)
    best = (edits, 0)
    for end, c in enumerate(text, 1):
        here = places.get(c, 0)
        vertical = here | down
        horizontal = (((here & up) + up) ^ up) | here
        more, fewer = down | ~(horizontal | up) & mask, up & horizontal
        edits += bool(more & last) - bool(fewer & last)
        more, fewer = more << 1 & mask, fewer << 1 & mask
        up, down = fewer | ~(vertical | more) & mask, more & vertical
        if edits < best[0]:
            best = (edits, end)
    return best


class Finder:
    """Pieces of benchmark items and where in their items they stand."""

    def __init__(self, items: list[tuple[int, str]]):
        self.items = [(key, " ".join(plain(text).split())) for key, text in items]
        self.items = [(key, text) for key, text in self.items if text]
        self.pieces: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for n, (_, text) in enumerate(self.items):
            parts = int(len(text) * EDIT_RATE) + 1
            cuts = [len(text) * k // parts for k in range(parts + 1)]
            for start, end in zip(cuts, cuts[1:], strict=False):
                self.pieces[text[start:end]].append((n, start))

    def automaton(self) -> ahocorasick.Automaton:
        words = ahocorasick.Automaton()
        for piece, places in self.pieces.items():
            words.add_word(piece, (len(piece), places))
        words.make_automaton()
        return words

    def find(self, automaton: ahocorasick.Automaton, text: str) -> list[tuple[int, int, int, int]]:
        """(item, start, end, edits) of every separate occurrence, by item and start."""
        source = plain(text)
        text = " ".join(source.split())
        hits = sorted({(n, end + 1 - size - at) for end, (size, places) in automaton.iter(text) for n, at in places})
        found, item, done = [], -1, 0
        for n, start in hits:
            key, pattern = self.items[n]
            allowed = int(len(pattern) * EDIT_RATE)
            if n != item:
                item, done = n, 0
            if start + allowed < done:
                continue
            low = max(done, start - allowed, 0)
            window = text[low : start + len(pattern) + 2 * allowed]
            edits, end = closest_end(pattern, window)
            if edits > allowed:
                continue
            _, length = closest_end(pattern[::-1], window[:end][::-1])
            start = low + end - length
            loose = len(pattern) >= LOOSE_CHARS or pattern.count(" ") > 1
            if loose or not (text[low + end : low + end + 1].isalnum() or text[max(0, start - 1) : start].isalnum()):
                found.append((key, start, low + end, edits))
                done = low + end
        if found and len(text) < len(source):
            back = _way_back(source)
            found = [(key, back(start), back(end - 1) + 1, edits) for key, start, end, edits in found]
        return found


def _search_with(finder: Broadcast) -> Callable[[pa.Array], pa.Array]:
    names = ("item_id", "start", "end", "edits")

    def search(texts: pa.Array) -> pa.Array:
        automaton = _automaton(finder)
        found = [finder.value.find(automaton, t) if t and finder.value.pieces else [] for t in texts.to_pylist()]
        rows = [[dict(zip(names, match, strict=True)) for match in matches] for matches in found]
        return pa.array(rows, pa.list_(pa.struct([(n, pa.int64()) for n in names])))

    return search


@lru_cache(maxsize=1)
def _automaton(finder: Broadcast) -> ahocorasick.Automaton:
    """Built once in each Python worker, which keeps only that of the latest block."""
    return finder.value.automaton()


def find_items(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Add ``matches`` to ``documents``: item_id, start, end and edits of each benchmark item found in text.

    The whole text is searched, and any run of white space counts as one
    blank; positions are characters of the text as it is, the end exclusive.
    A column named ``matches`` is replaced.  Items of one or two words with
    fewer than 12 characters are found as whole words only.
    Null or empty texts have no matches.  Null or empty items match nothing,
    and of equal items each is reported.  Items without an id are reported
    with a null one.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).where("text is not null")
    blocks = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS + 1
    found = documents
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        finder = documents.sparkSession.sparkContext.broadcast(Finder([(r.item_id, r.text) for r in rows]))
        matches = F.arrow_udf(_search_with(finder), MATCHES)(F.col("text").cast("string"))
        found = found.withColumn("matches", F.concat("matches", matches) if block else matches)
        if block < blocks - 1:
            found = stored(found)
    return found

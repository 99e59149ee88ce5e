"""Find e-mail addresses, IP addresses, card and phone numbers, plain or disguised.

Plain identifiers follow fixed patterns.  For disguised ones a text is
rewritten: look-alike letters and digits, spelled-out numbers and "at" and
"dot" in words become what they stand for.  The rewriting remembers where each
character came from, so that what is found leads back to the original text.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_DIGIT = re.compile("[0-9]")
# Runs start behind a non-digit and are never shortened, which keeps long runs cheap.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def _digits(text: str) -> list[int]:
    return [int(c) for c in text if "0" <= c <= "9"]


def passes_luhn(digits: list[int]) -> bool:
    doubled = [d * 2 - 9 * (d > 4) for d in digits[-2::-2]]
    return (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def plain_identifiers(text: str) -> Iterator[tuple[int, int, int]]:
    """(start, end, kind) of identifiers written plainly; kinds by their place in KINDS."""
    free = 0
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            free = m.end()
            yield start, free, 0
    if not _DIGIT.search(text):
        return
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            yield *m.span(), 1
    for m in _CARD.finditer(text):
        if 12 <= m.end() - m.start() < 38 and 12 <= len(digits := _digits(m[0])) <= 19 and passes_luhn(digits):
            yield *m.span(), 2
    for m in _PHONE.finditer(text):
        if 9 <= len(_digits(m[0])) <= 15:
            yield *m.span(), 3


#: Letters, most of them Cyrillic or Greek, that look like Latin ones.
_LOOK_ALIKES = dict(zip("асеорхуіјѕԁһАВЕКМНОРСТХІЈЅαονρτικΑΒΕΖΗΙΚΜΝΟΡΤΥΧİıſ", "aceopxyijsdhABEKMHOPCTXIJSaovptikABEZHIKMNOPTYXIis", strict=True))
_UNDISGUISED = {ord(a): b for a, b in _LOOK_ALIKES.items()}
_UNDISGUISED |= {0xFF01 + k: chr(0x21 + k) for k in range(94)}  # full-width forms
_UNDISGUISED |= {0x1D7CE + k: str(k % 10) for k in range(50)}  # mathematical digits
_UNDISGUISED |= {zero + k: str(k) for zero in (0x660, 0x6F0, 0x966) for k in range(10)}  # Arabic-Indic, Persian, Devanagari digits
_MAY_LOOK_ALIKE = re.compile("[İıſΑ-χЅ-ԁ٠-٩۰-۹०-९！-～\U0001d7ce-\U0001d7ff]")

#: Digits in English, Spanish, French and German words.
_SPELLED = (
    "zero one two three four five six seven eight nine",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "null eins zwei drei vier fünf sechs sieben acht neun",
)
_VALUES = {word: str(k) for line in _SPELLED for k, word in enumerate(line.split())} | {"oh": "0", "plus": "+"}
_NUMBER = "(?:" + "|".join(sorted(set(_VALUES) - {"plus"}, key=len, reverse=True)) + ")"
_NUMBERS = re.compile(rf"(?i)\b(?:plus[\s-]+)?{_NUMBER}(?:[\s,-]+{_NUMBER}){{6,}}\b")
# White space is matched from the start of a run only, which keeps long runs cheap.
_OPEN, _SHUT = r"(?<!\s)\s*[\[({<]\s*", r"\s*[\])}>]\s*"
_BRACKETED_DOT = rf"{_OPEN}(?:dot|\.){_SHUT}"
_DOT = rf"(?:{_BRACKETED_DOT}|(?<!\s)\s+dot\s+|\.)"
_LABEL = r"[A-Za-z0-9-]+"
_ANY_ENDING = r"[A-Za-z][A-Za-z0-9-]*[A-Za-z0-9]\b"
#: Endings that tell an address from a sentence with the words "at" and "dot"; brackets around either tell it too.
_ENDINGS = "com|net|org|edu|gov|info|biz|io|co|uk|de|fr|es|it|eu|us|ca|ch|at|nl|ru"
_AT = re.compile(r"@|\b[aA][tT]\b")
_SHUT_AND_DOMAIN = re.compile(rf"(?i){_SHUT}{_LABEL}(?:{_DOT}{_LABEL})*{_DOT}{_ANY_ENDING}")
_KNOWN_DOMAIN = re.compile(rf"(?i)\s*{_LABEL}(?:{_DOT}{_LABEL})*(?:{_BRACKETED_DOT}{_ANY_ENDING}|{_DOT}(?:{_ENDINGS})\b)")
_NAME = re.compile(rf"(?i)(?<![A-Za-z0-9%+_-])[A-Za-z0-9%+_-]++(?:{_DOT}[A-Za-z0-9%+_-]++)*$")
_WORDED_IP = re.compile(rf"(?i)(?<![0-9])[0-9]{{1,3}}(?:{_DOT}[0-9]{{1,3}}){{3}}(?![0-9])")
_AT_OR_DOT = re.compile(rf"(?i){_OPEN}(at|@|dot|\.){_SHUT}|(?<!\s)\s+(at|dot)\s+")


def _may_spell_number(text: str) -> bool:
    """Whether five number words follow each other; of the seven or more in a number, the first and last may touch other signs."""
    words = text.lower().replace(",", " ").replace("-", " ").split()
    return b"\1" * 5 in bytes(map(_VALUES.__contains__, words))


def _before_space(text: str, end: int) -> int:
    while end and text[end - 1].isspace():
        end -= 1
    return end


def _worded_domains(text: str) -> Iterator[tuple[int, int]]:
    """(start, end) of each "at", in words, brackets or as a sign, with the domain behind it."""
    for m in _AT.finditer(text):
        start, end = m.span()
        before = _before_space(text, start)
        if before and text[before - 1] in "[({<" and (domain := _SHUT_AND_DOMAIN.match(text, end)):
            yield _before_space(text, before - 1), domain.end()
        elif m[0] == "@":
            if text[end : end + 1].isalnum() and (domain := _KNOWN_DOMAIN.match(text, end)):
                yield start, domain.end()
        elif before < start and text[end : end + 1].isspace() and (domain := _KNOWN_DOMAIN.match(text, end)):
            yield before, domain.end()


def _name_start(text: str, end: int) -> int | None:
    """Where the name that ends at ``end`` begins; more and more of the text before it is read until all of it is seen."""
    width = 100
    while True:
        low = max(0, end - width)
        name = _NAME.search(text[low:end])
        if not name or name.start() > width // 2 or not low:
            return low + name.start() if name else None
        width *= 2


class _Rewritten:
    """A text with parts replaced, and the way back to the original's positions."""

    def __init__(self, text: str):
        self.source, self.parts, self.at, self.origin, self.length, self.read = text, [], [], [], 0, 0

    def _add(self, part: str, start: int, end: int) -> None:
        self.parts.append(part)
        self.at.append(self.length)
        self.origin.append((start, end, len(part)))
        self.length, self.read = self.length + len(part), end

    def replace(self, start: int, end: int, part: str) -> None:
        self._add(self.source[self.read : start], self.read, start)
        self._add(part, start, end)

    def text(self) -> str:
        self._add(self.source[self.read :], self.read, len(self.source))
        return "".join(self.parts)

    def span(self, start: int, end: int) -> tuple[int, int]:
        def back(position: int, last: bool) -> int:
            k = bisect_right(self.at, position) - 1
            first, stop, length = self.origin[k]
            if stop - first == length:
                return first + position - self.at[k] + last
            return stop if last else first

        return back(start, False), back(end - 1, True)


def disguised_identifiers(text: str) -> Iterator[tuple[int, int, int]]:
    """(start, end, kind), in the original's positions, of what only rewriting the text reveals."""
    beyond_latin = len(text.encode("latin-1", "ignore")) < len(text)
    plain = text.translate(_UNDISGUISED) if beyond_latin and _MAY_LOOK_ALIKE.search(text) else text
    changes = []
    for start, end in _worded_domains(plain):
        if (name := _name_start(plain, start)) is not None:
            for m in _AT_OR_DOT.finditer(plain, name, end):
                changes.append((*m.span(), "@" if (m[1] or m[2]).lower() in ("at", "@") else "."))
    for ip in _WORDED_IP.finditer(plain):
        changes += [(*m.span(), ".") for m in _AT_OR_DOT.finditer(plain, *ip.span())]
    for m in _NUMBERS.finditer(plain) if _may_spell_number(plain) else ():
        value = "".join(_VALUES[w] for w in re.findall(r"\w+", m[0].lower()))
        changes.append((*m.span(), value if value[0] == "+" or passes_luhn(_digits(value)) else "+" + value))
    if plain is text and not changes:
        return
    rewritten = _Rewritten(plain)
    for start, end, part in sorted(changes):
        if start >= rewritten.read:
            rewritten.replace(start, end, part)
    for start, end, kind in plain_identifiers(rewritten.text()):
        yield *rewritten.span(start, end), kind


def _scan(texts: pa.Array) -> pa.Array:
    out = []
    for text in texts.to_pylist():
        found = sorted((s, k, e) for s, e, k in plain_identifiers(text or ""))
        extra = {(s, k, e) for s, e, k in disguised_identifiers(text or "")}
        extra = {(s, k, e) for s, k, e in extra if not any(s < e2 and s2 < e for s2, _, e2 in found)}
        spans = sorted([(s, k, e, False) for s, k, e in found] + [(s, k, e, True) for s, k, e in extra])
        out.append([{"kind": KINDS[k], "start": s, "end": e, "disguised": d} for s, k, e, d in spans])
    return pa.array(out, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("disguised", pa.bool_())])))


def find_identifiers(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """Add ``identifiers``: kind, start, end and disguised of each identifier, in order of start and kind.

    Positions are characters of the original text, the end exclusive.  Plain
    identifiers of different kinds may overlap; disguised ones are added
    where no plain one is.  Null and empty texts have none.  A column named
    ``identifiers`` is replaced.
    """
    udf = F.arrow_udf(_scan, "array<struct<kind: string, start: long, end: long, disguised: boolean>>")
    return documents.withColumn("identifiers", udf(F.col(text_column).cast("string")))

"""Find leaked credentials and tell them from harmless look-alikes.

Long runs of letters, digits and signs, and values assigned to a name such as
"password", are candidates.  A random forest trained on labelled findings
removes the false ones by their length, how their characters change, how much
of them a dictionary covers, the document's path and the words beside them.
"""

from __future__ import annotations

import re
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.forest import Forest

#: Words of the dictionary: those that stand in the most documents.
DICTIONARY_WORDS = 5000
#: Characters before a candidate that count as its neighbourhood.
NEIGHBOURHOOD = 40

_TOKEN = re.compile(r"[A-Za-z0-9_+/=.~-]{16,}+")
_ASSIGNED = re.compile(r"""[=:]\s{0,3}["']?([^\s"'<>,;]{8,}+)""")
_CREDENTIAL = re.compile(r"(?i)(passw|pwd|secret|token|credential|api.?key|access.?key|private.?key|auth|bearer)[\w\"' ]*(?:[=:]|\s)*[\"']?$")
_HARMLESS = re.compile(r"(?i)(sha\d*|md5|checksum|digest|commit|revision|uuid|guid|version|example|https?|www|file|path|id)[\w\"'./: ]*[=:(]*\s*[\"']?$")
_KNOWN_PREFIX = re.compile(r"(AKIA|ASIA|gh[pousr]_|github_pat_|xox[abprs]-|sk-|sk_live_|rk_live_|AIza|glpat-|eyJ)")
_TEST_PATH = re.compile(r"(?i)test|example|sample|doc|fixture|mock")
_WORD = re.compile(r"[^\W\d_]{4,}")
_KINDS = {c: k for k, group in enumerate((string.ascii_lowercase, string.ascii_uppercase, string.digits)) for c in group}


@dataclass(frozen=True)
class Finding:
    """A labelled candidate: the text before it, the value itself, its document's path and whether it is a secret."""

    before: str
    value: str
    path: str
    secret: bool


def example_findings(n: int = 1500, seed: int = 11) -> list[Finding]:
    """Findings made up for training, from the published formats of credentials and of their usual look-alikes."""
    random = np.random.default_rng(seed)
    hexadecimal, mixed = string.hexdigits[:16], string.ascii_letters + string.digits

    def draw(alphabet: str, low: int, high: int | None = None) -> str:
        return "".join(random.choice(list(alphabet), random.integers(low, (high or low) + 1)))

    def pick(*options: str) -> str:
        return str(random.choice(options))

    def words() -> list[str]:
        return [pick("user", "account", "total", "index", "value", "report", "order", "status", "update", "name") for _ in range(4)]

    named = ('token = "', "password: ", "secret=", "api_key = '", "Authorization: Bearer ", "aws_secret_access_key = ", "client_secret: ")
    plain = ("", "see ", "the value of ", "and then ", "with ")
    secrets = (
        lambda: (pick(*named), draw(hexadecimal, pick_length())),
        lambda: (pick(*named), draw(mixed + "+/", 24, 64)),
        lambda: (pick(*named), draw(mixed + "!#$%&*-_", 10, 24)),
        lambda: (pick("password = ", "passwd: ", "pwd="), pick("hunter", "summer", "dragon", "secret") + draw(string.digits, 1, 4) + draw(mixed + "!#$%&*", 2, 8)),
        lambda: (pick(*named, *plain), "AKIA" + draw(string.ascii_uppercase + string.digits, 16)),
        lambda: (pick(*named, *plain), pick("ghp_", "gho_", "sk_live_", "glpat-", "xoxb-") + draw(mixed, 24, 40)),
        lambda: (pick(*named, *plain), "eyJ" + draw(mixed, 30, 60) + "." + draw(mixed, 30, 60)),
    )
    harmless = (
        lambda: (pick("sha256: ", "commit ", "md5=", "checksum: ", "revision "), draw(hexadecimal, pick_length())),
        lambda: (pick("id = ", "uuid: ", *plain), "-".join(draw(hexadecimal, k) for k in (8, 4, 4, 4, 12))),
        lambda: (pick(*plain, "card ", "phone: "), draw(string.digits, 16, 20)),
        lambda: (pick("https:", "see https:", "path = ", "file: "), "//www." + "/".join(words()) + draw(string.digits, 0, 3)),
        lambda: (pick(*plain, "name = "), "_".join(words()) + draw(string.digits, 0, 2)),
        lambda: (pick(*plain), "".join(words()).capitalize() + pick(".", "")),
        lambda: (pick(*plain), draw(string.digits, 2) + "." + "".join(words()) + ".example.com"),
        lambda: (pick(*named), pick("your-token-here", "xxxxxxxxxxxxxxxx", "changeme", "<password>", "${API_TOKEN}", "placeholder_value", "os.environ.get")),
        lambda: (pick(*plain, "ratio: "), "=" * int(random.integers(16, 40))),
    )

    def pick_length() -> int:
        return int(random.choice([32, 40, 64]))

    out = []
    for k in range(n):
        secret = k % 2 == 0
        before, value = random.choice(np.array(secrets if secret else harmless, dtype=object))()
        out.append(Finding(pick("", "and ", "def main ", "of the ") + before, value, pick("src/app.py", "config.yml", "notes.txt", "tests/data.txt"), secret))
    return out


def features(before: str, value: str, path: str, dictionary: frozenset[str]) -> list[float]:
    """Numbers that describe a candidate in its surroundings."""
    kinds = [_KINDS.get(c, 3) for c in value]
    n = len(value)
    low = value.lower()
    covered, at = 0, 0
    while at < n - 3:
        size = next((k for k in range(min(12, n - at), 3, -1) if low[at : at + k] in dictionary), 0)
        covered, at = covered + size, at + max(1, size)
    return [
        n,
        sum(a != b for a, b in zip(kinds, kinds[1:], strict=False)) / n,
        len(set(value)) / min(n, 40),
        kinds.count(0) / n,
        kinds.count(1) / n,
        kinds.count(2) / n,
        sum(c in "./" for c in value) / n,
        sum(c in "aeiou" for c in low) / n,
        covered / n,
        float(_CREDENTIAL.search(before) is not None),
        float(_HARMLESS.search(before) is not None),
        float(_KNOWN_PREFIX.match(value) is not None),
        float(_TEST_PATH.search(path) is not None),
    ]


#: Parts of a dictionary known beforehand; the corpus adds its own words.
_BASE_WORDS = "user account total index value report order status update name test data file example config service token password place your here change".split()


@dataclass
class Detector:
    forest: Forest
    dictionary: frozenset[str]

    def find(self, text: str, path: str) -> list[tuple[int, int, float]]:
        """(start, end, score) of the secrets in a text, in order and without overlap."""
        spans = {m.span(1) for m in _ASSIGNED.finditer(text) if _CREDENTIAL.search(text, max(0, m.start() - NEIGHBOURHOOD), m.start() + 1)}
        if not text.isalpha() and any(d in text for d in string.digits):
            spans |= {m.span() for m in _TOKEN.finditer(text) if any(c in string.digits for c in m[0])}
        if not spans:
            return []
        ordered = sorted(spans, key=lambda s: (s[0], -s[1]))
        rows = [features(text[max(0, s - NEIGHBOURHOOD) : s], text[s:e], path, self.dictionary) for s, e in ordered]
        found, done = [], 0
        for (start, end), score in zip(ordered, self.forest.predict(np.array(rows)), strict=True):
            if score >= 0.5 and start >= done:
                found.append((start, end, float(score)))
                done = end
        return found


def train_detector(documents: DataFrame, findings: list[Finding] | None = None) -> Detector:
    """Train on labelled ``findings``; the most common words of all ``documents`` fill the dictionary."""
    words = documents.select(F.explode(F.array_distinct(F.split(F.lower(F.col("text").cast("string")), r"[^\p{L}]+"))).alias("word"))
    words = words.where(F.length("word").between(4, 12))
    common = words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(DICTIONARY_WORDS).collect()
    dictionary = frozenset(_BASE_WORDS) | {r.word for r in common}
    findings = example_findings() if findings is None else findings
    rows = np.array([features(f.before[-NEIGHBOURHOOD:], f.value, f.path, dictionary) for f in findings])
    return Detector(Forest(rows, np.array([f.secret for f in findings])), dictionary)


def find_secrets(documents: DataFrame, detector: Detector, path_column: str = "source") -> DataFrame:
    """Add ``secrets`` and ``redacted`` to ``documents``.

    ``secrets`` has start, end (characters, exclusive) and score; ``redacted``
    is the text with every secret replaced by "[secret]".  Null texts have no
    secrets and stay null; a null path counts as an empty one.  Columns of
    these two names are replaced.
    """
    bound = documents.sparkSession.sparkContext.broadcast(detector)  # at most DICTIONARY_WORDS words and the trees

    def scan(texts: pa.Array, paths: pa.Array) -> pa.Array:
        out = []
        for text, path in zip(texts.to_pylist(), paths.to_pylist(), strict=True):
            found = bound.value.find(text, path or "") if text else []
            parts, read = [], 0
            for start, end, _ in found:
                parts += [text[read:start], "[secret]"]
                read = end
            out.append(
                {
                    "secrets": [{"start": s, "end": e, "score": score} for s, e, score in found],
                    "redacted": "".join(parts) + text[read:] if found else text,
                }
            )
        span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])
        return pa.array(out, pa.struct([("secrets", pa.list_(span)), ("redacted", pa.string())]))

    udf = F.arrow_udf(scan, "struct<secrets: array<struct<start: long, end: long, score: double>>, redacted: string>")
    found = documents.withColumn("_found", udf(F.col("text").cast("string"), F.col(path_column).cast("string")))
    return found.withColumns({"secrets": F.col("_found.secrets"), "redacted": F.col("_found.redacted")}).drop("_found")

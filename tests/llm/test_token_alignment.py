"""Token alignment against comparing all pairs of tokens."""

from __future__ import annotations

import os
from collections import Counter
from hashlib import sha256

import pytest
import sentencepiece
from tokenizers import Tokenizer

from ledgerlake.llm import token_alignment
from tests.llm.conftest import prose

COLUMNS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def spans(ids, table):
    end, out = 0, []
    for i in ids:
        out.append((i, end, end + len(table[i])))
        end = out[-1][2]
    return out


def directly(texts: list[str | None]) -> list[tuple]:
    """The expected rows, by comparing every token of a text with every other."""
    folder = os.environ["TOKENIZER_DIR"]
    byte_level = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    byte_level.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    bytes_a, bytes_b = token_alignment.byte_level(folder)[1], token_alignment.pieces(folder)[1]
    linked, counts = [], Counter()
    for text in texts:
        a = byte_level.encode(" " + text, add_special_tokens=False).ids if text else []
        b = pieces.encode(text) if text else []
        if not text or any(b"".join(t[i] for i in ids) != f" {text}".encode() for ids, t in ((a, bytes_a), (b, bytes_b))):
            linked.append(None)
            continue
        a, b = spans(a, bytes_a), spans(b, bytes_b)
        links = [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]
        cuts = sorted({e for *_, e in a} & {f for *_, f in b})
        groups = [tuple(",".join(str(i) for i, _, e in side if lo < e <= hi) for side in (a, b)) for lo, hi in zip([0, *cuts], cuts)]
        counts.update(links)
        linked.append((len(a), len(b), groups, links))
    most = Counter()
    for (_, j), n in counts.items():
        most[j] = max(most[j], n)
    return [
        (0, 0, 0, 0, 0, 0, "")
        if found is None
        else (
            *found[:2],
            len(found[2]),
            len(found[3]),
            sum(counts[pair] == most[pair[1]] for pair in found[3]),
            sum(counts[pair] for pair in found[3]),
            sha256(";".join(map("|".join, found[2])).encode()).hexdigest(),
        )
        for found in linked
    ]


TEXTS = [
    None, "", " ", "one", "Unbelievable misunderstandings, antidisestablishmentarianism!", "  two  blanks\n\n\ttab ", "漢字かな 😀 é ß",
    "<|endoftext|> <s> </s> <0x41> <unk>", "a▁b", "nul \x00 byte", "Привет, мир", prose(1), prose(1), prose(2, 300), "x" * 500,
]


@pytest.mark.parametrize("pairs, links, size", [(1 << 18, 1 << 20, 1 << 20), (40, 7, 50)])
def test_equals_comparing_all_tokens(spark, monkeypatch, pairs, links, size):
    monkeypatch.setattr(token_alignment, "BROADCAST_PAIRS", pairs)
    folder = os.environ["TOKENIZER_DIR"]
    rows = spark.createDataFrame([(i, t, i) for i, t in enumerate(TEXTS)], "doc_id long, text string, n_a int")
    monkeypatch.setattr(token_alignment, "ROW_LINKS", links)
    monkeypatch.setattr(token_alignment, "BATCH_BYTES", size)
    got = token_alignment.align_tokenizers(rows, lambda: token_alignment.byte_level(folder), lambda: token_alignment.pieces(folder))
    found = {r.doc_id: tuple(r[c] for c in COLUMNS) for r in got.collect()}
    assert [found[i] for i in range(len(TEXTS))] == directly(TEXTS)


def test_odd_documents(odd_documents, no_documents):
    folder = os.environ["TOKENIZER_DIR"]
    make = (lambda: token_alignment.byte_level(folder), lambda: token_alignment.pieces(folder))
    got = token_alignment.align_tokenizers(odd_documents, *make).collect()
    assert len(got) == 12 and {r.n_links for r in got if r.doc_id in (0, 1)} == {0}
    assert len({r.groups_sha256 for r in got if r.doc_id in (5, 6)}) == 1
    assert token_alignment.align_tokenizers(no_documents, *make).count() == 0


def test_long_runs_of_blanks_are_encoded():
    encode, table = token_alignment.byte_level(os.environ["TOKENIZER_DIR"])
    for blank in " \n":
        text = "a" + blank * 2_000_000 + "b"
        assert b"".join(table[i] for i in encode(text)) == f" {text}".encode()

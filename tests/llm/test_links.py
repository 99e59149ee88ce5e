"""Near-duplicate joins against comparing all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from ledgerlake.llm import families, jaccard_join, vector_dedup
from ledgerlake.llm.components import connected_components
from tests.llm.conftest import prose


def components(ids, linked):
    """Smallest id reachable from each, by following links one by one."""
    out = {}
    for start in range(len(ids)):
        seen, waiting = {start}, [start]
        while waiting:
            a = waiting.pop()
            new = {b for b in range(len(ids)) if linked(a, b)} - seen
            seen |= new
            waiting += new
        out[ids[start]] = min(ids[k] for k in seen)
    return out


def test_components_of_a_long_chain_and_a_hub(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7), (None, 3)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {100 + i: 100 for i in range(30)}


@pytest.mark.parametrize("block", [1024, 7])
def test_documents_link_as_in_comparing_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(families, "BLOCK_MEMBERS", block)
    draw, texts = random.Random(5), [None, "", "a b", "A  b", "a b c"]
    for k in range(6):
        words = prose(k, 40 + 60 * k).split()
        for _ in range(8):
            copy = [draw.choice(["new", "word", w]) if draw.random() < 0.03 else w for w in words]
            texts.append(" ".join(copy[: len(copy) - draw.randrange(6)]))
    ids = random.Random(1).sample(range(1000), len(texts))

    def shingles(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets = [shingles(t) for t in texts]

    def linked(a, b):
        return a != b and bool(sets[a]) and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])

    want = components(ids, linked)
    rows = spark.createDataFrame(list(zip(ids, texts, strict=True)), "doc_id long, text string")
    got = {r.doc_id: r for r in jaccard_join.link_documents(rows).collect()}
    assert {i: r.component_id for i, r in got.items()} == want
    assert {i: r.n_shingles for i, r in got.items()} == {i: len(s) for i, s in zip(ids, sets, strict=True)}
    assert {i: r.n_links for i, r in got.items()} == {i: sum(linked(a, b) for b in range(len(ids))) for a, i in enumerate(ids)}
    assert max(r.n_links for r in got.values()) > 3


def test_sets_on_both_sides_of_the_small_size_are_linked(spark):
    # Texts of 127 and 129 shingles, 110 in common, of which the 15 least hashes lie outside the slice.
    rows = []
    for n in (2463, 3476):
        common = [f"{n}-{k}" for k in range(114)]
        rows += [(2 * n + own, " ".join(common + [f"{n}-{own}-{k}" for k in range(17 + 2 * own)])) for own in (0, 1)]
    got = jaccard_join.link_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.n_shingles for r in got} == {127, 129}
    assert all(r.n_links == 1 and r.component_id == r.doc_id // 2 * 2 for r in got)


def test_odd_documents_link_with_their_repeats_only(odd_documents, no_documents):
    got = sorted((r.doc_id if r.doc_id is not None else -1, r.component_id, r.n_links) for r in jaccard_join.link_documents(odd_documents).collect())
    assert len(got) == 12 and got[0] == (-1, None, 0)
    assert [g for g in got if g[0] in (5, 6)] == [(5, 5, 2), (5, 5, 2), (6, 5, 2)]
    assert all(c == i and n == 0 for i, c, n in got if i not in (-1, 5, 6))
    assert jaccard_join.link_documents(no_documents).count() == 0


@pytest.mark.parametrize("few", [vector_dedup.FEW_VECTORS, 1])
def test_vectors_link_as_in_comparing_all_pairs(spark, monkeypatch, few):
    monkeypatch.setattr(vector_dedup, "FEW_VECTORS", few)
    random_rows = np.random.default_rng(2)
    centres = random_rows.normal(size=(12, 24))
    vectors = [(c + random_rows.normal(size=24) * spread).tolist() for c in centres for spread in (0.05, 0.1, 0.2, 0.3)]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [None] * 24, [float("inf")] + [1.0] * 23, [1.0, 2.0]]
    vectors += [vectors[0], vectors[0]]
    unit = np.array([np.array(v) / np.linalg.norm(v) for v in vectors])
    near = unit @ unit.T >= 0.95
    want = components(list(range(len(vectors))), lambda a, b: a != b and near[a, b])
    rows = [(i, v) for i, v in enumerate(vectors + odd)]
    got = {r.vec_id: r for r in vector_dedup.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert {i: got[i].component_id for i in want} == want
    assert [got[i].n_links for i in want] == (near.sum(axis=1) - 1).tolist()
    assert all(got[i].n_links == 0 and got[i].kept for i in range(len(vectors), len(rows)))
    assert vector_dedup.link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


@pytest.mark.parametrize("few", [vector_dedup.FEW_VECTORS, 1])
def test_vectors_of_every_length_are_linked(spark, monkeypatch, few):
    monkeypatch.setattr(vector_dedup, "FEW_VECTORS", few)
    draw = np.random.default_rng(3)
    long, short = draw.normal(size=(6, 24)).tolist(), draw.normal(size=(3, 10)).tolist()
    rows = list(enumerate(long)) + [(10 + i, v) for i, v in enumerate(short + short)] + [(0, short[0])]
    got = vector_dedup.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    want = [(i, 0, i) for i in range(6)] + [(0, 2, 0), (10, 2, 0), (13, 2, 0)] + [(i, 1, 11 + (i - 11) % 3) for i in (11, 12, 14, 15)]
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in got) == sorted(want)

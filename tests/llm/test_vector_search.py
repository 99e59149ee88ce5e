"""Vector search against ranking all vectors."""

from __future__ import annotations

import numpy as np
import pytest

from ledgerlake.llm import vector_search

SCHEMA = "vec_id long, embedding array<double>, rank string"


def ranked(rows, count):
    """For every id divisible by 5, all other vectors by inner product."""
    return {
        i: sorted((-float(np.dot(v, w)), j) for j, w in rows if j != i and len(v) == len(w))[:count] for i, v in rows if i % 5 == 0
    }


def search(spark, rows, count):
    table = spark.createDataFrame([(i, v, "mine") for i, v in rows], SCHEMA)
    got: dict = {}
    for r in vector_search.nearest_vectors(table, table.where("vec_id % 5 = 0"), count).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((-r.score, r.vec_id))
        assert r.rank == len(got[r.query_id])
    return got


def test_small_tables_are_ranked_exactly(spark):
    # Whole numbers, so that scores tie exactly; lengths differ, and one group of copies outnumbers the answers.
    draw = np.random.default_rng(4)
    vectors = draw.integers(-3, 4, size=(60, 6)).astype(float)
    vectors[20:50] = vectors[20]
    rows = [(i, v) for i, v in enumerate(vectors.tolist()) if any(v)] + [(100, [1.0, 2.0]), (101, [2.0, 1.0]), (102, [0.5, 0.5])]
    odd = [(200, None), (205, []), (210, [0.0] * 6), (215, [float("nan")] * 6), (220, [None] * 6), (None, [1.0] * 6), rows[0]]
    assert search(spark, rows + odd, 7) == ranked(rows, 7)
    assert search(spark, [(200, None)], 7) == {}


@pytest.mark.parametrize("spread", [0.15, 3.0])
def test_most_neighbours_are_found_in_learned_parts(spark, monkeypatch, spread):
    monkeypatch.setattr(vector_search, "PART_VECTORS", 100)
    monkeypatch.setattr(vector_search, "BLOCK_VECTORS", 60)
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", 30)
    draw = np.random.default_rng(5)
    vectors = draw.normal(size=(40, 24))[np.arange(3000) % 40] + spread * draw.normal(size=(3000, 24))
    vectors *= draw.uniform(0.5, 1.5, size=(3000, 1))
    rows = list(enumerate(vectors.tolist()))
    got, want = search(spark, rows, 10), ranked(rows, 10)
    found = [len({j for _, j in got[i]} & {j for _, j in want[i]}) for i in want]
    assert np.mean(found) >= 9.0
    for i, answers in got.items():
        assert np.allclose([-s for s, _ in answers], [vectors[i] @ vectors[j] for _, j in answers], rtol=1e-12)


def test_graph_is_cut_between_its_clusters():
    # Eight rings of 50 nodes with no edge between them.
    node = np.arange(400)
    neighbours = np.stack([node // 50 * 50 + (node + step) % 50 for step in (1, 2, 48, 49)], axis=1)
    parts = vector_search.cut_graph(neighbours, 2)
    assert np.bincount(parts).tolist() == [100] * 4
    assert (parts[neighbours] == parts[:, None]).mean() > 0.9

"""The Merkle manifest against building each tree directly."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import merkle
from ledgerlake.llm.queries import verify_copies


def digest(*texts: str) -> str:
    return sha256("".join(texts).encode()).hexdigest()


def tree(nodes: list[str]) -> tuple[str, list[list[list[str]]]]:
    """The root, and for every node its siblings on each side, level by level."""
    paths, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, place in zip(paths, places, strict=True):
            run = place // 16 * 16
            path.append([nodes[run:place], nodes[place + 1 : run + 16]])
        nodes = [digest(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)]
        places = [p // 16 for p in places]
    return nodes[0], paths


def expected(leaves: list[tuple]) -> list[tuple]:
    """Every row of the manifest for (group, key, leaf, claimed)."""
    groups: dict = {}
    for leaf in sorted(leaves, key=lambda r: (r[1] is not None, r[1] or 0, r[2])):
        groups.setdefault(leaf[0], []).append(leaf)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    built = {g: tree([r[2] for r in groups[g]]) for g in names}
    root, above = tree([built[g][0] for g in names])
    out = []
    for g, upper in zip(names, above, strict=True):
        subroot, paths = built[g]
        for (_, key, leaf, claimed), path in zip(groups[g], paths, strict=True):
            folded = claimed or leaf
            for left, right in path + upper:
                folded = digest(*left, folded, *right)
            proof = digest(*[n for sides in path + upper for side in sides for n in side])
            out.append((key, leaf, subroot, root, proof, folded, folded == root))
    return sorted(out, key=repr)


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 16, None: 17}, {"b": 257, "ab": 4097, "é": 1, "": 3, None: 2}, {f"g{i}": 1 + i % 3 for i in range(300)}])
def test_equals_building_the_trees_directly(spark, sizes):
    leaves = [(g, k * 7 % n, digest(str(g), str(k)), digest("altered", str(k)) if k % 5 == 1 else None) for g, n in sizes.items() for k in range(n)]
    got = merkle.prove(spark.createDataFrame(leaves, "group string, key long, leaf string, claimed string"))
    assert sorted(map(tuple, got.collect()), key=repr) == expected(leaves)


def test_leaves_tell_nulls_from_texts_and_count_bytes(spark):
    row = spark.sql("select cast(null as string) a, '' b, '-' c, 'é1' d, 12L e").select(merkle.leaf_digest(*map(F.col, "abcde"))).first()
    assert row[0] == digest("-", "0:", "1:-", "3:é1", "2:12")


def test_odd_documents(odd_documents, no_documents):
    same = verify_copies(odd_documents.withColumn("delivered_text", F.col("text"))).collect()
    assert len(same) == 12 and all(r.verified for r in same) and len({r.root for r in same}) == 1
    # Made up for the test: every text is damaged, but a null or empty text cannot be told from itself.
    damaged = verify_copies(odd_documents.withColumn("delivered_text", F.upper("text"))).collect()
    assert {r.doc_id for r in damaged if r.verified} == {0, 1, 2, 4}
    assert verify_copies(no_documents.withColumn("delivered_text", F.col("text"))).count() == 0

"""Aligning the trees of pages, against trying every alignment."""

from __future__ import annotations

import random
from collections import Counter

from ledgerlake.llm.html_text import Branch, match_trees, node_keys, outline, parse, shared_tree


def best(a: Branch, b: Branch) -> int:
    """Most nodes with equal text that any alignment has, from all ways to pair or skip the first branches."""
    own = int(a.key is not None and a.key == b.key)

    def rows(left: tuple, right: tuple) -> int:
        if not left or not right:
            return 0
        skip = max(rows(left[1:], right), rows(left, right[1:]))
        return max(skip, best(left[0], right[0]) + rows(left[1:], right[1:])) if left[0].tag == right[0].tag else skip

    return own + rows(a.branches, b.branches)


def random_tree(draw: random.Random, depth: int = 0) -> Branch:
    branches = tuple(random_tree(draw, depth + 1) for _ in range(draw.randrange(5 - depth)))
    return Branch(draw.choice("pd") if depth else "html", draw.choice([None, 1, 2, 3, 4]), branches)


def changed(draw: random.Random, tree: Branch) -> Branch:
    """The tree with some branches left out, repeated or given another key."""
    branches = [changed(draw, b) for b in tree.branches for _ in range(draw.choice([0, 1, 1, 1, 1, 2]))]
    return tree._replace(key=draw.choice([tree.key] * 4 + [5]), branches=tuple(branches))


def test_alignment_has_as_many_equal_nodes_as_the_best_of_all():
    draw, sizes = random.Random(4), Counter()
    for _ in range(600):
        a = random_tree(draw)
        b = draw.choice([random_tree(draw), changed(draw, a)])
        keys = match_trees(a, b)
        assert len(keys) == best(a, b)
        assert not Counter(keys) - Counter(a.keys()) and not Counter(keys) - Counter(b.keys())
        sizes[len(keys)] += 1
    assert max(sizes) > 6


def test_nodes_in_another_order_or_place_are_not_all_aligned():
    def tree(page: str) -> dict:
        top = parse(page)
        return dict(zip(("depths", "tags", "keys"), outline(top, node_keys(top, True)[1]), strict=True))

    def common(a: str, b: str) -> int:
        pages = tree(a), tree(b)
        shared = set(pages[0]["keys"]) & set(pages[1]["keys"])
        return len(match_trees(*(shared_tree(p, shared) for p in pages)))

    assert common("<p>follow us<p>one<p>write to us", "<p>follow us<p>two<p>three<p>write to us") == 2
    assert common("<p>a<p>b", "<p>b<p>a") == 1
    assert common("<div><p>a</div>", "<p>a") == 0
    many = [f"<div>post {n}<b>Reply</b></div>" for n in range(3000)]
    assert common("".join(many), "".join(many[:10] + many[20:]).replace("post", "note")) == 2990

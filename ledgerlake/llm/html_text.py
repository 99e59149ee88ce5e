"""Extract the main text of web pages by learning each site's template.

The trees of a host's pages are aligned with those of a few of its pages by
simple tree matching.  Nodes whose text stays the same in nearly all pages are
the template, and the slots whose text varies hold the content.  Together with
what tags and class names say about menus, adverts and the like, this leaves
the article.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Collection, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from hashlib import blake2b
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.storage import stored

#: A node is part of the template if at least this share of a host's different pages, and LEAST_PAGES of them, have it.
CONSTANT = 0.9
LEAST_PAGES = 5
#: Pages of a host that all its others are aligned with.  One that lacks a part of the template does no harm beside the rest.
SAMPLE_PAGES = 3
#: Levels of a tree.  What lies deeper counts as text of its ancestor on the last level.
DEEPEST = 400
#: Hosts with more than this share of all pages, and LARGE_PAGES at least, are spread over several groups.
LARGE_HOST = 0.001
LARGE_PAGES = 48

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|noscript|template|textarea|title|iframe)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    # Quotes enclose a value only behind an equals sign; elsewhere they are ordinary characters.
    r"|<(?P<close>/?)(?P<name>[a-zA-Z][a-zA-Z0-9:-]*)(?P<rest>(?:[^>=]|=\s*(?:\"[^\"]*\"|'[^']*'|[^\s>]*))*+)>|<[!?][^>]*>",
    re.S | re.I,
)
_CUE = re.compile(r"""(?i)\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hgroup hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Start tags that end an open element of the same group.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_LEFT_OUT = frozenset("head nav footer aside form button select dialog svg object".split())
#: Words in class, id and role that mark what is not the article.
_NOT_ARTICLE = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies disqus footer "
    "login menu modal nav navbar navigation newsletter notice pagination popup promo related replies reply respond search share sharing "
    "sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Words that may stand beside those in one name, as in "site-footer"; "has-comments" or "share-of-votes" name something else.
_PARTS_OF_PAGES = frozenset(
    "area bar block blog body bottom box buttons column container first form global header icons inner item items last left links list "
    "main media outer page panel post posts primary right section secondary site slot thread title top wrap wrapper".split()
)
#: Names of elements that hold the article, whatever else they are called.
_ARTICLE = frozenset("article body content entry main post story text".split())


@lru_cache(maxsize=4096)
def _marks_boilerplate(cues: str) -> bool:
    """Whether an element's class, id and role say that it is no part of the article."""
    names = [set(re.split(r"[^a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", name).lower())) - {""} for name in cues.split()]
    if any(len(name) == 1 and name <= _ARTICLE for name in names):
        return False
    return any(name & _NOT_ARTICLE and name <= _NOT_ARTICLE | _PARTS_OF_PAGES for name in names)


@dataclass
class Node:
    tag: str
    cues: str = ""
    parts: list[Node | str] = field(default_factory=list)
    #: Whether the page's main element lies inside.
    holds_main: bool = False

    @property
    def nodes(self) -> list[Node]:
        return [p for p in self.parts if isinstance(p, Node)]

    def left_out(self, in_article: bool) -> bool:
        if self.tag in _LEFT_OUT or self.tag == "header" and not in_article:
            return True
        if self.tag == "article":
            return "comment" in self.cues.lower()
        return bool(self.cues) and self.tag not in ("html", "body", "main") and not self.holds_main and _marks_boilerplate(self.cues)


def parse(page: str) -> Node:
    """The tree of a page.  Missing end tags are supplied; character references are decoded."""
    root = Node("html")
    stack, read = [root], 0

    def add(part: Node | str) -> None:
        if isinstance(part, str) or len(stack) < DEEPEST:
            stack[min(len(stack), DEEPEST) - 1].parts.append(part)
        elif part.tag in _BLOCKS or part.tag == "br":
            stack[DEEPEST - 1].parts.append(" ")

    for m in _TAG.finditer(page):
        if m.start() > read:
            add(html.unescape(page[read : m.start()]))
        read = m.end()
        name = (m["name"] or "").lower()
        if not name:
            continue
        if m["close"]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == name:
                    del stack[depth:]
                    break
            continue
        ends = _ENDS.get(name, {"p"} if name in _BLOCKS else set())
        for depth in range(len(stack) - 1, 0, -1) if ends else ():
            if stack[depth].tag in ends:
                del stack[depth:]
                break
            if stack[depth].tag in _BLOCKS and stack[depth].tag != "p":
                break
        rest = m["rest"]
        node = Node(name, " ".join("".join(c) for c in _CUE.findall(rest)) if rest else "")
        add(node)
        if name == "main":
            for above in reversed(stack):
                if above.holds_main:
                    break
                above.holds_main = True
        if name not in _VOID and not rest.endswith("/"):
            stack.append(node)
    if read < len(page):
        add(html.unescape(page[read:]))
    return root


def _articles(node: Node) -> Iterator[Node]:
    """The outermost articles; what they hold, nested articles included, is theirs."""
    for child in node.nodes:
        if child.left_out(False):
            continue
        if child.tag in ("article", "main"):
            yield child
        else:
            yield from _articles(child)


def _content(page: Node) -> tuple[Node, bool]:
    """A node that holds all articles, or the page if it has none, and whether it has."""
    articles = list(_articles(page))
    return (Node("html", parts=articles), True) if articles else (page, False)


def _hash(*texts: str) -> int:
    digest = blake2b("\0".join(texts).encode("utf-8", "surrogatepass"), digest_size=8).digest()
    return int.from_bytes(digest, "little", signed=True)


def node_keys(top: Node, in_article: bool) -> tuple[int, dict[int, int]]:
    """A hash of all text in ``top``, and by id() of each node in it one of the node's tags from ``top``, cues and text."""
    words: list[str] = []
    keys: dict[int, int] = {}
    last = (0, 0, "")

    def text_since(start: int) -> str:
        nonlocal last
        if last[:2] != (start, len(words)):  # a node often holds just one other
            last = (start, len(words), str(_hash(" ".join(words[start:]))))
        return last[2]

    def walk(node: Node, place: str) -> None:
        for part in node.parts:
            if isinstance(part, str):
                words.extend(part.split())
            elif not part.left_out(in_article):
                start, inner = len(words), f"{place} {part.tag}"
                walk(part, inner)
                if len(words) > start:
                    keys[id(part)] = _hash(inner, part.cues, text_since(start))

    walk(top, "")
    return _hash(" ".join(words)), keys


def blocks(page: Node, template: Collection[int]) -> str:
    """The main text: one line for each block of the articles whose key is not in ``template``."""
    top, in_article = _content(page)
    keys = node_keys(top, in_article)[1] if template else {}
    out: list[str] = []
    line: list[str] = []

    def end() -> None:
        if text := " ".join("".join(line).split()):
            out.append(text)
        line.clear()

    def walk(node: Node) -> None:
        for part in node.parts:
            if isinstance(part, str):
                line.append(part)
            elif part.tag == "br":
                line.append(" ")
            elif not part.left_out(in_article) and keys.get(id(part)) not in template:
                if part.tag in _BLOCKS:
                    end()
                    walk(part)
                    end()
                else:
                    walk(part)

    walk(top)
    end()
    return "\n".join(out)


class Branch(NamedTuple):
    """A node of an outline.  Its key is None if the other tree has no such node."""

    tag: str
    key: int | None
    branches: tuple[Branch, ...]

    def keys(self) -> Iterator[int]:
        if self.key is not None:
            yield self.key
        for branch in self.branches:
            yield from branch.keys()


def outline(top: Node, keys: dict[int, int]) -> tuple[list[int], list[str], list[int]]:
    """Depths, tags and keys of the nodes that hold text, each node before those inside it."""
    rows: list[tuple[int, str, int]] = []

    def walk(node: Node, depth: int) -> None:
        for part in node.nodes:
            if id(part) in keys:
                rows.append((depth, part.tag, keys[id(part)]))
                walk(part, depth + 1)

    walk(top, 0)
    return [r[0] for r in rows], [r[1] for r in rows], [r[2] for r in rows]


def shared_tree(page: dict, shared: Collection[int]) -> Branch:
    """The nodes of an outline whose keys are in ``shared``, and those around them."""
    inside: dict[int, list[Branch]] = defaultdict(list)
    for depth, tag, key in zip(reversed(page["depths"]), reversed(page["tags"]), reversed(page["keys"]), strict=True):
        branches = tuple(reversed(inside.pop(depth + 1, [])))
        if branches or key in shared:
            inside[depth].append(Branch(tag, key if key in shared else None, branches))
    return Branch("html", None, tuple(reversed(inside[0])))


def _heaviest_chain(pairs: Iterator[tuple[int, list[int]]]) -> list[int]:
    """All keys of the pairs (place, keys) with rising places that have most keys together."""
    places, totals, chains = [-1], [0], [None]
    for place, keys in pairs:
        at = bisect_left(places, place)
        total = totals[at - 1] + len(keys)
        if at < len(places) and places[at] == place and totals[at] >= total:
            continue
        end = bisect_right(totals, total, at)
        chain = (keys, chains[at - 1])
        places[at:end], totals[at:end], chains[at:end] = [place], [total], [chain]
    found, chain = [], chains[-1]
    while chain:
        found += chain[0]
        chain = chain[1]
    return found


def match_trees(a: Branch, b: Branch) -> list[int]:
    """Keys of the nodes with equal text in the best alignment of two trees.

    Simple tree matching: a node is aligned with one of the same tag whose
    parent is aligned with its own, and siblings keep their order.  The best
    alignment has most nodes with equal text.
    """
    if a == b:
        return list(a.keys())
    found = [a.key] if a.key is not None and a.key == b.key else []
    left, right = a.branches, b.branches
    # Aligning equal branches at either end is never worse than another choice.
    start, shorter = 0, min(len(left), len(right))
    while start < shorter and left[start] == right[start]:
        start += 1
    end = 0
    while end < shorter - start and left[-1 - end] == right[-1 - end]:
        end += 1
    for branch in left[:start] + left[len(left) - end :]:
        found += branch.keys()
    left, right = left[start : len(left) - end], right[start : len(right) - end]
    holders: dict[int, set[int]] = defaultdict(set)
    for place, branch in enumerate(right if left else ()):
        for key in branch.keys():
            holders[key].add(place)

    def pairs() -> Iterator[tuple[int, list[int]]]:
        for branch in left:
            # From the last place to the first, so that no branch is aligned twice.
            for place in sorted(set().union(*(holders.get(key, ()) for key in branch.keys())), reverse=True):
                if branch.tag == right[place].tag and (keys := match_trees(branch, right[place])):
                    yield place, keys

    return found + _heaviest_chain(pairs())


_OUTLINE = pa.struct([("content", pa.int64()), ("depths", pa.list_(pa.int32())), ("tags", pa.list_(pa.string())), ("keys", pa.list_(pa.int64()))])


def _describe(pages: pa.Array) -> pa.Array:
    """Per page a hash of its main text and the outline of its tree."""
    rows = []
    for page in pages.to_pylist():
        top, in_article = _content(parse(page or ""))
        content, keys = node_keys(top, in_article)
        rows.append((content, *outline(top, keys)))
    return pa.array([dict(zip(_OUTLINE.names, row, strict=True)) for row in rows], _OUTLINE)


def _constant_nodes(pages: pa.Array, samples: pa.Array) -> pa.Array:
    """Per page the keys of its nodes that have the same text in one of the sample pages."""
    rows = []
    for page, others in zip(pages.to_pylist(), samples.to_pylist(), strict=True):
        found: set[int] = set()
        for other in others:
            shared = set(page["keys"]).intersection(other["keys"])
            if not shared <= found:
                found.update(match_trees(shared_tree(page, shared), shared_tree(other, shared)))
        rows.append(list(found))
    return pa.array(rows, pa.list_(pa.int64()))


def _extract(pages: pa.Array, templates: pa.Array) -> pa.Array:
    rows = zip(pages.to_pylist(), templates.to_pylist(), strict=True)
    return pa.array([blocks(parse(page or ""), frozenset(template or ())) for page, template in rows], pa.string())


def _join_hosts(rows: DataFrame, hosts: DataFrame, large: DataFrame, spread_by: Column, how: str) -> DataFrame:
    """Add the columns of ``hosts``, one row per host, to ``rows``; those of large hosts are dealt out by ``spread_by``."""
    groups = F.coalesce("groups", F.lit(1))
    dealt = rows.join(large, "host", "left").withColumn("group", F.pmod(spread_by, groups)).drop("groups")
    copies = hosts.join(large, "host", "left").withColumn("group", F.explode(F.sequence(F.lit(0).cast("long"), groups - 1)))
    return dealt.join(copies.drop("groups"), ["host", "group"], how)


def learn_templates(rows: DataFrame, large: DataFrame) -> DataFrame:
    """(host, template): keys of the nodes that nearly all different pages of a host have in the same place.

    Reads host and html; ``large`` has the number of groups to spread large
    hosts over.  Pages with the same main text count as one, so an article
    that a host repeats is not taken for its template.
    """
    described = rows.select("host", F.arrow_udf(_describe, "struct<content: long, depths: array<int>, tags: array<string>, keys: array<long>>")("html").alias("page"))
    different = stored(described.groupBy("host", F.col("page.content").alias("content")).agg(F.min("page").alias("page")))
    counts = different.groupBy("host").agg(F.count("*").alias("pages")).where(F.col("pages") >= LEAST_PAGES)
    first = F.row_number().over(Window.partitionBy("host").orderBy("content"))
    samples = different.withColumn("place", first).where(F.col("place") <= SAMPLE_PAGES).groupBy("host").agg(F.collect_list("page").alias("samples"))
    aligned = _join_hosts(different, samples.join(counts, "host"), large, F.col("content"), "inner")
    nodes = aligned.select("host", "pages", F.explode(F.arrow_udf(_constant_nodes, "array<long>")("page", "samples")).alias("node"))
    constant = nodes.groupBy("host", "pages", "node").count().where(F.col("count") >= F.greatest(F.lit(LEAST_PAGES), CONSTANT * F.col("pages")))
    return stored(constant.groupBy("host").agg(F.collect_list("node").alias("template")))


def main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) of every row of ``pages``; ``text`` is empty if a page has none.

    Reads page_id, url and html.  Every page of a host counts for its
    template, whatever its size.  Pages of the largest hosts are spread, so a
    host may hold any share of the pages.  Pages without a url count as one
    host; null html is an empty page.  Repeated rows come out repeatedly.
    """
    rows = pages.select(
        F.xxhash64(F.coalesce(F.regexp_extract(F.lower("url"), r"^(?:[a-z]+:)?//([^/:?#]+)", 1), F.lit(""))).alias("host"),
        F.col("page_id").cast("long").alias("page_id"),
        F.col("url").cast("string").alias("url"),
        F.col("html").cast("string").alias("html"),
    )
    most = max(rows.count() * LARGE_HOST, LARGE_PAGES)
    # At most 1 / LARGE_HOST hosts can be that large.
    large = F.broadcast(rows.groupBy("host").count().where(F.col("count") > most).select("host", F.ceil(F.col("count") / most).alias("groups")))
    with_templates = _join_hosts(rows, learn_templates(rows, large), large, F.xxhash64("page_id", "url"), "left")
    return with_templates.select("page_id", "url", F.arrow_udf(_extract, "string")("html", "template").alias("text"))

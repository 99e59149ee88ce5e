"""Classifiers, scans, extraction and packing of texts."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest

from ledgerlake.llm import decontamination, html_text, language_id, licenses, packing, pii, quality, secret_scan, words
from tests.llm.conftest import prose


def test_languages_of_unseen_texts(spark, odd_documents, no_documents):
    # Made-up sentences from typical syllables.
    syllables = {"a": "tion ing the and er".split(), "b": "sch ung ein der keit".split(), "c": "eau oux les ment que".split()}
    draw = random.Random(4)
    rows = [(" ".join("".join(draw.choices(s, k=2)) for _ in range(30)), lang) for lang, s in syllables.items() for _ in range(20)]
    texts = spark.createDataFrame(rows, "text string, lang string").coalesce(1)
    model = language_id.learn(texts)
    got = language_id.identify(texts, model).collect()
    assert all(r.identified.lang == r.lang and not r.identified.ambiguous for r in got)
    odd = {r.doc_id: r.identified for r in language_id.identify(odd_documents, model).collect()}
    assert [odd[i].lang for i in (0, 1, 2, 4)] == ["und"] * 4 and odd[8].lang in syllables
    assert language_id.learn(no_documents) is None
    assert {r.identified.lang for r in language_id.identify(odd_documents, None).collect()} == {"und"}


def test_codewords_differ_in_many_bits():
    for n in (2, 4, 9, 30):
        codes = language_id.codewords(n)
        apart = (codes.shape[1] - codes @ codes.T) / 2 + np.eye(n) * 99
        assert apart.min() >= max(1, codes.shape[1] // 5)


def test_sampling_keeps_good_texts_and_rejects_junk(spark, odd_documents, no_documents):
    rows = [(i, prose(i), 1) for i in range(60)] + [(100 + i, "$$$ buy!! " * 30 + prose(i, 5), 0) for i in range(20)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    labels = texts.where("doc_id % 2 = 0").select("doc_id", "quality")
    got = quality.resample(texts, quality.fit_resampler(texts.drop("quality"), labels)).collect()
    assert all(r.kept == (r.quality == 1) for r in got)
    odd = quality.resample(odd_documents, quality.fit_resampler(odd_documents, labels)).collect()
    assert len(odd) == 12 and not any(r.kept for r in odd if not (r.text or "").strip())
    assert quality.resample(no_documents, quality.fit_resampler(no_documents, labels)).count() == 0


def test_sampling_ends_when_texts_of_a_large_corpus_are_null(spark):
    texts = spark.createDataFrame([(i, prose(i, 8) if i % 400 else None) for i in range(2400)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    got = quality.resample(texts, quality.fit_resampler(texts, labels))
    assert got.where("kept").count() > 0 and got.where("kept and text is null").isEmpty()


def test_kinds_of_words_are_hashed_in_one_pass():
    text = np.frombuffer("Ab, cd!! Ä-ab ".encode(), np.uint8)
    (letters, at), (spaced, spaced_at) = words.hash_words(text, words.ALPHANUMERIC, words.SPACE_SEPARATED)
    assert at.tolist() == [0, 4, 9, 12] and spaced_at.tolist() == [0, 4, 9]
    assert letters.tolist() == [words.word_hash(w) for w in ("ab", "cd", "Ä", "ab")]
    assert spaced.tolist() == [words.word_hash(w) for w in ("ab,", "cd!!", "Ä-ab")]


def test_kth_largest_is_exact(spark):
    values = [random.Random(1).gauss(0, 1) ** 5 for _ in range(5000)] + [0.5] * 3000
    rows = spark.createDataFrame([(v,) for v in values], "v double")
    for k in (1, 10, 2500, 5500, 8000):
        assert quality.kth_largest(rows, "v", k) == sorted(values, reverse=True)[k - 1]
    assert quality.kth_largest(rows, "v", 0) is None


def test_kth_largest_counts_infinite_values(spark):
    values = [float("inf")] * 2 + [float(v) for v in range(3000, 0, -1)] + [float("-inf")] * 2
    rows = spark.createDataFrame([(v,) for v in values], "v double")
    for k in (2, 3, 1500, 3002, 3003, 3004):
        assert quality.kth_largest(rows, "v", k) == values[k - 1]
    assert quality.kth_largest(rows, "v", 3005) is None


def test_benchmark_items_are_found_with_few_edits(spark, odd_documents, no_documents):
    item = prose(50, 20)
    edited = item.replace("river", "rivet", 1).upper().replace(" ", "\n", 3)
    texts = [f"before {item} after", edited, prose(51), item[: len(item) // 2], f"{item} and {item}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame([(1, item), (2, None), (3, "")], "item_id long, text string")
    got = {r.doc_id: r.matches for r in decontamination.find_items(docs, bench).collect()}
    assert [len(got[i]) for i in range(5)] == [1, 1, 0, 0, 2]
    assert texts[0][got[0][0].start : got[0][0].end] == item and got[0][0].edits == 0
    assert all(len(r.matches) == 0 for r in decontamination.find_items(odd_documents, bench.limit(0)).collect())
    assert decontamination.find_items(no_documents, bench).count() == 0


def test_benchmark_items_are_found_with_any_white_space():
    item = "def add(a, b):\n    return a + b"
    finder = decontamination.Finder([(1, item)])
    for copy in (item, item.replace(" ", "\n\n  "), item.replace("\n    ", " ")):
        text = f"  see\n\n{copy}\n\n  end"
        [(key, start, end, edits)] = finder.find(finder.automaton(), text)
        assert (key, text[start:end], edits) == (1, copy, 0)


def test_short_benchmark_items_are_found_inside_running_text():
    for item, around, times in (("two plus two makes four", "x{}y", 1), ("水は何度で沸騰しますか教えて", "先生{}と言", 1), ("forest", "a {}, {}s", 1)):
        finder = decontamination.Finder([(1, item)])
        assert len(finder.find(finder.automaton(), around.format(item, item))) == times


def test_blocks_of_benchmark_items_give_the_same_matches(spark, monkeypatch):
    items = [(k, prose(60 + k, 12)) for k in range(9)]
    docs = spark.createDataFrame([(k, f"{items[k][1]} and {items[-k][1]}") for k in range(1, 9)], "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    whole = {r.doc_id: sorted(r.matches) for r in decontamination.find_items(docs, bench).collect()}
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", 300)
    assert {r.doc_id: sorted(r.matches) for r in decontamination.find_items(docs, bench).collect()} == whole
    assert all(len(m) == 2 for m in whole.values())


def test_bit_parallel_distance_equals_the_table():
    draw = random.Random(3)
    for _ in range(500):
        pattern, text = ("".join(draw.choices("abc", k=draw.randint(low, 14))) for low in (1, 0))
        row = [0] * (len(text) + 1)
        for i, c in enumerate(pattern, 1):
            new = [i]
            for j, d in enumerate(text, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (c != d)))
            row = new
        assert decontamination.closest_end(pattern, text) == min((v, j) for j, v in enumerate(row))


def test_plain_identifiers_equal_their_patterns():
    draw = random.Random(1)
    for _ in range(20_000):
        text = "".join(draw.choice("@@..--  0123456789+()aB_%é\n") for _ in range(draw.randint(0, 60)))
        want = [(*m.span(), 0) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        want += [(*m.span(), 1) for m in re.finditer(r"[0-9]+(\.[0-9]+){3}", text) if all(int(p) <= 255 for p in m[0].split("."))]
        want += [(*m.span(), 3) for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text) if 9 <= len(re.sub(r"\D", "", m[0])) <= 15]
        assert sorted(want) == sorted(s for s in pii.plain_identifiers(text) if s[2] != 2)


def test_disguised_identifiers_lead_back_to_the_text(spark, odd_documents):
    # Addresses and numbers made up for the test.
    cases = {
        "mail john [at] example (dot) com now": ("john [at] example (dot) com", "email"),
        "call plus one five five five zero one two three four five six": ("plus one five five five zero one two three four five six", "phone"),
        "card ４１１１ １１１１ １１１１ １１１１ ok": ("４１１１ １１１１ １１１１ １１１１", "card"),
        "five three eight one zero five three eight one zero": ("five three eight one zero five three eight one zero", "phone"),
        "FıVE ſix two two nine nine five six two": ("FıVE ſix two two nine nine five six two", "phone"),
        "to anna@example[.]com": ("anna@example[.]com", "email"),
        "anna at example.com": ("anna at example.com", "email"),
        "(anna [at] firma [dot] pl)": ("anna [at] firma [dot] pl", "email"),
        "anna@firma(dot)com(dot)br": ("anna@firma(dot)com(dot)br", "email"),
        "host 192[.]168[.]1[.]10 is up": ("192[.]168[.]1[.]10", "ip"),
        "host 192 dot 168 dot 1 dot 10 is up": ("192 dot 168 dot 1 dot 10", "ip"),
        "host 192 dot 168 dot 1 dot 999 is down": None,
        f"to {'anna dot ' * 60}smith [at] example [dot] com": (f"{'anna dot ' * 60}smith [at] example [dot] com", "email"),
        "look at the dot on the wall": None,
        "we met at noon dot in" + " " * 200_000 + "the end at" + " " * 200_000: None,
    }
    got = pii.find_identifiers(spark.createDataFrame([(t,) for t in cases], "text string")).collect()
    for row in got:
        found = [(row.text[i.start : i.end], i.kind) for i in row.identifiers]
        assert found == ([cases[row.text]] if cases[row.text] else [])
    assert all(r.identifiers == [] for r in pii.find_identifiers(odd_documents).collect())


def test_secrets_are_told_from_look_alikes(spark, odd_documents, no_documents):
    unseen = secret_scan.example_findings(400, seed=77)
    detector = secret_scan.train_detector(odd_documents)
    rows = np.array([secret_scan.features(f.before[-40:], f.value, f.path, detector.dictionary) for f in unseen])
    assert ((detector.forest.predict(rows) >= 0.5) == [f.secret for f in unseen]).mean() > 0.95
    # A credential and a checksum made up for the test.
    digits = "24be64439e3e49cf46b2d7c90f3602a3d0b907ff"
    text = spark.createDataFrame([(f'token = "{digits}" and sha256: {digits}', "a.py")], "text string, source string")
    assert secret_scan.find_secrets(text, detector).first().redacted == f'token = "[secret]" and sha256: {digits}'
    odd = secret_scan.find_secrets(odd_documents, detector).collect()
    assert all(r.redacted == r.text and r.key in ("mine", None) for r in odd)
    assert secret_scan.find_secrets(no_documents, secret_scan.train_detector(no_documents)).count() == 0


def test_the_dictionary_of_the_secret_scan_comes_from_all_texts(spark):
    words = ["word" + "".join(chr(ord("a") + k // 26**i % 26) for i in range(3)) for k in range(3000)]
    texts = spark.createDataFrame(list(enumerate(words)), "doc_id long, text string")
    assert secret_scan.train_detector(texts).dictionary >= set(words)


def test_license_notices_and_phrases(spark, odd_documents):
    texts = ["x\nLicensed under the Apache License, Version 2.0.\ny", "All rights reserved. CC BY!", "the apache helicopter, version 2", "CC-BY-NC 4.0: Licensed under CC BY-NC 4.0."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.licenses for r in licenses.find_licenses(docs, licenses.document_frequencies(docs)).collect()}
    assert [[n.label for n in found[i].notices] for i in range(4)] == [["apache-2.0"], [], [], ["cc-by-nc-4.0"]]
    assert [(p.start, p.label) for p in found[1].phrases] == [(0, "reserved"), (3, "cc-by")]
    odd = {r.doc_id: r.licenses.n_words for r in licenses.find_licenses(odd_documents, {}).collect()}
    assert [odd[i] for i in (0, 1, 2, 3, 4, 8)] == [0, 0, 0, 1, 0, 3]


PAGE = """<html><head><title>t</title></head><body><nav><a href=/>Home</a></nav><div class="cookie notice">Accept</div>
<article><h1>Title &amp; more {n}</h1><p>First <b>bold {n}<br><p>Second {text}</p><div>Follow our channel</div>
<div class=comments><p>Nice!</p></div></article><aside>Links</aside><footer>&copy; us</footer><script>var p = "</p>";</script></body></html>"""


def test_main_text_leaves_out_what_surrounds_the_article(spark):
    rows = [(n, f"http://site.test/{n}", PAGE.format(n=n, text=prose(n, 8))) for n in range(20)]
    rows += [(90, None, None), (91, "x", ""), (92, "http://other.test", "plain &lt;text&gt;<!-- open"), (93, "http://other.test", "<p>a<p>b \n c")]
    got = {r.page_id: r.text for r in html_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert len(got) == 24
    for n in range(20):  # the same sentence on every page of the site is part of its template
        assert got[n] == f"Title & more {n}\nFirst bold {n}\nSecond {prose(n, 8)}"
    assert [got[k] for k in (90, 91, 92, 93)] == ["", "", "plain <text>", "a\nb c"]


def test_templates_are_learned_from_all_pages_of_a_host(spark):
    # Pages made up for the test: long ones, and a host where most pages are copies.
    def page(text: str) -> str:
        return f"<article><div>Follow our channel</div>{text}</article>"

    long = {n: [prose(1000 * n + k, 4) for k in range(400)] for n in range(8)}
    rows = [(n, "http://long.test", page("".join(f"<p>{t}" for t in texts))) for n, texts in long.items()]
    rows += [(100 + n, "http://copies.test", page(f"<p>{prose(max(0, n - 40), 9)}")) for n in range(50)]
    got = {r.page_id: r.text for r in html_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)).collect()}
    assert got == {n: "\n".join(texts) for n, texts in long.items()} | {100 + n: prose(max(0, n - 40), 9) for n in range(50)}


def test_all_articles_of_a_page_are_kept():
    pages = {
        "<article>first</article><p>between</p><article>second, longer</article>": "first\nsecond, longer",
        "<main><p>story</p><article>card</article>end</main>": "story\ncard\nend",
    }
    for page, text in pages.items():
        assert html_text.blocks(html_text.parse(page), frozenset()) == text


def test_names_that_only_mention_boilerplate_keep_their_text():
    kept = (
        '<div class="content no-sidebar">', '<div class="entry has-comments">', '<p id="share-of-votes">', '<div class="content sidebar-right">',
        "<div id=layout-with-sidebar>", "<p title=it's>", '<p title="5" tall">', "<p data-x='a>b' class=\"x\">",
    )
    left_out = (
        '<div class="site-footer">', "<div class='wide cookie_notice'>", "<div id=comments>", "<ul class=share-buttons>", '<div class="relatedPosts">',
        '<section role="navigation">', '<div class="sidebar sidebar-left">', '<div class="ad-slot-2">',
    )
    for tags, text in ((kept, "story\nend"), (left_out, "end")):
        for tag in tags:
            closing = "".join(f"</{name}>" for name in reversed(re.findall(r"<(\w+)", tag)))
            assert html_text.blocks(html_text.parse(f"{tag}story{closing}<p>end"), frozenset()) == text, tag
    assert html_text.blocks(html_text.parse('<div class="widget"><main>story</main></div>'), frozenset()) == "story"


def test_deeply_nested_and_unclosed_pages_keep_their_text():
    pages = {"<div>" * 3000 + "deep" + "</div>" * 3000 + "<p>after": "deep\nafter", "<p>a</p>" + "<span>" * 5000 + "b<br>c": "a\nb c"}
    for page, text in pages.items():
        assert html_text.blocks(html_text.parse(page), frozenset()) == text


def test_literals_of_added_tokens_become_these():
    from tokenizers import Tokenizer

    folder = os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")
    whole, encode = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json")), packing.tokenizer(folder)
    literals = [token.content for token in whole.get_added_tokens_decoder().values()]
    assert literals
    for literal in literals:
        for text in (literal, f"one {literal} two", f"one  \n{literal}{literal}  two", literal[:-1]):
            assert encode(text).tolist() == whole.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("limits", [packing.Limits(), packing.Limits(tokens=256, segments=3, loss_tokens=200)])
def test_packed_pieces_make_up_the_texts_again(odd_documents, limits):
    from tokenizers import Tokenizer

    folder = os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")
    whole = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    docs = odd_documents.where("doc_id is not null").dropDuplicates(["doc_id"])
    pieces = packing.pack(docs, lambda: packing.tokenizer(folder), limits).toPandas()
    for row in docs.collect():
        own = pieces[pieces.doc_id == row.doc_id].sort_values("start")
        ids = np.frombuffer(b"".join(own.ids), "<u4")
        assert ids.tolist() == [*whole.encode(row.text or "", add_special_tokens=False).ids, packing.END_OF_DOCUMENT]
        assert (own.start == own.length.cumsum() - own.length).all() and (own.doc_tokens == len(ids)).all()
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert (sequence.offset == sequence.length.cumsum() - sequence.length).all()
        assert len(sequence) <= limits.segments and sequence.length.sum() <= min(limits.tokens, limits.loss_tokens)


def _tokens(folder: str, texts: list[str]) -> list[list[int]]:
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    return [whole.encode(text, add_special_tokens=False).ids for text in texts]


def test_long_runs_of_white_space_are_encoded():
    folder = os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")
    texts = [f"a{blank * 2_000_000}b" for blank in " \n"]
    encode = packing.tokenizer(folder)
    assert [encode(text).tolist() for text in texts] == _tokens(folder, texts)


def _padding(pieces, width: int) -> float:
    lengths = pieces.groupby("sequence_id").length.sum().map(lambda n: n if n & (n - 1) == 0 else width)
    return 1 - pieces.length.sum() / lengths.sum()


def test_many_short_texts_leave_little_padding(spark):
    folder = os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")
    texts = spark.range(20_000).selectExpr("id as doc_id", "'one two three four five' as text").coalesce(2)
    pieces = packing.pack(texts, lambda: packing.tokenizer(folder)).toPandas()
    assert len(pieces) >= 20_000 and _padding(pieces, 2048) < 0.05


def test_tokens_that_bear_loss_are_limited_in_conversations(spark):
    folder = os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")
    # Conversations made up for the test: only what the assistant says bears loss.
    talks = [[(prose(2 * n, 20), False), (prose(2 * n + 1, 10 + 5 * (n % 12)), True)] for n in range(300)] + [[], None, [(None, True)]]
    rows = spark.createDataFrame(list(enumerate(talks)), "conv_id long, turns array<struct<text: string, loss: boolean>>")
    most = packing.Limits(tokens=1024, segments=40, loss_tokens=300)
    pieces = packing.pack(rows, lambda: packing.tokenizer(folder), most, "conv_id", "turns").toPandas()
    masks = []
    for talk in talks:
        turns = [(ids, loss) for ids, (_, loss) in zip(_tokens(folder, [t or "" for t, _ in talk or []]), talk or [], strict=True)]
        masks.append([loss for ids, loss in turns for _ in ids] + [turns[-1][1] if turns else True])
    assert pieces.groupby("doc_id").length.sum().tolist() == [len(m) for m in masks]
    pieces["loss"] = [sum(masks[p.doc_id][p.start : p.start + p.length]) for p in pieces.itertuples()]
    bearing = pieces.groupby("sequence_id").loss.sum()
    assert bearing.max() <= 300 and (bearing >= 290).mean() > 0.5
    assert pieces.groupby("sequence_id").length.sum().max() < 1024

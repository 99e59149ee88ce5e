"""The corpus pipeline on small and odd tables."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from tests.llm.conftest import prose


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_stages_return_the_columns_of_their_input(spark, odd_documents, no_documents, sf0001):
    for docs in (odd_documents, no_documents):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(spark, docs, sf0001).columns == docs.columns
            stage(spark, docs, sf0001).collect()


def test_one_document_of_each_group_stays(spark, odd_documents, sf0001):
    kept = corpus_pipeline.drop_near_duplicates(spark, odd_documents, sf0001).collect()
    assert sorted(r.doc_id if r.doc_id is not None else -1 for r in kept) == [-1, 0, 1, 2, 3, 4, 5, 7, 8, 9]
    assert all(r.key == "mine" for r in kept if r.doc_id is not None)


def test_every_text_of_a_repeated_id_counts(spark):
    a, b, c = prose(1), prose(2), prose(3)
    rows = [(3, b), (5, a), (9, a), (5, b), (7, c), (7, None), (7, c)]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert len(kept) == 4 and {tuple(r) for r in kept} == {(3, b), (5, a), (7, c), (7, None)}


def test_secrets_are_judged_by_the_words_of_all_documents(spark, monkeypatch):
    words = ["text" + "".join(chr(ord("a") + k // 26**i % 26) for i in range(3)) for k in range(2500)]
    docs = spark.createDataFrame([(i, w, "notes.txt") for i, w in enumerate(words)], "doc_id long, text string, source string")
    detectors, find = [], corpus_pipeline.secret_scan.find_secrets
    monkeypatch.setattr(corpus_pipeline.secret_scan, "find_secrets", lambda rows, detector: detectors.append(detector) or find(rows, detector))
    assert corpus_pipeline.redact_secrets(spark, docs, "").count() == 2500
    assert detectors[0].dictionary >= set(words)

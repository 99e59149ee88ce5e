"""The corpus operators applied to a folder of tables.

Each function takes the session and the folder and returns the operator's
result for every row of its table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import (
    decontamination,
    html_text,
    jaccard_join,
    language_id,
    licenses,
    merkle,
    packing,
    pii,
    quality,
    secret_scan,
    token_alignment,
    vector_dedup,
    vector_search,
)
from ledgerlake.sources.tables import read_table


def _joined(items: Column) -> Column:
    return F.array_join(items, ",")


def identify_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of those that name theirs."""
    documents = read_table(spark, sf_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = language_id.learn(documents.where(~held_out).select("text", "lang"))
    found = language_id.identify(documents.select("doc_id", "text"), model)
    return found.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("identified.lang").alias("lang_pred"),
        F.col("identified.score").alias("score"),
        F.col("identified.ambiguous").alias("ambiguous"),
    )


def sample_by_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's importance weight and whether it is among those drawn."""
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    model = quality.fit_resampler(documents, read_table(spark, sf_dir, "labels"))
    return quality.resample(documents, model).select("doc_id", "log_weight", "key", "kept")


def find_benchmark_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row for each place where a document repeats a benchmark item."""
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    found = decontamination.find_items(documents, read_table(spark, sf_dir, "benchmark"))
    return found.select("doc_id", F.inline("matches"))


def link_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of nearly equal embeddings."""
    return vector_dedup.link_vectors(read_table(spark, sf_dir, "embeddings"))


def scan_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number and places of leaked credentials in every document."""
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text", "source")
    found = secret_scan.find_secrets(documents, secret_scan.train_detector(documents))
    span = F.transform("secrets", lambda s: F.concat_ws(":", s["start"], s["end"]))
    return found.select("doc_id", F.size("secrets").cast("long").alias("n_secrets"), _joined(span).alias("spans"))


def link_similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share most of their word shingles."""
    return jaccard_join.link_documents(read_table(spark, sf_dir, "documents"))


def scan_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    found = licenses.find_licenses(documents, licenses.document_frequencies(documents)).select("doc_id", "licenses.*")
    starts, phrase_labels = F.col("phrases.start"), F.col("phrases.label")
    best = F.array_max(F.col("notices.score"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        _joined(F.array_sort(F.array_distinct(phrase_labels))).alias("base_labels"),
        _joined(F.array_sort(F.array_union(phrase_labels, F.col("notices.label")))).alias("labels"),
        F.coalesce(best, F.when(F.size("phrases") > 0, F.lit(0.5)), F.lit(0.0)).alias("score"),
    )


def scan_identifiers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal identifiers in every document: counts and a digest of the plain ones, places of all."""
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    found = pii.find_identifiers(documents).withColumn("plain", F.filter("identifiers", lambda i: ~i["disguised"]))

    def spans(column: str) -> Column:
        return _joined(F.transform(column, lambda i: F.concat_ws(":", i["kind"], i["start"], i["end"])))

    def count(kind: str) -> Column:
        return F.size(F.filter("plain", lambda i: i["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, pii.KINDS), F.sha2(spans("plain"), 256).alias("base_sha256"), spans("identifiers").alias("spans")
    )


def extract_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.main_text(read_table(spark, sf_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def pack_documents(documents: DataFrame) -> DataFrame:
    """Pieces of packed sequences, with a checksum in place of their token ids.

    The vocabulary lies in the folder that the environment variable
    TOKENIZER_DIR names in every Python process.
    """
    packed = packing.pack(documents, lambda: packing.tokenizer(os.environ["TOKENIZER_DIR"]))
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def pack_all_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return pack_documents(read_table(spark, sf_dir, "documents"))


def verify_copies(documents: DataFrame) -> DataFrame:
    """Prove every document against a manifest of all, and check the copy of its text in ``delivered_text``."""
    leaf, delivered = (
        merkle.leaf_digest(*map(F.col, ("doc_id", "source", "lang", "n_chars", text))) for text in ("text", "delivered_text")
    )
    changed = ~F.col("text").eqNullSafe(F.col("delivered_text"))
    leaves = documents.select(
        F.col("source").alias("group"), F.col("doc_id").alias("key"), leaf.alias("leaf"), F.when(changed, delivered).alias("claimed")
    )
    return merkle.prove(leaves).withColumnRenamed("key", "doc_id")


def search_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    return vector_search.nearest_vectors(embeddings, embeddings.where("vec_id % 20 = 0"))


def align_vocabularies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of two public vocabularies correspond in every document."""
    folder = os.environ["TOKENIZER_DIR"]
    return token_alignment.align_tokenizers(
        read_table(spark, sf_dir, "documents"), lambda: token_alignment.byte_level(folder), lambda: token_alignment.pieces(folder)
    )

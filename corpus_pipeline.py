"""Prepare a training corpus: from raw documents to packed sequences.

Each stage takes the documents that the one before kept and returns documents
with the same columns; the last returns pieces of packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import decontamination, jaccard_join, quality, secret_scan
from ledgerlake.llm.queries import pack_documents
from ledgerlake.llm.storage import stored
from ledgerlake.sources.tables import read_table


def _carried(docs: DataFrame) -> DataFrame:
    """The columns that operators read, and the whole row beside them, safe from columns they add."""
    return docs.select(F.struct("*").alias("document"), "doc_id", "text", "source")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that importance resampling draws; texts without words go."""
    model = quality.fit_resampler(docs, read_table(spark, sf_dir, "labels"))
    return quality.resample(_carried(docs), model).where("kept").select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that with the smallest doc_id, of each group of similar ones.

    Rows without a doc_id stay.  Rows that repeat a doc_id with another text
    are documents of their own; of rows that repeat both one stays.
    """
    key = F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id", "text"))
    linked = stored(jaccard_join.link_documents(docs.select(key.alias("doc_id"), "text")).withColumnRenamed("doc_id", "row_key"))
    similar = linked.where("n_links > 0").select("row_key", "component_id").distinct()
    ids = docs.select(key.alias("row_key"), "doc_id").distinct()
    first = similar.join(ids, "row_key").groupBy("component_id").agg(F.min(F.struct("doc_id", "row_key")).alias("first"))
    dropped = similar.join(first.select("first.row_key"), "row_key", "left_anti").select("row_key")
    rows = docs.select(F.struct("*").alias("document"), key.alias("row_key"))
    kept = rows.join(dropped, "row_key", "left_anti")
    if not linked.where("row_key is not null").groupBy("row_key").count().where("count > 1").isEmpty():
        kept = kept.where("row_key is not null").dropDuplicates(["row_key"]).unionByName(kept.where("row_key is null"))
    return kept.select("document.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat a benchmark item."""
    found = decontamination.find_items(_carried(docs), read_table(spark, sf_dir, "benchmark"))
    return found.where(F.size("matches") == 0).select("document.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace leaked credentials in the texts; every document stays."""
    found = secret_scan.find_secrets(_carried(docs), secret_scan.train_detector(docs))
    changed = {"text": F.col("redacted"), "n_chars": F.length("redacted").cast("long")}
    return found.select(*[changed.get(c, F.col("document")[c]).alias(c) for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining texts into sequences for training."""
    return pack_documents(docs)


STAGES = [
    ("quality", filter_quality),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages on the folder's documents; the result of each is stored before the next."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)

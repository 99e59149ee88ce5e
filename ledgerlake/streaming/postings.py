"""Posting extracts as a stream of arriving files.

Extract files land in an arrival folder, one per delivery; Spark's file
source picks up each new file exactly once and records its progress in the
query's checkpoint, so a stopped query resumes after the last applied file.
Every sink below writes one folder per micro-batch, overwriting it if the
batch is replayed after a failure, which makes each batch idempotent.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions import MONEY
from ledgerlake.plans import marts
from ledgerlake.sources.extracts import EXTRACT_SEPARATOR
from ledgerlake.sources.schemas import POSTINGS
from ledgerlake.sources.warehouse import Warehouse

# Size of the extract files taken into one micro-batch; many small files cost no more batches than a few large ones.
BYTES_PER_BATCH = 1 << 30
# Postings dated more than this many days before their arrival day are late.
LATE_AFTER_DAYS = 1
BATCH_COLUMN = "batch_id"
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


# Columns of a posting extract file, in the order of its header line.
EXTRACT_COLUMNS = ("oper_date", "credit_account_rk", "debet_account_rk", "credit_amount", "debet_amount")


def posting_stream(
    spark: SparkSession, arrivals: str, files_per_batch: int | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Stream the posting files of ``arrivals``, oldest first.

    A micro-batch takes files up to ``BYTES_PER_BATCH``, or ``files_per_batch``
    files if given.

    ``fmt="parquet"`` reads files that carry all posting columns.
    ``fmt="csv"`` reads the delivered extract files: semicolon-separated text
    with a header of the five posting columns; ``source_file`` is the file's
    name and ``loaded_at`` its arrival (modification) time.  The header must
    name the expected columns in order, or the stream fails instead of
    binding values to the wrong columns.
    """
    limit = ("maxBytesPerTrigger", BYTES_PER_BATCH) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    reader = spark.readStream.option(*limit).option("latestFirst", False)
    if fmt == "parquet":
        with _few_listing_tasks(spark):
            return reader.schema(POSTINGS.schema).parquet(arrivals)
    if fmt != "csv":
        raise ValueError(f"unsupported extract format: {fmt}")
    reader = (
        reader.schema(", ".join(f"{c} string" for c in EXTRACT_COLUMNS))
        .option("header", True)
        .option("sep", EXTRACT_SEPARATOR)
        .option("enforceSchema", False)
    )
    with _few_listing_tasks(spark):
        text = reader.csv(arrivals)
    return text.select(
        *[F.trim(F.col(c)).try_cast(POSTINGS.type_of(c)).alias(c) for c in EXTRACT_COLUMNS],
        F.col("_metadata.file_name").alias("source_file"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("loaded_at"),
    )


def _batch_folder(path: str, batch_id: int) -> str:
    return f"{path}/{BATCH_COLUMN}={batch_id:010d}"


@contextmanager
def _few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """List arrived files by a few tasks.

    With one for each folder, starting tasks and collecting their reports
    would outweigh the work of small files.
    """
    given = spark.conf.get(LISTING_TASKS, None)
    spark.conf.set(LISTING_TASKS, 2 * spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        if given is None:
            spark.conf.unset(LISTING_TASKS)
        else:
            spark.conf.set(LISTING_TASKS, given)


def run_to_end(stream: DataFrame, sink, checkpoint: str) -> None:
    """Process everything that has arrived, then stop; progress stays in ``checkpoint``."""
    with _few_listing_tasks(stream.sparkSession):
        query = (
            stream.writeStream.foreachBatch(sink)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All batch folders of ``path``, with the batch number as a column."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
        return spark.read.parquet(path)
    return spark.createDataFrame([], f"{schema}, {BATCH_COLUMN} bigint")


# --------------------------------------------------------------------------- incremental ingest

STREAM_POSTING_COLUMNS = (
    "oper_date",
    "credit_account_rk",
    "debet_account_rk",
    "credit_amount",
    "debet_amount",
    "source_file",
)


def ingest_arrivals(
    spark: SparkSession, arrivals: str, warehouse: Warehouse, files_per_batch: int | None = None, fmt: str = "parquet"
) -> None:
    """Append every posting file that arrived since the last run to the detail table.

    Each file is applied exactly once: the file source remembers the files it
    has committed, and each batch is written to its own folder.  One log row
    names each applied file.
    """
    target = warehouse.table_path(POSTINGS) + "_stream"

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.select(*STREAM_POSTING_COLUMNS).write.mode("overwrite").parquet(_batch_folder(target, batch_id))
        files = [r[0] for r in batch.select("source_file").distinct().collect()]
        warehouse.log_many("ds", [("INFO", f"{POSTINGS.name}: applied {f}") for f in sorted(files)])

    run_to_end(posting_stream(spark, arrivals, files_per_batch, fmt), apply, warehouse.root + "/streams/ingest")


def ingested_postings(warehouse: Warehouse) -> DataFrame:
    spark = warehouse.spark
    schema = "oper_date date, credit_account_rk bigint, debet_account_rk bigint, credit_amount double, debet_amount double, source_file string"
    return _read_batches(spark, warehouse.table_path(POSTINGS) + "_stream", schema).select(*STREAM_POSTING_COLUMNS)


# --------------------------------------------------------------------------- streaming turnover


def update_turnover(
    spark: SparkSession, arrivals: str, warehouse: Warehouse, files_per_batch: int | None = None, fmt: str = "parquet"
) -> None:
    """Add the turnover of newly arrived postings to what is stored.

    Each micro-batch stores the sums of its own postings per day and account,
    so a batch costs no more the longer the stream has run, and a posting for
    a day reported long ago still counts.
    """
    target = warehouse.root + "/dm/turnover_sums"

    def apply(batch: DataFrame, batch_id: int) -> None:
        marts.sum_legs(marts.posting_legs(batch)).write.mode("overwrite").parquet(_batch_folder(target, batch_id))

    run_to_end(posting_stream(spark, arrivals, files_per_batch, fmt), apply, warehouse.root + "/streams/turnover")


def current_turnover(warehouse: Warehouse, balances: DataFrame, rates: DataFrame) -> DataFrame:
    """The turnover mart over everything streamed so far, priced at the day's rates."""
    schema = "on_date date, account_rk bigint, credit_amount decimal(23,8), debet_amount decimal(23,8)"
    updates = _read_batches(warehouse.spark, warehouse.root + "/dm/turnover_sums", schema)
    sums = updates.groupBy("on_date", "account_rk").agg(
        F.sum("credit_amount").cast(MONEY).alias("credit_amount"), F.sum("debet_amount").cast(MONEY).alias("debet_amount")
    )
    return marts.price_turnover(marts.keep_positive(sums), balances, rates)


# --------------------------------------------------------------------------- late arrivals


def watch_late_arrivals(
    spark: SparkSession, arrivals: str, warehouse: Warehouse, files_per_batch: int | None = None, fmt: str = "parquet"
) -> None:
    """Keep per-file counts of postings dated more than a day before they arrived.

    Each micro-batch stores the counts of its own files.
    """
    lag = F.datediff(F.to_date("loaded_at"), F.col("oper_date"))
    target = warehouse.root + "/dm/late_arrivals"

    def apply(batch: DataFrame, batch_id: int) -> None:
        late = batch.where(lag > LATE_AFTER_DAYS).groupBy("source_file").agg(
            F.count("*").alias("late_rows"),
            F.max(lag).cast("int").alias("max_lag_days"),
            F.min("oper_date").alias("earliest_oper_date"),
        )
        late.write.mode("overwrite").parquet(_batch_folder(target, batch_id))

    run_to_end(posting_stream(spark, arrivals, files_per_batch, fmt), apply, warehouse.root + "/streams/late")


def late_arrival_report(warehouse: Warehouse) -> DataFrame:
    schema = "source_file string, late_rows bigint, max_lag_days int, earliest_oper_date date"
    counts = _read_batches(warehouse.spark, warehouse.root + "/dm/late_arrivals", schema)
    return counts.groupBy("source_file").agg(
        F.sum("late_rows").alias("late_rows"),
        F.max("max_lag_days").alias("max_lag_days"),
        F.min("earliest_oper_date").alias("earliest_oper_date"),
    )

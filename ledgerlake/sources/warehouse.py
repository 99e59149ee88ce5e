"""The detail, mart and log layers as Spark tables, partitioned by month.

Tables lie in the session's catalog, so SQL can name them, and their files
under one folder, so a later session that opens the folder finds them again.
Facts, marts and reports are partitioned by the month of their date column;
a dimension is a single partition.  A write replaces only the months that it brings rows for: Spark stages the new
files and moves them into place when the whole job has succeeded, so a failed
write leaves the stored rows as they were, and a plan may read the table that
it writes.  A frame read before a write must be read again after it.

The folder lives under the session's ``spark.checkpoint.dir``, the shared
location a cluster names for such data.  Only a local session without that
setting gets a fresh temporary folder.
"""

from __future__ import annotations

import datetime as dt
import re
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerlake.sources.schemas import LOG, TableSpec
from ledgerlake.sources.upsert import merge_upsert

MONTH = "month"
#: The month of rows without a date.
NO_MONTH = dt.date(1900, 1, 1)
ERROR, SUCCESS, FAILED = "ERROR", "SUCCESS", "FAILED"
_APPEND_LOCK = threading.Lock()
#: Months that a task writes side by side; if it meets more, it sorts the rest by month.
OPEN_MONTHS = 40
_SETTING_LOCK = threading.Lock()
_writers: dict[SparkSession, tuple[int, dict[str, str | None]]] = {}
#: Bytes of input that a task of a write reads at most; sums of postings take many times that in memory.
BYTES_PER_TASK = 32 << 20


@contextmanager
def _months_side_by_side(spark: SparkSession) -> Iterator[None]:
    """Let tasks keep a file open for each month, so that rows need not be sorted by month to be written.

    Tasks also read less at a time, so that what they sum fits in memory.
    Tables may be written from several threads; the last of them restores the session's own settings.
    """
    months, split = "spark.sql.maxConcurrentOutputFileWriters", "spark.sql.files.maxPartitionBytes"
    with _SETTING_LOCK:
        active, given = _writers.get(spark, (0, {name: spark.conf.get(name, None) for name in (months, split)}))
        _writers[spark] = active + 1, given
        spark.conf.set(months, OPEN_MONTHS)
        spark.conf.set(split, min(BYTES_PER_TASK, spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()))
    try:
        yield
    finally:
        with _SETTING_LOCK:
            active, given = _writers.pop(spark)
            if active > 1:
                _writers[spark] = active - 1, given
            for name, value in given.items() if active == 1 else ():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


def work_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set to a temporary one only in local mode."""
    context_dir = spark.sparkContext.getCheckpointDir()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured and not context_dir:
        spark.sparkContext.setCheckpointDir(configured)
    if configured or context_dir:
        return (configured or context_dir).rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for job outputs")
    folder = tempfile.mkdtemp(prefix="ledgerlake-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def _month_of(spec: TableSpec) -> Column:
    if not spec.month_of:
        return F.lit(NO_MONTH)
    return F.coalesce(F.to_date(F.trunc(spec.month_of, "month")), F.lit(NO_MONTH))


def _typed(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """The spec's columns in order, each cast to its declared type; optional ones may be missing."""
    missing = [n for n in spec.optional if n not in rows.columns]
    return rows.select(*[(F.lit(None) if n in missing else F.col(n)).cast(t).alias(n) for n, t in spec.columns])


@dataclass
class Warehouse:
    spark: SparkSession
    root: str
    #: The run that log rows are marked with, if one is open.
    run_id: str | None = field(default=None, compare=False)

    @classmethod
    def fresh(cls, spark: SparkSession, purpose: str = "run") -> "Warehouse":
        """A new, empty warehouse under the session's shared work folder."""
        return cls(spark, f"{work_root(spark)}/ledgerlake-{purpose}-{uuid.uuid4().hex[:12]}")

    # ------------------------------------------------------------------ names and paths

    @property
    def schema(self) -> str:
        """The catalog schema that holds the tables."""
        return re.sub(r"\W", "_", self.root.rstrip("/").rsplit("/", 1)[-1])

    def table_path(self, spec: TableSpec) -> str:
        return f"{self.root}/{spec.layer}/{spec.name}"

    def scratch_path(self, name: str) -> str:
        return f"{self.root}/files/{name}"

    def table_name(self, spec: TableSpec) -> str:
        """The table's name for SQL; the table is created, or found again in its folder, if the catalog lacks it."""
        name = f"{self.schema}.{spec.name}"
        if self.spark.catalog.tableExists(name):
            return name
        columns = ", ".join(f"`{n}` {t.simpleString()}" for n, t in spec.columns)
        path = self.table_path(spec).replace("\\", "\\\\").replace("'", "\\'")
        month = (f", {MONTH} date", f"PARTITIONED BY ({MONTH})") if spec.write_mode != "append" else ("", "")
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {self.schema}")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({columns}{month[0]}) USING parquet "
            f"OPTIONS (partitionOverwriteMode 'dynamic', compression 'zstd') {month[1]} LOCATION '{path}'"
        )
        if month[0] and self._has_files(path):
            self.spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        return name

    def _has_files(self, path: str) -> bool:
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)

    # ------------------------------------------------------------------ tables

    def months(self, spec: TableSpec) -> list[dt.date]:
        """The months that the table has had rows of."""
        rows = self.spark.sql(f"SHOW PARTITIONS {self.table_name(spec)}").collect()
        return sorted(dt.date.fromisoformat(r[0].split("=")[1]) for r in rows)

    def read(self, spec: TableSpec, lo: dt.date | None = None, hi: dt.date | None = None) -> DataFrame:
        """The stored rows; with bounds only files of the months from ``lo``'s to ``hi``'s are read."""
        rows = self.spark.table(self.table_name(spec))
        if lo is not None:
            rows = rows.where(F.col(MONTH) >= F.lit(lo.replace(day=1)))
        if hi is not None:
            rows = rows.where(F.col(MONTH) <= F.lit(hi))
        return rows.select(*spec.column_names)

    def read_months(self, spec: TableSpec, months: list[dt.date]) -> DataFrame:
        """The stored rows of some months; files of other months are not read."""
        return self.spark.table(self.table_name(spec)).where(F.col(MONTH).isin(sorted(months))).select(*spec.column_names)

    def _insert(self, spec: TableSpec, rows: DataFrame, overwrite: bool) -> set[dt.date]:
        """Write rows to their months; return these months.

        Each task writes its own rows of every month, so that large facts and
        marts are not shuffled once more.  A dimension becomes few files.
        """
        seen = Observation()
        rows = _typed(rows, spec).withColumn(MONTH, _month_of(spec))
        if not spec.month_of:
            rows = rows.hint("rebalance", MONTH)
        name = self.table_name(spec)
        with _months_side_by_side(rows.sparkSession):
            rows.observe(seen, F.collect_set(MONTH).alias("months")).write.insertInto(name, overwrite=overwrite)
        return set(seen.get["months"])

    def _clear(self, spec: TableSpec, months: list[dt.date]) -> None:
        nothing = ", ".join("NULL" for _ in spec.columns)
        for month in months:
            part = f"PARTITION ({MONTH} = DATE'{month.isoformat()}')"
            self.spark.sql(f"INSERT OVERWRITE {self.table_name(spec)} {part} SELECT {nothing} WHERE false")

    def write(self, spec: TableSpec, rows: DataFrame) -> None:
        """Make ``rows`` the whole content of a table."""
        written = self._insert(spec, rows, overwrite=True)
        self._clear(spec, [m for m in self.months(spec) if m not in written])

    def append(self, spec: TableSpec, rows: DataFrame) -> None:
        """Add rows and leave the files of earlier ones alone.

        Appends to one log share the writer's temporary commit folder, so
        appends from concurrent jobs of this application take turns.
        """
        if spec.write_mode != "append":
            self._insert(spec, rows, overwrite=False)
            return
        with _APPEND_LOCK:
            _typed(rows, spec).write.insertInto(self.table_name(spec))

    def replace_months(self, spec: TableSpec, rows: DataFrame, months: list[dt.date]) -> None:
        """Make ``rows`` the whole content of some months; they must not have rows of others."""
        written = self._insert(spec, rows, overwrite=True)
        self._clear(spec, [m for m in self.months(spec) if m in set(months) - written])

    def upsert(self, spec: TableSpec, rows: DataFrame) -> None:
        """Merge rows on the table's key; of a table with months only those among ``rows`` are rewritten.

        The rows must have been checked for different rows with one key.
        """
        touched = [r[0] for r in rows.select(_month_of(spec)).distinct().collect()]
        stored = self.read_months(spec, touched)
        self._insert(spec, merge_upsert(stored, _typed(rows, spec), spec.key, check_keys=False), overwrite=True)

    def create_tables(self, specs) -> None:
        """Create every table not yet present as an empty table of its schema."""
        for spec in specs:
            self.table_name(spec)

    def replace_range(self, spec: TableSpec, rows: DataFrame, lo: dt.date, hi: dt.date) -> None:
        """Make the rows dated in ``[lo, hi]`` exactly ``rows``; other months are neither read nor written.

        Days of the range that have no new rows lose their old ones.
        """
        inside = F.col(spec.month_of).between(F.lit(lo), F.lit(hi))
        cut = {d.replace(day=1) for d in (lo, hi + dt.timedelta(days=1)) if d.day > 1}
        kept = self.read_months(spec, list(cut)).where(~inside)
        months = [m for m in self.months(spec) if lo.replace(day=1) <= m <= hi]
        self.replace_months(spec, kept.unionByName(rows.select(*spec.column_names).where(inside)), months)

    def stage(self, rows: DataFrame, name: str) -> DataFrame:
        """Write rows aside and read them back, to use them after the tables that they come from have changed."""
        path = self.scratch_path(f"{name}_{uuid.uuid4().hex}")
        with _months_side_by_side(rows.sparkSession):
            rows.write.parquet(path, compression="zstd")
        return self.spark.read.schema(rows.schema).parquet(path)

    # ------------------------------------------------------------------ log

    def log(self, layer: str, level: str, message: str) -> None:
        """Append one row to the job log, stamped with the current local time."""
        self.log_many(layer, [(level, message)])

    def log_many(self, layer: str, entries: list[tuple[str, str]]) -> None:
        rows = self.spark.createDataFrame(entries, "log_level string, log_message string").select(
            "log_level",
            F.localtimestamp().alias("log_date"),
            F.lit(layer).alias("log_layer"),
            "log_message",
            F.lit(self.run_id).alias("run_id"),
        )
        self.append(LOG, rows)

    def read_log(self) -> DataFrame:
        return self.read(LOG)

    @contextmanager
    def run(self, layer: str, title: str) -> Iterator["Run"]:
        """Mark the log rows written inside as one run, and end it with a row that holds its outcome.

        The outcome is FAILED if any of the run's own rows is an ERROR, else
        SUCCESS; errors of earlier runs do not count.  An exception is logged
        as an ERROR and passed on.
        """
        run, self.run_id = Run(), uuid.uuid4().hex
        try:
            yield run
        except Exception as err:
            self.log(layer, ERROR, f"{title}: {err}")
            raise
        finally:
            own = self.read_log().where((F.col("run_id") == self.run_id) & (F.col("log_level") == ERROR))
            run.status = SUCCESS if own.isEmpty() else FAILED
            self.log(layer, run.status, f"{title}: {'finished' if run.status == SUCCESS else 'ended with errors'}")
            self.run_id = None


@dataclass
class Run:
    """A run of a job; its status is known once it has ended."""

    status: str | None = None


class WarehouseTables:
    """The detail layer of a warehouse, with the same properties as raw tables."""

    def __init__(self, warehouse: Warehouse):
        from ledgerlake.sources import schemas

        self.warehouse = warehouse
        self._specs = schemas.DETAIL_SPECS

    def table(self, name: str) -> DataFrame:
        return self.warehouse.read(self._specs[name])

    @property
    def postings(self) -> DataFrame:
        return self.table("ft_posting_f")

    @property
    def balances(self) -> DataFrame:
        return self.table("ft_balance_f")

    @property
    def accounts(self) -> DataFrame:
        return self.table("md_account_d")

    @property
    def currencies(self) -> DataFrame:
        return self.table("md_currency_d")

    @property
    def rates(self) -> DataFrame:
        return self.table("md_exchange_rate_d")

    @property
    def ledger(self) -> DataFrame:
        return self.table("md_ledger_account_s")

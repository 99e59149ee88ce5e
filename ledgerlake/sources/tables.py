"""Reading the ledger's tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

POSTINGS = "ft_posting_f"
BALANCES = "ft_balance_f"
ACCOUNTS = "md_account_d"
CURRENCIES = "md_currency_d"
RATES = "md_exchange_rate_d"
LEDGER = "md_ledger_account_s"
AUDIT_LOG = "audit_log"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of a folder holding ``<name>.parquet`` per table.

    The scan is lazy: Catalyst prunes columns and pushes filters into it.
    """
    return spark.read.parquet(table_path(root, name))


class LedgerTables:
    """The raw ledger tables of one folder, read lazily by name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @property
    def postings(self) -> DataFrame:
        return self.table(POSTINGS)

    @property
    def balances(self) -> DataFrame:
        return self.table(BALANCES)

    @property
    def accounts(self) -> DataFrame:
        return self.table(ACCOUNTS)

    @property
    def currencies(self) -> DataFrame:
        return self.table(CURRENCIES)

    @property
    def rates(self) -> DataFrame:
        return self.table(RATES)

    @property
    def ledger(self) -> DataFrame:
        return self.table(LEDGER)

    @property
    def audit_log(self) -> DataFrame:
        return self.table(AUDIT_LOG)

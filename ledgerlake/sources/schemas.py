"""Declared schemas of the detail, mart and log tables.

Each :class:`TableSpec` names a table's columns in order, its logical key, the
columns that must not be NULL and the character limits of its text columns.
Loaders conform extracts to these specs by column name, and validation reads
its rules from them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(23, 8)


@dataclass(frozen=True)
class TableSpec:
    name: str
    layer: str
    columns: tuple[tuple[str, DataType], ...]
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    max_lengths: dict[str, int] = field(default_factory=dict)
    # "upsert" on the key, "replace" the whole table, or "append".
    write_mode: str = "upsert"
    # Text columns holding dates, parsed by the listed formats.
    date_text: tuple[str, ...] = ()
    # Date column by whose month the stored table is partitioned; part of the key, if there is one.
    # Dimensions have none: their few rows start in many different months and are stored together.
    month_of: str = ""
    # Columns that written rows may lack.
    optional: tuple[str, ...] = ()

    @property
    def schema(self) -> StructType:
        return StructType([StructField(n, t, True) for n, t in self.columns])

    @property
    def column_names(self) -> list[str]:
        return [n for n, _ in self.columns]

    def type_of(self, column: str) -> DataType:
        return dict(self.columns)[column]


def _cols(*pairs):
    return tuple(pairs)


BALANCES = TableSpec(
    name="ft_balance_f",
    layer="ds",
    month_of="on_date",
    columns=_cols(
        ("on_date", DateType()),
        ("account_rk", LongType()),
        ("currency_rk", LongType()),
        ("balance_out", DoubleType()),
    ),
    key=("on_date", "account_rk"),
    required=("on_date", "account_rk"),
    date_text=("on_date",),
)

POSTINGS = TableSpec(
    name="ft_posting_f",
    layer="ds",
    month_of="oper_date",
    columns=_cols(
        ("oper_date", DateType()),
        ("credit_account_rk", LongType()),
        ("debet_account_rk", LongType()),
        ("credit_amount", DoubleType()),
        ("debet_amount", DoubleType()),
        ("source_file", StringType()),
        ("loaded_at", TimestampNTZType()),
    ),
    required=("oper_date", "credit_account_rk", "debet_account_rk"),
    write_mode="replace",
)

ACCOUNTS = TableSpec(
    name="md_account_d",
    layer="ds",
    columns=_cols(
        ("data_actual_date", DateType()),
        ("data_actual_end_date", DateType()),
        ("account_rk", LongType()),
        ("account_number", StringType()),
        ("char_type", StringType()),
        ("currency_rk", LongType()),
        ("currency_code", StringType()),
    ),
    key=("data_actual_date", "account_rk"),
    required=(
        "data_actual_date",
        "data_actual_end_date",
        "account_rk",
        "account_number",
        "char_type",
        "currency_rk",
        "currency_code",
    ),
    max_lengths={"account_number": 20, "char_type": 1, "currency_code": 3},
)

CURRENCIES = TableSpec(
    name="md_currency_d",
    layer="ds",
    columns=_cols(
        ("currency_rk", LongType()),
        ("data_actual_date", DateType()),
        ("data_actual_end_date", DateType()),
        ("currency_code", StringType()),
        ("code_iso_char", StringType()),
    ),
    key=("data_actual_date", "currency_rk"),
    required=("currency_rk", "data_actual_date"),
    max_lengths={"currency_code": 3, "code_iso_char": 3},
)

RATES = TableSpec(
    name="md_exchange_rate_d",
    layer="ds",
    columns=_cols(
        ("data_actual_date", DateType()),
        ("data_actual_end_date", DateType()),
        ("currency_rk", LongType()),
        ("reduced_cource", DoubleType()),
        ("code_iso_num", StringType()),
    ),
    key=("data_actual_date", "currency_rk"),
    required=("data_actual_date", "currency_rk"),
    max_lengths={"code_iso_num": 3},
)

# The chart of accounts has 28 columns; extracts usually carry only 12 of them.
LEDGER = TableSpec(
    name="md_ledger_account_s",
    layer="ds",
    columns=_cols(
        ("chapter", StringType()),
        ("chapter_name", StringType()),
        ("section_number", LongType()),
        ("section_name", StringType()),
        ("subsection_name", StringType()),
        ("ledger1_account", LongType()),
        ("ledger1_account_name", StringType()),
        ("ledger_account", LongType()),
        ("ledger_account_name", StringType()),
        ("characteristic", StringType()),
        ("is_resident", IntegerType()),
        ("is_reserve", IntegerType()),
        ("is_reserved", IntegerType()),
        ("is_loan", IntegerType()),
        ("is_reserved_assets", IntegerType()),
        ("is_overdue", IntegerType()),
        ("is_interest", IntegerType()),
        ("pair_account", StringType()),
        ("start_date", DateType()),
        ("end_date", DateType()),
        ("is_rub_only", IntegerType()),
        ("min_term", StringType()),
        ("min_term_measure", StringType()),
        ("max_term", StringType()),
        ("max_term_measure", StringType()),
        ("ledger_acc_full_name_translit", StringType()),
        ("is_revaluation", StringType()),
        ("is_correct", StringType()),
    ),
    key=("ledger_account", "start_date"),
    required=("ledger_account", "start_date"),
    max_lengths={
        "chapter": 1,
        "chapter_name": 16,
        "section_name": 22,
        "subsection_name": 21,
        "ledger1_account_name": 47,
        "ledger_account_name": 153,
        "characteristic": 1,
        "pair_account": 5,
        "min_term": 1,
        "min_term_measure": 1,
        "max_term": 1,
        "max_term_measure": 1,
        "ledger_acc_full_name_translit": 1,
        "is_revaluation": 1,
        "is_correct": 1,
    },
)

DETAIL_SPECS = {s.name: s for s in (BALANCES, POSTINGS, ACCOUNTS, CURRENCIES, RATES, LEDGER)}

TURNOVER_MART = TableSpec(
    name="dm_account_turnover_f",
    layer="dm",
    month_of="on_date",
    columns=_cols(
        ("on_date", DateType()),
        ("account_rk", LongType()),
        ("credit_amount", MONEY),
        ("credit_amount_rub", MONEY),
        ("debet_amount", MONEY),
        ("debet_amount_rub", MONEY),
    ),
    key=("on_date", "account_rk"),
)

BALANCE_MART = TableSpec(
    name="dm_account_balance_f",
    layer="dm",
    month_of="on_date",
    columns=_cols(
        ("on_date", DateType()),
        ("account_rk", LongType()),
        ("balance_out", MONEY),
        ("balance_out_rub", MONEY),
    ),
    key=("on_date", "account_rk"),
)

_REPORT_MEASURES = ("balance_in", "turn_deb", "turn_cre", "balance_out")
_REPORT_SPLITS = ("rub", "val", "total")
REPORT_AMOUNT_COLUMNS = tuple(
    name
    for m in _REPORT_MEASURES
    for s in _REPORT_SPLITS
    for name in (f"{m}_{s}", f"r_{m}_{s}")
)

REPORT = TableSpec(
    name="dm_f101_round_f",
    layer="dm",
    month_of="from_date",
    columns=_cols(
        ("from_date", DateType()),
        ("to_date", DateType()),
        ("chapter", StringType()),
        ("ledger_account", StringType()),
        ("characteristic", StringType()),
        *[(c, MONEY) for c in REPORT_AMOUNT_COLUMNS],
    ),
    key=("from_date", "to_date", "ledger_account"),
    max_lengths={"chapter": 1, "ledger_account": 5, "characteristic": 1},
)

REPORT_COPY = TableSpec(
    name="dm_f101_round_f_v2",
    layer="dm",
    month_of="from_date",
    columns=REPORT.columns,
    key=REPORT.key,
    max_lengths=REPORT.max_lengths,
)

STATEMENTS = TableSpec(
    name="dm_account_statement_f",
    layer="dm",
    month_of="oper_date",
    columns=_cols(
        ("account_rk", LongType()),
        ("account_number", StringType()),
        ("oper_date", DateType()),
        ("side", StringType()),
        ("counterparty_rk", LongType()),
        ("amount", MONEY),
        ("opening_balance", MONEY),
        ("closing_balance", MONEY),
    ),
    write_mode="replace",
)

RATE_CORRECTION = TableSpec(
    name="dm_rate_correction_f",
    layer="dm",
    month_of="first_changed_day",
    columns=_cols(
        ("account_rk", LongType()),
        ("first_changed_day", DateType()),
        ("old_balance_rub", MONEY),
        ("new_balance_rub", MONEY),
    ),
    write_mode="replace",
)

MART_DAMAGE = TableSpec(
    name="dm_mart_damage_f",
    layer="dm",
    month_of="on_date",
    columns=_cols(
        ("mart", StringType()),
        ("on_date", DateType()),
        *[(f"{kind}_rows", LongType()) for kind in ("expected", "stored", "missing", "surplus", "wrong")],
    ),
    write_mode="replace",
)

LOG = TableSpec(
    name="audit_log",
    layer="logs",
    columns=_cols(
        ("log_level", StringType()),
        ("log_date", TimestampNTZType()),
        ("log_layer", StringType()),
        ("log_message", StringType()),
        ("run_id", StringType()),
    ),
    optional=("run_id",),
    required=("log_level", "log_date", "log_layer"),
    max_lengths={"log_level": 10},
    write_mode="append",
)

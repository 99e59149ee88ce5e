"""Small made-up ledgers written as a folder of Parquet tables."""

from __future__ import annotations

import datetime as dt
import os
import random

from ledgerlake.sources import schemas

OPEN_END = dt.date(2050, 12, 31)
RATE_SCHEMA = "data_actual_date date, data_actual_end_date date, currency_rk bigint, reduced_cource double, code_iso_num string"
ACCOUNT_SCHEMA = (
    "data_actual_date date, data_actual_end_date date, account_rk bigint, account_number string, "
    "char_type string, currency_rk bigint, currency_code string"
)
BALANCE_SCHEMA = "on_date string, account_rk bigint, currency_rk bigint, balance_out double"
POSTING_SCHEMA = (
    "oper_date date, credit_account_rk bigint, debet_account_rk bigint, credit_amount double, "
    "debet_amount double, source_file string, loaded_at timestamp_ntz"
)
LEDGER_SCHEMA = (
    "chapter string, chapter_name string, section_number bigint, section_name string, subsection_name string, "
    "ledger1_account bigint, ledger1_account_name string, ledger_account bigint, ledger_account_name string, "
    "characteristic string, start_date date, end_date date"
)


def random_ledger(seed: int, lo=dt.date(2024, 1, 1), days: int = 40, n_accounts: int = 6) -> dict:
    """Made-up tables with the oddities of real extracts.

    Includes NULL, zero and negative amounts, exact repeats, self-postings, an
    account the account table lacks, a version change with a type switch, a
    validity gap, an account opened inside the period, a NULL opening
    balance, a snapshot in both date formats and a foreign currency whose
    rate has a gap and an overlapping correction.
    """
    rnd = random.Random(seed)
    hi = lo + dt.timedelta(days=days - 1)
    opening_day = lo - dt.timedelta(days=1)
    accounts, balances = [], []
    for i in range(n_accounts):
        acct = 1000 + i
        foreign = i % 3 == 2
        cur, code = (104, "840") if foreign else (101, "810" if i % 2 else "643")
        ledger = ("40817", "30102", "47423")[i % 3]
        kind = "А" if i % 2 == 0 else "П"
        number = f"{ledger}{code}0{acct:011d}"
        if i == 1:
            mid = lo + dt.timedelta(days=days // 2)
            accounts.append((dt.date(2020, 1, 1), mid - dt.timedelta(days=1), acct, number, kind, cur, code))
            accounts.append((mid, OPEN_END, acct, number[:5] + "643" + number[8:], "А", cur, "643"))
        elif i == 3:
            accounts.append((dt.date(2020, 1, 1), lo + dt.timedelta(days=9), acct, number, kind, cur, code))
            accounts.append((lo + dt.timedelta(days=15), OPEN_END, acct, number, kind, cur, code))
        elif i == 4:
            accounts.append((lo + dt.timedelta(days=5), OPEN_END, acct, number, kind, cur, code))
        else:
            accounts.append((dt.date(2020, 1, 1), OPEN_END, acct, number, kind, cur, code))
        if i != 4:
            text = opening_day.strftime("%d.%m.%Y") if i % 2 else opening_day.isoformat()
            value = None if i == 5 else round(rnd.uniform(-5000, 50000), 2)
            balances.append((text, acct, cur, value))
    balances.append((opening_day.isoformat(), 9999, 104, 12.5))
    rates = [
        (opening_day - dt.timedelta(days=30), lo + dt.timedelta(days=9), 104, 90.12345678, "840"),
        (lo + dt.timedelta(days=14), hi + dt.timedelta(days=30), 104, 91.5, "840"),
        (lo + dt.timedelta(days=20), lo + dt.timedelta(days=25), 104, 95.25, "840"),
        (lo + dt.timedelta(days=20), lo + dt.timedelta(days=25), 104, 95.25, "840"),
        (lo, None, 104, 500.0, "840"),
    ]
    ids = [1000 + i for i in range(n_accounts)] + [9999]
    postings = []
    for k in range(days * 6):
        day = lo + dt.timedelta(days=rnd.randrange(days))
        c, d = rnd.choice(ids), rnd.choice(ids)
        amount = round(rnd.uniform(-100, 5000), 2)
        other = amount if rnd.random() < 0.8 else round(amount + rnd.uniform(-3, 3), 2)
        if rnd.random() < 0.05:
            amount = None
        if rnd.random() < 0.05:
            other = 0.0
        row = (day, c, d, amount, other, f"ft_posting_f_{day:%Y%m%d}.csv", dt.datetime.combine(day, dt.time(1, k % 60)))
        postings.append(row)
        if rnd.random() < 0.05:
            postings.append(row)
    postings.append((lo, 1000, 1000, 10.0, 10.0, f"ft_posting_f_{lo:%Y%m%d}.csv", dt.datetime.combine(lo, dt.time(2))))
    chart = []
    for ledger, kind in (("40817", "П"), ("30102", "А"), ("47423", "А"), ("70601", "П")):
        chart.append(("А", "Балансовые", 1, "Раздел", "Подраздел", int(ledger[:3]), "Счета", int(ledger), f"Счёт {ledger}, тест ", kind, dt.date(2020, 1, 1), None))
    return {
        "postings": postings,
        "balances": balances,
        "accounts": accounts,
        "rates": rates,
        "ledger": chart,
        "lo": lo,
        "hi": hi,
        "opening_day": opening_day,
    }


def write_ledger(spark, folder: str, ledger: dict) -> str:
    """Write the made-up tables as ``<table>.parquet`` files under ``folder``."""
    spec = {
        schemas.POSTINGS.name: (ledger["postings"], POSTING_SCHEMA),
        schemas.BALANCES.name: (ledger["balances"], BALANCE_SCHEMA),
        schemas.ACCOUNTS.name: (ledger["accounts"], ACCOUNT_SCHEMA),
        schemas.RATES.name: (ledger["rates"], RATE_SCHEMA),
        schemas.LEDGER.name: (ledger["ledger"], LEDGER_SCHEMA),
    }
    for name, (rows, schema) in spec.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder

"""Account classification: ledger prefixes, currency class and signed movements."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake.functions.money import MONEY

# Account types: Cyrillic capital A (U+0410) marks an active account and
# Cyrillic capital Pe (U+041F) a passive one.
ACTIVE = "А"
PASSIVE = "П"
# Numeric codes of the local currency: 643 (rouble) and its older code 810.
LOCAL_CURRENCY_CODES = ("810", "643")
# Type reported for a ledger account whose accounts are mixed or absent.
MIXED_CHARACTERISTIC = "N"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ledger_of(account_number: Column | str, length: int = 5) -> Column:
    """Second-order ledger account: the first five characters of the number."""
    return F.substring(_col(account_number), 1, length)


def ledger1_of(ledger_account: Column | str) -> Column:
    """First-order ledger account: the first three characters."""
    return F.substring(_col(ledger_account).cast("string"), 1, 3)


def is_local_currency(currency_code: Column | str, codes=LOCAL_CURRENCY_CODES) -> Column:
    return _col(currency_code).isin(list(codes))


def require_known_type(char_type: Column | str) -> Column:
    """Pass the type through, failing the query on anything but А or П."""
    t = _col(char_type)
    return F.when(t.isin(ACTIVE, PASSIVE), t).otherwise(
        F.raise_error(F.concat(F.lit("unknown account type: "), F.coalesce(t, F.lit("NULL"))))
    )


def signed_movement(char_type: Column | str, debit: Column | str, credit: Column | str) -> Column:
    """Debit minus credit for active accounts, credit minus debit for passive.

    Any other type raises, so a Latin ``A`` cannot pass for the Cyrillic one.
    """
    t = require_known_type(char_type)
    d = _col(debit).cast(MONEY)
    c = _col(credit).cast(MONEY)
    return F.when(t == ACTIVE, d - c).otherwise(c - d).cast(MONEY)

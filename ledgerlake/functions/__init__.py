"""Column expressions shared by every ledger job.

Everything here returns a ``pyspark.sql.Column`` built from Spark's own
functions, so the expressions stay inside whole-stage code generation.
"""

from ledgerlake.functions.money import (
    MONEY,
    RATE,
    zero,
    one_rate,
    money,
    rate,
    convert,
    in_thousands,
    sum_money,
    coalesce_zero,
)
from ledgerlake.functions.dates import (
    SNAPSHOT_DATE_FORMATS,
    parse_date_text,
    month_start,
    reporting_period,
    days_between,
    clipped_days,
)
from ledgerlake.functions.accounts import (
    ACTIVE,
    PASSIVE,
    LOCAL_CURRENCY_CODES,
    ledger_of,
    ledger1_of,
    is_local_currency,
    signed_movement,
    require_known_type,
)
from ledgerlake.functions.text import log_message

__all__ = [
    "MONEY",
    "RATE",
    "zero",
    "one_rate",
    "money",
    "rate",
    "convert",
    "in_thousands",
    "sum_money",
    "coalesce_zero",
    "SNAPSHOT_DATE_FORMATS",
    "parse_date_text",
    "month_start",
    "reporting_period",
    "days_between",
    "clipped_days",
    "ACTIVE",
    "PASSIVE",
    "LOCAL_CURRENCY_CODES",
    "ledger_of",
    "ledger1_of",
    "is_local_currency",
    "signed_movement",
    "require_known_type",
    "log_message",
]
